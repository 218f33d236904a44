"""The Merkle manifest against a tree built in plain Python."""

import hashlib

import pytest
from pyspark.sql import functions as F

from forumlens.llm import merkle_manifest
from forumlens.llm.merkle_manifest import fold, merkle_proofs

DOCS = "doc_id bigint, text string, lang string, tree string, position string"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(*values):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def root_of(nodes):
    while len(nodes) > 1:
        nodes = [digest(*nodes[n : n + 8]) for n in range(0, len(nodes), 8)]
    return nodes[0]


@pytest.mark.parametrize("count", [1, 8, 9, 700])
def test_roots_and_proofs(spark, count):
    # Ids are far apart and partly negative; one group has a null name and one an empty one.
    rows = [(n * 1_000_003 - 5_000_000, f"tëxt {n}", [None, "", "en", "en"][n % 4], "clash", "clash") for n in range(count)]
    got = {r.doc_id: r for r in merkle_proofs(spark.createDataFrame(rows, DOCS), ["doc_id", "text"]).collect()}
    assert len(got) == count
    groups = {}
    for doc_id, text, lang, *_ in sorted(rows):
        groups.setdefault(lang, []).append(leaf(doc_id, text))
    subroots = {lang: root_of(nodes) for lang, nodes in groups.items()}
    root = root_of([subroots[lang] for lang in sorted(subroots, key=lambda lang: (lang is not None, lang or ""))])
    for doc_id, text, lang, *_ in rows:
        row = got[doc_id]
        assert (row.leaf, row.subroot, row.root) == (leaf(doc_id, text), subroots[lang], root)
        assert row.folded_root == root == fold(row.leaf, row.siblings, row.steps)


def test_changed_values_do_not_lead_to_the_root(spark):
    rows = [(n, f"Text {n}" if n % 5 else None, "en", "", "") for n in range(30)]
    copy = F.when(F.col("doc_id") < 10, F.lower("text")).otherwise(F.col("text"))
    got = merkle_proofs(spark.createDataFrame(rows, DOCS), ["doc_id", "text"], found={"text": copy}).collect()
    assert {r.doc_id for r in got if r.folded_root != r.root} == {n for n in range(10) if n % 5}


def test_missing_and_shared_ids_and_no_rows(spark):
    rows = [(1, "a", "en", "", "")] * 3 + [(1, "b", "en", "", ""), (2, "c", "en", "", ""), (None, "d", "en", "", ""), (1, "a", None, "", "")]
    got = merkle_proofs(spark.createDataFrame(rows, DOCS), ["doc_id", "text"]).collect()
    assert len(got) == len(rows)
    placed = sorted((r.leaf, r.position) for r in got if r.position is not None)
    holder = min(leaf(1, "a"), leaf(1, "b"))
    assert placed == sorted([(holder, 0), (leaf(2, "c"), 1), (leaf(1, "a"), 0)])
    assert all(r.folded_root == r.root for r in got)
    assert merkle_proofs(spark.createDataFrame([], DOCS), ["text"]).count() == 0


def test_slot_arrays_end_where_one_node_remains():
    assert [merkle_manifest.height_in_array(size) for size in (1, 2, 8, 9, 64, 65, 512, 513)] == [0, 1, 1, 2, 2, 3, 3, 3]
