"""The corpus operators on small made-up tables with null, empty, repeated and clashing rows."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from forumlens.llm import byte_network, exact_dedup, language_id, licences, near_dedup, packing, passages, quality_rules, token_files
from forumlens.llm.components import connected_components

#: ``score`` and ``kept`` clash with columns that operators return.
SCHEMA = "doc_id bigint, text string, lang string, n_chars bigint, score string, kept string"


def prose(seed: int, words: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choice("abcdefghij") for _ in range(rng.randrange(2, 8))) for _ in range(words)]


def table(spark, rows):
    return spark.createDataFrame([(n, text, "en", 0, "x", None) for n, text in rows], SCHEMA)


@pytest.fixture(scope="module")
def docs(spark):
    base, shared = prose(1, 100), prose(2, 60)
    edited = [*base[:50], "edit", *base[51:]]
    return table(
        spark,
        [
            (5, " ".join(base)), (3, "\n".join(base)), (4, " ".join(edited)), (7, None), (8, ""), (None, "no id here"),
            (9, "short"), (9, "short"), (10, " ".join(prose(3, 40) + shared)), (11, " ".join(shared + prose(4, 40))), (12, "long " * 3000),
        ],
    )


@pytest.fixture(scope="module")
def nothing(spark):
    return table(spark, [])


def test_exact_copies(docs, nothing):
    rows = exact_dedup.mark_copies(docs).collect()
    found = {(r.doc_id, r.keep_id, r.group_size) for r in rows}
    assert {(5, 3, 2), (3, 3, 2), (7, 7, 2), (8, 7, 2), (9, 9, 2), (None, None, 1)} <= found
    assert sum(r.kept for r in rows if r.doc_id == 9) == 1
    left = exact_dedup.drop_copies(docs)
    assert left.columns == docs.columns and left.count() == 8
    assert exact_dedup.mark_copies(nothing).count() == 0


def test_near_copies(docs, nothing):
    rows = {(r.doc_id, r.component_id, r.kept) for r in near_dedup.group_near_copies(docs).collect()}
    assert {(3, 3, True), (4, 3, False), (5, 3, False), (7, 7, True), (8, 8, True), (None, None, True), (10, 10, True)} <= rows
    assert near_dedup.group_near_copies(nothing).count() == 0


def test_links_of_large_groups_equal_comparing_all(spark):
    base = prose(9, 120)
    rng = random.Random(6)
    texts = []
    for _ in range(60):
        words = list(base)
        for _ in range(rng.randrange(1, 9)):
            words[rng.randrange(120)] = "".join(rng.choice("klmnop") for _ in range(6))
        texts.append(words)
    sets = [{tuple(words[n : n + 5]) for n in range(116)} for words in texts]
    lead = list(range(60))
    for _ in range(60):
        for a in range(60):
            for b in range(60):
                if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    lead[a] = min(lead[a], lead[b])
    found = near_dedup.group_near_copies(table(spark, [(n, " ".join(words)) for n, words in enumerate(texts)]))
    assert {r.doc_id: r.component_id for r in found.collect()} == dict(enumerate(lead))


def test_components_of_chains_and_stars(spark):
    links = [(n, n + 1) for n in range(40)] + [(100, n) for n in range(101, 140)] + [(7, 7)]
    found = connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()
    assert {r.node: r.component for r in found} == {n: 0 if n < 100 else 100 for n in [*range(41), *range(100, 140)]}


def test_further_links_join_whole_groups(spark):
    groups = spark.createDataFrame([(1, 1), (2, 1), (5, 5), (6, 5), (9, 9), (10, 9)], "node long, component long")
    links = spark.createDataFrame([(6, 2), (7, 10), (3, 4)], "a long, b long")
    found = {tuple(row) for row in near_dedup.joined_groups(groups, links).collect()}
    assert found == {(1, 1), (2, 1), (5, 1), (6, 1), (7, 7), (9, 7), (10, 7), (3, 3), (4, 3)}


def test_repeated_passages(docs, nothing):
    rows = {(r.doc_id, r.start_word, r.end_word, r.first_id, r.first_start) for r in passages.find_repeats(docs).collect()}
    assert (11, 0, 60, 10, 40) in rows and (5, 0, 100, 3, 0) in rows
    assert {r[0] for r in rows} == {4, 5, 11}
    left = {r.doc_id: r for r in passages.cut_repeats(docs).collect()}
    assert left[11].text == " ".join(prose(4, 40)) and left[11].n_chars == len(left[11].text)
    assert 5 not in left and left[7].text is None and left[10].text.endswith(prose(2, 60)[-1])
    assert passages.cut_repeats(nothing).count() == 0


def test_passages_made_of_frequent_lines(spark):
    lines = [prose(20 + n, 30) for n in range(12)]
    rows = [(n, " ".join(prose(100 + n, 40) + lines[n % 12] + prose(200 + n, 40))) for n in range(60)]
    rows += [(100 + n, " ".join(prose(300 + n, 40) + lines[n % 6] + lines[n % 6 + 6])) for n in range(12)]
    found = {(r.doc_id, r.start_word, r.end_word, r.first_id) for r in passages.find_repeats(table(spark, rows)).collect()}
    assert found == {(106 + n, 40, 100, 100 + n) for n in range(6)}


def test_packing(docs, nothing, tokenizers):
    path = os.path.join(tokenizers, "byte_bpe_50k.json")
    rows = packing.pack_documents(docs, path, capacity=64).collect()
    by_sequence = {}
    for r in rows:
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in by_sequence.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 64
    assert sum(r.length == 1 and r.ids_crc32 == zlib.crc32(np.array([2], "<u4").tobytes()) for r in rows if r.doc_id in (7, 8)) == 2
    assert len(by_sequence) <= -(-sum(r.length for r in rows) // 64) + 2
    assert packing.pack_documents(nothing, path).count() == 0


def test_token_files_give_the_documents_back(docs, nothing, tokenizers, scratch):
    from tokenizers import Tokenizer

    path = os.path.join(tokenizers, "word_bpe_49k.json")
    manifest = token_files.write_token_files(docs, os.path.join(scratch, "files"), path)
    rows = sorted(token_files.read_token_files(manifest).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == [None, 3, 4, 5, 7, 8, 9, 9, 10, 11, 12]
    whole, texts, at = Tokenizer.from_file(path), {r.doc_id: r.text or "" for r in docs.collect()}, 0
    for r in rows:
        expected = [*whole.encode(texts[r.doc_id], add_special_tokens=False).ids, 2]
        assert np.frombuffer(r.ids, "<u4").tolist() == expected and r.start == at
        at += len(expected)
    assert token_files.read_token_files(token_files.write_token_files(nothing, os.path.join(scratch, "none"), path)).count() == 0


def test_per_text_operators_take_odd_rows(spark, docs, nothing):
    labels = spark.createDataFrame([(3, 1), (12, 0), (None, 1), (4, None)], "doc_id bigint, quality int")
    model = language_id.learn_languages(docs)
    for rows, count in ((docs, 11), (nothing, 0)):
        assert language_id.identify_languages(rows, model).count() == count
        assert licences.scan_licences(rows).count() == count
        assert quality_rules.judge_documents(rows, labels).count() == count
        assert byte_network.score_quality(rows, labels).where(F.col("score").between(0, 1)).count() == count
    found = {r.doc_id: r.lang_pred for r in language_id.identify_languages(docs, model).collect()}
    assert found[7] == found[8] == "und" and found[3] == "en"


def test_quality_is_learned_from_whole_texts(spark):
    # The texts differ only after their first 24,000 characters.
    opening = " ".join(prose(50, 4400))
    assert len(opening) > 20_000
    rows = [(n, f"{opening} {' '.join(prose(n, 200)) if n % 2 else '#$% 00 ' * 2000}") for n in range(40)]
    labels = spark.createDataFrame([(n, n % 2) for n in range(30)], "doc_id bigint, quality int")
    scores = {r.doc_id: r.score for r in byte_network.score_quality(table(spark, rows), labels).collect()}
    assert min(scores[n] for n in range(31, 40, 2)) > 0.5 > max(scores[n] for n in range(30, 40, 2))


def test_passage_keys_are_shuffled_once(spark):
    windows = spark.createDataFrame([(3, 7), (5, 7), (9, 7), (5, 8), (9, 8), (4, 1), (9, 2)], "doc_id bigint, key bigint")
    pairs = passages.first_holders(windows)
    assert sorted(map(tuple, pairs.collect())) == [(5, 3), (9, 3), (9, 5)]
    plan = pairs._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[-1]
    assert plan.count("hashpartitioning(key") == 1


def test_passages_take_fewer_rows_than_words(spark, docs):
    # Made-up prose, all of which other texts may hold.
    found = passages.window_keys([" ".join(prose(50, 1000)), ""], lambda values: np.ones(len(values), bool))
    assert 0 < len(found["keys"][0]) < 1000 and sum(map(len, found["exact"][0])) == 951
    assert not len(found["keys"][1]) and not len(found["exact"][1])
    root = spark.sparkContext.getCheckpointDir().removeprefix("file:")
    passages.find_repeats(docs)
    assert not [name for name in os.listdir(root) if "window-minima" in name]


def test_exact_passages_meet_behind_a_common_key(spark):
    rows = [(1, [7, 8], [[5]]), (2, [7], [[6]]), (3, [7], [[6, 5]])]
    found = spark.createDataFrame(rows, "doc_id bigint, keys array<bigint>, exact array<array<int>>")
    pairs = passages.passage_pairs(found)
    assert sorted(map(tuple, pairs.collect())) == [(2, 1), (3, 1), (3, 2)]


def test_threshold_counts_every_good_document(spark):
    scores = np.random.default_rng(4).random(20_000).round(quality_rules.DECIMALS)
    frame = spark.createDataFrame([(value,) for value in scores.tolist()], "anomaly double")
    assert quality_rules.calibrate(frame, 0.002) == np.quantile(scores, 0.998, method="higher")
    assert quality_rules.calibrate(frame.limit(0), 0.002) == 1.0
