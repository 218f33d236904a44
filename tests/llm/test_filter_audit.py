"""The filter audit against applying the filters one after another."""

from itertools import permutations

import numpy as np

from forumlens.llm import filter_audit
from forumlens.llm.filter_audit import bit_counts, failed_filters

DOCS = "doc_id bigint, text string, lang string, part string, good string"
LABELS = "doc_id bigint, quality int, toxic int"
# Made-up texts: clean, short, repetitive, shouting, with symbols.
CLEAN = " ".join(f"word{n}" for n in range(200))
TEXTS = [CLEAN, "short", "same " * 300, CLEAN.upper(), f"{CLEAN} #1", "", None]


def test_audit_equals_filtering_in_turn(spark):
    rows = [(n, TEXTS[n % len(TEXTS)], "en" if n % 3 else None, "clash", "clash") for n in range(40)]
    labels = {n: (n % 2, (n // 2) % 2) for n in range(0, 40, 3)} | {4: (None, 1)}
    frame = spark.createDataFrame(rows, DOCS)
    marks = spark.createDataFrame([(n, *m) for n, m in labels.items()], LABELS)
    got = filter_audit.audit_filters(frame, marks).collect()
    assert len(got) == 2 * 120 * 5
    found = {(r.part, r.filter_order, r.step): (r.kept, r.removed, r.good_lost, r.toxic_lost) for r in got}
    removed = {}
    copies = {r[0] for r in rows if any((o[1] or "") == (r[1] or "") and o[0] < r[0] for o in rows)}
    for part in ("", "en"):
        own = [r for r in rows if (r[2] or "") == part]
        for order in map("".join, permutations(filter_audit.FILTERS)):
            # Copies are copies of any document, so the whole table decides.
            alive = own
            for step, name in enumerate(order, 1):
                bit = 1 << filter_audit.FILTERS.index(name)
                fails = [r for r in alive if (r[0] in copies if name == "E" else failed_filters(r[1] or "") & bit)]
                alive = [r for r in alive if r not in fails]
                lost = [sum(labels.get(r[0], (0, 0))[k] == 1 for r in fails) for k in range(2)]
                assert found[part, order, step] == (len(alive), len(fails), *lost)
                removed[part, name] = removed.get((part, name), 0) + len(fails)
    assert all(r.shapley == removed[r.part, r.filter_order[r.step - 1]] for r in got)


def test_limits_are_exact():
    assert failed_filters(CLEAN) == 0 and failed_filters(CLEAN.rsplit(" ", 1)[0]) == 1
    # 200 of 400 words distinct pass, one fewer fails; a word is what stands between ASCII white space.
    assert failed_filters(f"{CLEAN} " + "word0 " * 200) & 2 == 0 and failed_filters(f"{CLEAN} " + "word0 " * 201) & 2
    assert failed_filters("A B c") & 4 and failed_filters("A" * 3 + "é" * 97) & 4 == 0


def test_bit_counts_equal_plain_sums():
    words = np.random.default_rng(1).integers(0, 1 << 32, 1000, dtype=np.uint32)
    for size in (0, 1, 2, 3, 4, 1000):
        assert bit_counts(words[:size]).tolist() == [int((words[:size] >> n & 1).sum()) for n in range(32)]


def test_no_documents_and_shared_ids(spark):
    labels = spark.createDataFrame([], LABELS)
    assert filter_audit.audit_filters(spark.createDataFrame([], DOCS), labels).count() == 0
    twice = spark.createDataFrame([(1, CLEAN, "en", "", "")] * 2 + [(None, CLEAN, "en", "", "")], DOCS)
    last = filter_audit.audit_filters(twice, labels).where("filter_order = 'ABCDE' and step = 5").first()
    assert (last.kept, last.removed) == (1, 2)
