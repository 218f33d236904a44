"""The corpus pipeline on a small made-up table with null, empty, repeated and clashing rows."""

import random

import corpus_pipeline

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, row_file string"


def prose(seed, words):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randrange(2, 8))) for _ in range(words))


def run(spark, folder, rows):
    # Columns of the made-up rows clash with names that operators use.
    spark.createDataFrame([(n, text, "en", "web", len(text or ""), "clash") for n, text in rows], SCHEMA).write.parquet(f"{folder}/documents.parquet")
    labels = [(n, 1, 0) for n in range(0, 60, 2)]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return corpus_pipeline.run(spark, folder)


def test_clean_documents_stay_and_copies_go(spark, scratch, tokenizers):
    clean = [(n, prose(n, 120)) for n in range(40)]
    copies = [(100, clean[3][1]), (101, clean[4][1].replace(" ", "\n", 1)), (102, clean[5][1] + " more")]
    packed = run(spark, scratch, [*clean, *copies, (103, None), (104, ""), (105, "too short"), (None, prose(99, 120)), clean[7]]).collect()
    ids = [r.doc_id for r in packed if r.piece == 0]
    assert sorted(n for n in ids if n is not None and n < 40) == list(range(40))
    # Of near copies one stays, whichever it is; the rejected and the repeated go.
    assert len(ids) == 41 and None in ids
    assert not corpus_pipeline.LEFTOVERS


def test_no_documents(spark, scratch, tokenizers):
    assert run(spark, scratch, []).count() == 0
