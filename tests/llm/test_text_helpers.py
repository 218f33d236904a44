"""The pieces that the corpus operators are built from, against plain versions."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest

from forumlens.llm import byte_network, language_id, licences, merge_replay, packing, passages, quality_rules, word_hashes
from forumlens.llm.queries import SPLIT_PATTERN
from forumlens.llm.token_chunks import library_encoder, tokenizer_file

#: Made-up texts with runs of white space, marks, accents and other scripts.
ODD_TEXTS = ["", " ", "  a", "a  b", "a   b ", "x\n\n  y \n z", " lead", "tab\t x", "\x1c a \x1c b", "don't  do", "é ́a ﬁ İ ΑΣ 字🙂", "a" * 500]


def random_texts(count: int, letters: str = "abaaabnanation  \n é字🙂'sre") -> list[str]:
    rng = random.Random(5)
    return ["".join(rng.choice(letters) for _ in range(rng.randrange(60))) for _ in range(count)]


@pytest.fixture(autouse=True)
def needs_tokenizers():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_chunked_ids_equal_those_of_whole_texts(name):
    from tokenizers import Tokenizer

    texts = ODD_TEXTS + random_texts(400)
    whole = Tokenizer.from_file(tokenizer_file(name))
    whole.encode_special_tokens = True
    expected = [np.array(e.ids, "<u4").tobytes() for e in whole.encode_batch(texts, add_special_tokens=False)]
    assert library_encoder(tokenizer_file(name)).encode(texts) == expected


def test_word_ids_equal_those_of_the_library_for_characters_of_all_scripts():
    from tokenizers import Tokenizer

    path = tokenizer_file("word_bpe_49k.json")
    # Made-up words around each character, newly defined and undefined ones too.
    texts = [f"a{chr(code)}b {chr(code)}'S 1" for code in range(0, 0x20000, 7) if not 0xD800 <= code < 0xE000]
    expected = [np.array(e.ids, "<u4").tobytes() for e in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]
    assert library_encoder(path).encode(texts) == expected


def test_merge_replay_equals_tiktoken():
    import tiktoken

    path = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    texts = ODD_TEXTS + random_texts(2000) + random_texts(500, "aeh=") + ["ab" * 30_000, "nan" * 300, "=" * 9_999]
    reference = tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks=merge_replay.read_ranks(path), special_tokens={})
    found = merge_replay.replay_encoder(path, SPLIT_PATTERN).encode(texts)
    assert [np.frombuffer(ids, "<u4").tolist() for ids in found] == [reference.encode_ordinary(text) for text in texts]


def test_fillings_place_every_piece_and_reach_the_volume_bound():
    rng = np.random.default_rng(2)
    for lengths in (rng.integers(1, 1025, 20_000), np.array([1024] * 5 + [1]), np.array([600] * 7), np.array([], np.int64)):
        histogram = np.bincount(lengths, minlength=1025)
        fillings = packing.choose_fillings(histogram)
        placed = np.zeros(1025, np.int64)
        for times, filling in fillings:
            assert sum(length * n for length, n in filling.items()) <= 1024
            for length, n in filling.items():
                placed[length] += times * n
        assert (placed == histogram).all()
        used = sum(times for times, _ in fillings)
        bound = max(-(-int(lengths.sum()) // 1024), int((lengths > 512).sum()))
        assert used <= bound * 1.01 + 1


def test_only_longer_documents_are_cut():
    assert [(a, n) for a, n, _ in packing.cut(bytes(4 * 10), 4)] == [(0, 2), (2, 4), (6, 4)]
    assert [(a, n) for a, n, _ in packing.cut(bytes(4 * 8), 4)] == [(0, 4), (4, 4)]
    assert [(a, n) for a, n, _ in packing.cut(bytes(4 * 3), 4)] == [(0, 3)]


@pytest.mark.parametrize(
    ("expression", "value"),
    [
        ("MIT", ({"mit"}, True)),
        ("MIT OR GPL-2.0-only", ({"mit", "gpl"}, True)),
        ("MIT AND GPL-2.0-only", ({"mit", "gpl"}, False)),
        ("GPL-2.0-or-later WITH Classpath-exception-2.0 OR Apache-2.0 AND MIT", ({"gpl", "apache", "mit"}, True)),
        ("(MIT OR Apache-2.0) AND LGPL-3.0+", ({"mit", "apache", "lgpl"}, False)),
        ("MIT OR", None),
        ("(MIT", None),
        ("MIT -->", ({"mit"}, True)),
        ("MIT - see LICENSE", ({"mit"}, True)),
        ("Apache-2.0. All rights", ({"apache"}, True)),
        ("MIT see the file", ({"mit"}, True)),
        ("-->", None),
    ],
)
def test_licence_expressions(expression, value):
    assert licences.evaluate(expression) == value


def test_licence_phrases_stand_in_consecutive_words():
    row = licences.scan_text("The MIT\n  License, and the GNU General-Public License. Summit license")
    assert (row["n_words"], row["n_base"], row["first_word"], row["last_word"]) == (11, 2, 1, 6)
    assert row["base_labels"] == "gpl,mit"
    assert licences.scan_text("")["first_word"] is None
    tagged = licences.scan_text("# SPDX-License-Identifier: MIT OR ISC\ncode")
    assert tagged["labels"] == "isc,mit" and tagged["expressions"][0]["permissive"] is True


def test_licence_names_in_prose_and_comments():
    assert licences.scan_text("please cc by mail")["labels"] == ""
    assert licences.scan_text("under CC BY 4.0, see below")["labels"] == "cc-by"
    found = licences.scan_text("<!-- SPDX-License-Identifier: MIT -->")
    assert found["labels"] == "mit" and found["expressions"] == [{"expression": "MIT", "permissive": True}]


def test_numeric_signs_are_no_letters():
    assert not any(language_id.lower_letters()[ord(sign)] for sign in "²½①Ⅷ9_") and language_id.lower_letters()[ord("É")] == ord("é")


def test_rule_statistics_equal_a_plain_count():
    for text in [*ODD_TEXTS, *random_texts(200, "ab \n#!"), "a b c d e f g h i " * 3]:
        words = text.encode().split()
        windows = [tuple(words[n : n + 8]) for n in range(len(words) - 7)]
        covered = {n + k for n, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
        assert quality_rules.repeated_words(words) == len(covered)
    row = dict(zip(quality_rules.STATISTICS, quality_rules.rule_statistics("é #a\n\né #a\n x")))
    assert (row["n_words"], row["word_chars"], row["n_symbols"], row["n_dup_lines"]) == (5, 7, 2, 1)


def test_isolation_forest_finds_the_odd_point():
    points = np.concatenate([np.random.default_rng(1).normal(0, 1, (400, 2)), [[9.0, 9.0]]])
    scores = quality_rules.IsolationForest(points).score(points)
    assert scores.argmax() == 400


def test_viterbi_equals_trying_every_labelling():
    from itertools import product

    rng = np.random.default_rng(8)
    for _ in range(20):
        scores = rng.normal(0, 2, (6, 3)).astype(np.float32)
        value = lambda path: sum(scores[n, k] for n, k in enumerate(path)) - 1.5 * sum(a != b for a, b in zip(path, path[1:]))
        best = max(product(range(3), repeat=6), key=value)
        found = language_id.best_languages(scores, np.zeros(6, np.int64), 1.5)
        assert value(found) == pytest.approx(value(best), abs=1e-4)


def test_word_hashes_depend_on_the_word_alone():
    texts = ["One two\tthree", "", "  three ONE \n", "x" * 10_000, "x" * 9_999]
    words = word_hashes.hash_words(texts)
    one, two, three = words.of(0)
    assert words.of(2).tolist() == [three, one]
    assert len(words.of(1)) == 0 and words.of(3) != words.of(4)
    assert len(word_hashes.shingles(words.of(0))) == 1


def test_passages_go_on_past_inserted_and_deleted_words():
    words = np.arange(100, 170, dtype=np.uint32)
    longer = np.insert(words, [24, 47], [1, 2])
    assert passages.repeated_passages(words, longer) == [(0, 70, 0, 72)]
    assert passages.repeated_passages(longer, words) == [(0, 72, 0, 70)]
    tail = np.concatenate([longer, [3, 4, 5], np.arange(5), [6, 7, 8]])  # a short match further on does not spoil the passage
    assert (0, 72, 0, 70) in passages.repeated_passages(tail, np.concatenate([words, [9] * 9, np.arange(5)]))


def test_compact_windows_cover_every_long_subsequence():
    rng = np.random.default_rng(4)
    for size in (1, 7, 40):
        hashes = rng.integers(0, 12, size).astype(np.uint64)
        minima = {int(hashes[at]) for at in passages.compact_windows(hashes, 5)}
        wanted = {int(hashes[a:b].min()) for a in range(size) for b in range(a + 5, size + 1)}
        assert minima == wanted


def test_cut_words_keeps_the_rest():
    assert passages.cut_words("é one  two three\nfour", [(1, 3)]) == "é three\nfour"
    assert passages.cut_words("one two", [(0, 2)]) == ""
    assert passages.cut_words("a b c d e", [(1, 3), (2, 4)]) == "a e"


def test_chunks_cover_the_whole_text():
    for size in (0, 1, 256, 257, 5000):
        rows = byte_network.chunks(b"\x01" * size)
        starts = np.arange(len(rows)) * byte_network.STRIDE
        assert starts[-1] + byte_network.CHUNK >= size and (rows > 0).sum() >= size
