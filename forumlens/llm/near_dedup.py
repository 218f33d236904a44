"""Near-duplicate documents by min-max hashing.

Each hash function gives a document's shingles an order; both the smallest and the largest hash are kept,
so a signature needs half as many functions.  Documents that agree on all values of a band share a bucket.
Links are confirmed on the full shingle sets, and documents that links connect form a group.

With bands of 5 values and 50 bands, two documents at the similarity limit of 0.75 miss each other once in
700,000 times.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forumlens.llm.components import connected_components
from forumlens.llm.frames import address, addressable, map_texts, stage, without_rows
from forumlens.llm.word_hashes import hash_words, mix, shared_share, shingles

BANDS, BAND_VALUES = 50, 5
FUNCTIONS = BANDS * BAND_VALUES // 2
#: A link needs this percentage of shared shingles.
LEAST_SHARED = 75
#: In buckets of up to this many documents all pairs are compared; larger ones go by their most central document first.
SMALL_BUCKET = 8
#: Documents on each side of a block of comparisons, and shingles counted at a time.
BLOCK, COLUMNS = 512, 4096
MULTIPLIERS = np.random.default_rng(41).integers(0, 1 << 32, (FUNCTIONS, 1), dtype=np.uint64).astype(np.uint32) | np.uint32(1)


def signature(members: np.ndarray, block: int = 2048) -> np.ndarray:
    """The smallest and the largest hash of a shingle set under every function."""
    low, high = np.full(FUNCTIONS, 0xFFFFFFFF, np.uint32), np.zeros(FUNCTIONS, np.uint32)
    small = (members >> np.uint64(32)).astype(np.uint32)
    for start in range(0, len(small), block):
        hashed = small[start : start + block] * MULTIPLIERS
        hashed ^= hashed >> np.uint32(15)
        hashed *= np.uint32(0x2C1B3C6D)
        low, high = np.minimum(low, hashed.min(axis=1)), np.maximum(high, hashed.max(axis=1))
    return np.concatenate([low, high])


def band_keys(values: np.ndarray) -> np.ndarray:
    """One bucket key for each band of a signature."""
    key = np.arange(BANDS, dtype=np.uint64)
    for column in values.reshape(BANDS, BAND_VALUES).T.astype(np.uint64):
        key = mix(key + column)
    return key.view(np.int64)


def describe(texts: list[str]) -> dict:
    """Set size, digest of the set, and bucket keys of each text; none for texts without words."""
    words = hash_words(texts)
    out: dict[str, list] = {"n_shingles": [], "set_digest": [], "keys": []}
    for n in range(len(texts)):
        members = np.unique(shingles(words.of(n)))
        out["n_shingles"].append(len(members))
        out["set_digest"].append(hashlib.blake2b(members.tobytes(), digest_size=16).digest() if len(members) else None)
        out["keys"].append(band_keys(signature(members)) if len(members) else None)
    return out


def shingle_sets(texts: list[str]) -> dict:
    words = hash_words(texts)
    return {"members": [np.unique(shingles(words.of(n))).tobytes() for n in range(len(texts))]}


def similar(left: pd.Series, right: pd.Series) -> pd.Series:
    found = []
    for a, b in zip(left, right):
        both, union = shared_share(np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64))
        found.append(100 * both >= LEAST_SHARED * union)
    return pd.Series(found, dtype=bool)


def confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs ``a, b`` whose full shingle sets are similar enough."""
    left = sets.select(F.col("node").alias("a"), F.col("members").alias("members_a"))
    right = sets.select(F.col("node").alias("b"), F.col("members").alias("members_b"))
    enough = F.pandas_udf(similar, "boolean")
    return pairs.join(left, "a").join(right, "b").where(enough("members_a", "members_b")).select("a", "b")


def first_pairs(buckets: DataFrame) -> DataFrame:
    """Pairs to compare: all in small buckets, in others each document with the most central one.

    A document is central when it shares its buckets with many others, as the original of many edited copies does.
    """
    central = buckets.groupBy("node").agg(F.sum("size").alias("shared"))
    ranked = Window.partitionBy("key").orderBy(F.desc("shared"), "node")
    earlier = [F.lag("node", n).over(ranked).alias(f"back{n}") for n in range(1, SMALL_BUCKET)]
    seen = buckets.join(central, "node").select("size", "node", F.first("node").over(ranked).alias("hub"), *earlier)
    few = F.array_compact(F.array(*(f"back{n}" for n in range(1, SMALL_BUCKET))))
    others = F.when(F.col("size") <= SMALL_BUCKET, few).otherwise(F.array("hub"))
    return ordered(seen.select("node", F.explode(others).alias("other")))


def ordered(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b")).where("a < b").distinct()


def remaining_links(buckets: DataFrame, groups: DataFrame, sets: DataFrame) -> DataFrame:
    """Links between documents of large buckets that are in different groups so far.

    Documents that share a large bucket also share its most central document, so they are gathered by that one.  Those
    outside the gathering's largest group are compared with all of it, in blocks of bounded size; only links leave a block.
    """
    large = buckets.where(F.col("size") > SMALL_BUCKET)
    central = buckets.groupBy("node").agg(F.sum("size").alias("shared"))
    hubs = large.join(central, "node").groupBy("key").agg(F.max_by("node", F.struct("shared", -F.col("node"))).alias("hub"))
    gathered = large.join(hubs, "key").select("hub", "node").distinct().join(groups, "node", "left")
    gathered = stage(gathered.select("hub", "node", F.coalesce("component", "node").alias("group")), "gathered")
    counted = gathered.groupBy("hub", "group").agg(F.count("*").alias("n")).groupBy("hub")
    main = counted.agg(F.max_by("group", F.struct("n", "group")).alias("main"), F.sum("n").alias("n"), F.max("n").alias("most"))
    main = main.where("n > most").withColumns({"blocks": F.ceil(F.col("n") / BLOCK), "outer": F.ceil((F.col("n") - F.col("most")) / BLOCK)})
    own = gathered.join(main, "hub").withColumn("hash", F.xxhash64("node"))
    inner_block, outer_block = F.expr("pmod(hash, blocks)"), F.expr("pmod(hash, outer)")
    every = own.select("hub", "node", "group", F.lit(False).alias("outside"), inner_block.alias("i"), F.explode(F.sequence(F.lit(0), F.col("outer") - 1)).alias("j"))
    outside = own.where("group <> main").select(
        "hub", "node", "group", F.lit(True).alias("outside"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("i"), outer_block.alias("j")
    )
    return every.unionByName(outside).join(sets, "node").groupBy("hub", "i", "j").applyInPandas(links_of_block, "a bigint, b bigint")


def links_of_block(rows: pd.DataFrame) -> pd.DataFrame:
    """For each outside document, a link into every other group of the block that it has one with."""
    sets = [np.frombuffer(members, np.uint64) for members in rows["members"]]
    sizes = np.array([len(members) for members in sets])
    distinct, code, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    shared = times[code] > 1
    owner, column = owner[shared], np.unique(code[shared], return_inverse=True)[1]
    outside = rows["outside"].to_numpy()
    outer, inner = np.flatnonzero(outside), np.flatnonzero(~outside)
    common = np.zeros((len(outer), len(inner)), np.float32)
    for start in range(0, int(column.max(initial=-1)) + 1, COLUMNS):
        here = (column >= start) & (column < start + COLUMNS)
        present = np.zeros((len(sets), COLUMNS), np.float32)
        present[owner[here], column[here] - start] = 1
        common += present[outer] @ present[inner].T
    union = sizes[outer][:, None] + sizes[inner] - common
    node, group = rows["node"].to_numpy(), rows["group"].to_numpy()
    linked = (100 * common >= LEAST_SHARED * union) & (group[outer][:, None] != group[inner])
    a, b = np.nonzero(linked)
    found = pd.DataFrame({"a": node[outer[a]], "b": node[inner[b]], "group": group[inner[b]]})
    return found.drop_duplicates(["a", "group"])[["a", "b"]]


def joined_groups(groups: DataFrame, links: DataFrame) -> DataFrame:
    """The groups after further links ``a, b``: only whole groups are joined, so the work follows the number of links."""
    ends = links.select("a", "b")
    for end in ("a", "b"):
        own = groups.select(F.col("node").alias(end), "component")
        ends = ends.join(own, end, "left").withColumn(end, F.coalesce("component", end)).drop("component")
    tops = connected_components(ends).select(F.col("node").alias("component"), F.col("component").alias("top"))
    known = groups.join(tops, "component", "left").select("node", F.coalesce("top", "component").alias("component"))
    alone = tops.join(groups, tops["component"] == groups["node"], "left_anti")  # nodes without a link so far
    return known.unionByName(alone.select(F.col("component").alias("node"), F.col("top").alias("component")))


def group_near_copies(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Put every document in a group of near copies.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id that links reach, its own included), ``kept``
    (the document has that id) and the row's address.  Texts without words are linked with nothing.  Rows that share an
    id are taken as one document; a row without an id forms no link, has no component and is kept.
    """
    source = addressable(docs, "near-dedup")
    keep = list(zip(("row_file", "row_index"), address()))
    fields = "n_shingles bigint, set_digest binary, keys array<bigint>"
    described = stage(map_texts(source, lambda: describe, fields, id_col=id_col, text_col=text_col, keep=keep), "signatures")
    usable = described.where("doc_id is not null and set_digest is not null")

    nodes = usable.groupBy("set_digest").agg(F.min("doc_id").alias("node"))
    same = usable.join(nodes, "set_digest").where("doc_id <> node").select(F.col("doc_id").alias("a"), F.col("node").alias("b"))
    single = usable.join(nodes, (usable["set_digest"] == nodes["set_digest"]) & (usable["doc_id"] == nodes["node"]), "left_semi")
    keyed = single.select(F.col("doc_id").alias("node"), F.explode("keys").alias("key"))
    counted = keyed.select("node", "key", F.count("*").over(Window.partitionBy("key")).alias("size"))
    buckets = stage(counted.where("size > 1"), "buckets")

    wanted = buckets.select(F.col("node").alias("doc_id")).distinct()
    texts = source.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).join(wanted, "doc_id", "left_semi")
    sets = map_texts(texts, lambda: shingle_sets, "members binary").select(F.col("doc_id").alias("node"), "members")
    sets = stage(sets, "shingle-sets")

    links = stage(same.unionByName(confirmed(first_pairs(buckets), sets)), "confirmed")
    groups = stage(connected_components(links), "groups")
    more = stage(remaining_links(buckets, groups, sets), "confirmed")
    if not more.isEmpty():
        groups = stage(joined_groups(groups, more), "groups")
    grouped = described.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    component = F.coalesce("component", "doc_id")
    return grouped.select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"), "row_file", "row_index"
    )


def drop_near_copies(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One document of each group of near copies, with all its columns."""
    docs = addressable(docs, "near-dedup")
    return without_rows(docs, group_near_copies(docs, id_col=id_col, text_col=text_col).where("not kept"))
