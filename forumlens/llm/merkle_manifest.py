"""A Merkle tree over a data set: one root that vouches for every document, and a short proof for each.

Every document is a leaf below its group, such as its language; leaves stand in order of their ids, and up to eight
neighbours share a parent.  The groups' roots are the leaves of a last tree in the same way.

A document's place comes from a rank query, not from sorting the documents: each group's ids form a compressed bitmap
of 64-bit words, with the number of ids before every word beside it.  Digests then go to slot arrays, keyed by
their place, and one task reduces the levels within an array.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Mapping, Sequence
from functools import reduce
from itertools import batched

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StructField, StructType

from forumlens.llm.frames import address, let_workers_import, stage
from forumlens.operators.running import running_totals

#: Children of a node, and levels that one slot array reduces.
FANOUT, LEVELS = 8, 3
SLOTS = FANOUT**LEVELS
#: Characters of a digest.
WIDTH = 64

#: Where a document stands among its group's, from the word of its id in the group's bitmap.
POSITION_SQL = "ids_before + bit_count(bits & ~shiftleft(-1L, cast(doc_id & 63 as int)))"
#: What leads from a node to the roots: its proof, and the roots of its group and of the whole.
PATH = "siblings string, steps string, roots array<string>"


def leaf_digest(values: Sequence[Column]) -> Column:
    """SHA-256 over the values in a row: ``-`` for null, else the UTF-8 byte count, ``:`` and the value as text."""
    parts = []
    for value in values:
        text = value.cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def combine(digests: Sequence[str]) -> str:
    """The digest of a node from its children's, as lower-case hex text."""
    return hashlib.sha256("".join(digests).encode()).hexdigest()


def climb(leaves: Sequence[str], height: int) -> list[list[str]]:
    """``height`` levels above the leaves and the leaves themselves, lowest first."""
    levels = [list(leaves)]
    for _ in range(height):
        levels.append([combine(run) for run in batched(levels[-1], FANOUT)])
    return levels


def height_in_array(size: int) -> int:
    """Levels to reduce in the slot arrays of a tree that has ``size`` nodes at this height."""
    height = 0
    while size > 1 and height < LEVELS:
        size, height = -(-size // FANOUT), height + 1
    return height


def sibling_steps(levels: Sequence[Sequence[str]]) -> list[list[tuple[str, str]]]:
    """Per level but the last, each node's siblings in a row and its step: its slot and their number, a digit each."""
    steps = []
    for level in levels[:-1]:
        found = []
        for run in batched(level, FANOUT):
            text = "".join(run)
            found += [(text[: WIDTH * n] + text[WIDTH * (n + 1) :], f"{n}{len(run) - 1}") for n in range(len(run))]
        steps.append(found)
    return steps


def fold(leaf: str, siblings: str, steps: str) -> str:
    """The root that a leaf's digest leads to along a proof."""
    at = 0
    for slot, others in zip(steps[::2], steps[1::2]):
        middle, end = at + WIDTH * int(slot), at + WIDTH * int(others)
        leaf = combine((siblings[at:middle], leaf, siblings[middle:end]))
        at = end
    return leaf


def build(nodes: DataFrame, sizes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """The slot arrays of a forest from the bottom up, and the root of each tree as ``tree, digest``.

    ``nodes`` has the leaves' ``tree, position, digest`` and any other columns, ``sizes`` the leaves of each ``tree``.
    """

    @F.pandas_udf("string")
    def top_of(nodes, size):
        return pd.Series([climb(n, height_in_array(s))[-1][0] for n, s in zip(nodes, size)], dtype=object)

    layers, roots = [], []
    while True:
        fields = F.struct((F.col("position") % SLOTS).alias("slot"), *[c for c in nodes.columns if c not in ("tree", "position")])
        arrays = nodes.groupBy("tree", F.expr(f"position div {SLOTS}").alias("block")).agg(F.sort_array(F.collect_list(fields)).alias("nodes"))
        arrays = arrays.join(sizes, "tree").withColumn("above", top_of("nodes.digest", "size"))
        layers.append(stage(arrays, "slot-arrays"))
        roots.append(layers[-1].where(F.col("size") <= SLOTS).select("tree", F.col("above").alias("digest")))
        higher = layers[-1].where(F.col("size") > SLOTS)
        if higher.isEmpty():
            return layers, reduce(DataFrame.unionByName, roots)
        nodes = higher.select("tree", F.col("block").alias("position"), F.col("above").alias("digest"))
        sizes = sizes.where(F.col("size") > SLOTS).select("tree", F.ceil(F.col("size") / SLOTS).alias("size"))


def paths(layers: list[DataFrame], above: DataFrame) -> DataFrame:
    """The path of every leaf of a forest, with the leaf's columns; ``above`` has the path of each tree's root."""
    whole = above
    for arrays in reversed(layers):
        # A tree's last array lies below its root, the others below the arrays' nodes one layer up.
        under = arrays.where(F.col("size") <= SLOTS).join(whole, "tree")
        if arrays is not layers[-1]:
            inner = above.withColumnRenamed("position", "block").drop("digest")
            under = under.unionByName(arrays.where(F.col("size") > SLOTS).join(inner, ["tree", "block"]))
        above = unfold_arrays(under)
    return above


def unfold_arrays(arrays: DataFrame) -> DataFrame:
    """One row per node of slot arrays that have their own path: ``tree, position``, the node's columns and its path."""
    node = [field for field in arrays.schema["nodes"].dataType.elementType.fields if field.name != "slot"]
    schema = StructType([arrays.schema["tree"], StructField("position", LongType()), *node, *StructType.fromDDL(PATH).fields])

    def unfold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow = to_arrow_schema(schema)
        for row in (batch.slice(n, 1).to_pylist()[0] for batch in batches for n in range(batch.num_rows)):
            nodes = row["nodes"]
            steps = sibling_steps(climb([node["digest"] for node in nodes], height_in_array(row["size"])))
            rows = []
            for n, node in enumerate(nodes):
                way = [level[n // FANOUT**height] for height, level in enumerate(steps)]
                node["tree"], node["position"], node["roots"] = row["tree"], row["block"] * SLOTS + n, row["roots"]
                node["siblings"] = "".join(siblings for siblings, _ in way) + row["siblings"]
                node["steps"] = "".join(step for _, step in way) + row["steps"]
                rows.append(node)
            yield pa.RecordBatch.from_pylist(rows, schema=arrow)

    return arrays.select("tree", "block", "size", "nodes", "siblings", "steps", "roots").mapInArrow(unfold, schema)


def merkle_proofs(
    docs: DataFrame,
    columns: Sequence[str],
    *,
    group_col: str = "lang",
    id_col: str = "doc_id",
    found: Mapping[str, Column] | None = None,
) -> DataFrame:
    """One row per document: its leaf, the roots above it, its proof, and where the proof leads from the values found.

    ``columns`` are what a leaf vouches for.  ``found`` gives, for some of them, the values that a copy of the data
    set holds now; the others count as unchanged.  Returns ``doc_id, leaf, position, subroot, root, siblings, steps,
    folded_root``.  ``siblings`` and ``steps`` are the proof as ``fold`` takes it, and the copy of a document is intact
    where ``folded_root`` equals ``root``.

    The groups stand in the order of their bytes, null first.  A row without an id has a leaf but no place in a tree:
    its other columns are null.  Of rows that share group and id, one with the smallest leaf digest has the place, and the
    others are like rows without an id.  No documents give no rows.
    """
    let_workers_import(docs.sparkSession)
    values = [F.col(name) for name in columns]
    changed = [(found or {}).get(name, F.col(name)) for name in columns]
    group, ident = F.col(group_col).cast("string"), F.col(id_col).cast("bigint")
    leaves = docs.select(
        F.coalesce(F.concat(F.lit("="), group), F.lit("")).alias("tree"),
        ident.alias("doc_id"),
        F.shiftright(ident, 6).alias("word"),
        leaf_digest(values).alias("digest"),
        leaf_digest(changed).alias("found"),
    )
    leaves = stage(leaves, "leaves").select("*", *address())
    bit = F.expr("shiftleft(1L, cast(doc_id & 63 as int))")
    words = leaves.where("doc_id is not null").groupBy("tree", "word").agg(F.bit_or(bit).alias("bits"), F.count("*").alias("n_rows"))
    words = stage(running_totals(words.withColumn("ids", F.bit_count("bits").cast("bigint")), ["tree"], ["word"], ["ids"]), "id-bitmaps")
    placed = leaves.join(words, ["tree", "word"]).withColumn("position", F.expr(POSITION_SQL))

    node = ["tree", "position", "digest", "doc_id", "found"]
    unplaced = leaves.where("doc_id is null").select("doc_id", "digest")
    if not words.where("n_rows > ids").isEmpty():
        shared = placed.where("n_rows > ids")
        first = shared.groupBy("tree", "position").agg(F.min(F.struct("digest", "doc_id", "found", "row_file", "row_index")).alias("first"))
        first = stage(first.select("tree", "position", "first.*"), "first-of-id")
        unplaced = unplaced.unionByName(shared.join(first, ["row_file", "row_index"], "left_anti").select("doc_id", "digest"))
        placed = placed.where("n_rows = ids").select(*node).unionByName(first.select(*node))

    layers, subroots = build(placed.select(*node), words.groupBy("tree").agg(F.sum("ids").alias("size")))
    groups = running_totals(subroots.selectExpr("'' as top", "tree", "digest", "1L as one"), ["top"], ["tree"], ["one"])
    groups = stage(groups.selectExpr("top as tree", "one_before as position", "digest", "tree as below"), "subroots")
    top_layers, root = build(groups, groups.groupBy("tree").agg(F.count("*").alias("size")))
    over = paths(top_layers, root.select("tree", F.lit("").alias("siblings"), F.lit("").alias("steps"), F.array("digest").alias("roots")))
    over = over.select(F.col("below").alias("tree"), "siblings", "steps", F.concat(F.array("digest"), "roots").alias("roots"))

    @F.pandas_udf("string")
    def folded(found, siblings, steps):
        return pd.Series([fold(*proof) for proof in zip(found, siblings, steps)], dtype=object)

    proofs = paths(layers, over).select(
        "doc_id",
        F.col("digest").alias("leaf"),
        "position",
        F.col("roots")[0].alias("subroot"),
        F.col("roots")[1].alias("root"),
        "siblings",
        "steps",
        folded("found", "siblings", "steps").alias("folded_root"),
    )
    return proofs.unionByName(unplaced.withColumnRenamed("digest", "leaf"), allowMissingColumns=True)
