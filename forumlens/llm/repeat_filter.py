"""A Bloom filter of keys that occur twice or more, built in one pass and bounded in size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlens.llm.word_hashes import mix

#: Bits of the filter: 16 for each row, up to 32 MB.
BITS_PER_ROW, LEAST_BITS, MOST_BITS = 16, 1 << 16, 1 << 28
SEGMENTS = 64


def filter_positions(keys: np.ndarray, bits: int, hashes: int = 2) -> np.ndarray:
    """One or two filter positions for each 64-bit key, as rows."""
    values = keys.astype(np.int64).view(np.uint64)
    return (np.stack([values, mix(values)][:hashes], axis=1) % np.uint64(bits)).astype(np.int64)


def gathered(batches: Iterator[pa.RecordBatch], least: int = 1 << 19) -> Iterator[np.ndarray]:
    """The column ``key`` of many batches at a time, so that each segment gets few and long lists of positions."""
    held, count = [], 0
    for batch in batches:
        held.append(batch.column("key").to_numpy())
        count += batch.num_rows
        if count >= least:
            yield np.concatenate(held)
            held, count = [], 0
    if count:
        yield np.concatenate(held)


def repeated_filter(keys: DataFrame, bits: int, hashes: int = 2) -> np.ndarray:
    """The Bloom filter of 64-bit keys (the column ``key``) met twice or more, as packed bits.

    Tasks send the positions that they meet, each twice at most, to the task that holds the segment;
    that task keeps two bits for each position.
    """
    span = bits // SEGMENTS

    def positions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for values in gathered(batches):
            places, times = np.unique(filter_positions(values, bits, hashes), return_counts=True)
            for name, chosen in (("once", times == 1), ("often", times > 1)):
                own = places[chosen]
                edges = np.searchsorted(own, np.arange(SEGMENTS + 1) * span)
                cells = [(own[a:b] % span).astype("<u4").tobytes() for a, b in zip(edges, edges[1:])]
                yield pa.RecordBatch.from_pydict(
                    {"segment": pa.array(range(SEGMENTS), pa.int32()), "often": [name == "often"] * SEGMENTS, "places": cells}
                )

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[int, np.ndarray] = {}
        for row in (row for batch in batches for row in batch.to_pylist()):
            counts = seen.setdefault(row["segment"], np.zeros(span, np.uint8))
            places = np.frombuffer(row["places"], "<u4")
            counts[places] = 2 if row["often"] else np.minimum(counts[places] + 1, 2)
        for segment, counts in seen.items():
            yield pa.RecordBatch.from_pydict({"segment": pa.array([segment], pa.int32()), "bits": [np.packbits(counts == 2).tobytes()]})

    met = keys.select("key").mapInArrow(positions, "segment int, often boolean, places binary")
    merged = met.repartition(SEGMENTS, "segment").mapInArrow(merge, "segment int, bits binary")
    packed = np.zeros((SEGMENTS, span // 8), np.uint8)
    for segment, part in merged.collect():  # bits / 8 bytes in all
        packed[segment] = np.frombuffer(part, np.uint8)
    return packed.ravel()


def repeat_lookup(keys: DataFrame, hashes: int = 2) -> Callable[[np.ndarray], np.ndarray]:
    """A function for tasks that tells which 64-bit keys may occur twice or more in the column ``key``.

    It is false only for keys that occur once.  Beyond about 17 million keys the filter lets more and more single
    keys through; the answer is then less useful and never wrong.  One of the two ``hashes`` halves what is shuffled to build
    the filter, and serves better where there are many keys.
    """
    wanted = keys.count() * BITS_PER_ROW
    bits = min(MOST_BITS, max(LEAST_BITS, 1 << (wanted - 1).bit_length() if wanted else 0))
    repeated = keys.sparkSession.sparkContext.broadcast(repeated_filter(keys, bits, hashes))

    def maybe_repeated(values: np.ndarray) -> np.ndarray:
        places = filter_positions(values, bits, hashes)
        found = repeated.value[places >> 3] >> (7 - (places & 7)).astype(np.uint8) & 1
        return found.all(axis=1)

    return maybe_repeated


def with_repeat_flag(rows: DataFrame, keys: DataFrame, name: str, hashes: int = 2) -> DataFrame:
    """Add the boolean ``name``: false only where the row's ``key`` occurs once in ``keys``."""
    lookup = repeat_lookup(keys, hashes)

    @F.pandas_udf("boolean")
    def maybe_repeated(key: pd.Series) -> pd.Series:
        return pd.Series(lookup(key.to_numpy()))

    return rows.withColumn(name, maybe_repeated("key"))
