"""SimHash fingerprints of texts, and the texts whose fingerprints differ in few bits.

Every word and every pair of neighbouring words votes with its weight, one plus the
logarithm of its count in the text, for or against each of 128 bits.  Texts that
share most of their words agree in most bits, and unrelated texts in about half.

Fingerprints within a radius of r bits are found through permuted tables.  The bits
are cut into r + 2 blocks.  Two fingerprints that differ in at most r bits agree in at
least two whole blocks, so there is one table for every two blocks, and only
fingerprints that agree in both are compared.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from goldmeld.llm.texts import hashed_words, small, staged, window_hashes
from goldmeld.operators.graph import component_labels

BITS = 128
_SALTS = np.array([0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93], dtype=np.uint64)
_BYTES = BITS // 8
_BYTE_OFFSETS = 256 * np.arange(_BYTES)
_SET_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.float64)
# Terms whose votes are counted in one step.
_TERMS_AT_ONCE = 1 << 16
# Fingerprints with one key that are compared in one step.
_ROWS_AT_ONCE = 1 << 14


def simhash(words: np.ndarray) -> str:
    """The fingerprint of one text, given as the hashes of its words, as 32 hexadecimal
    digits.  A text without words has only zeros."""
    terms, counts = np.unique(np.concatenate([words, window_hashes(words, 2)]), return_counts=True)
    # Whole numbers, so that sums are exact and equal texts get equal fingerprints.
    weights = np.rint(16 * (1 + np.log(counts)))
    by_byte = np.zeros(_BYTES * 256)
    for start in range(0, len(terms), _TERMS_AT_ONCE):
        hashes = terms[start : start + _TERMS_AT_ONCE, None] * _SALTS
        hashes ^= hashes >> np.uint64(32)
        hashes *= _SALTS[::-1]
        hashes ^= hashes >> np.uint64(29)
        values = hashes.view(np.uint8) + _BYTE_OFFSETS
        repeated = np.repeat(weights[start : start + _TERMS_AT_ONCE], _BYTES)
        by_byte += np.bincount(values.ravel(), repeated, len(by_byte))
    # Each byte value's weight counts for the bits that are set in it.
    votes = by_byte.reshape(_BYTES, 256) @ _SET_BITS
    return np.packbits(2 * votes > weights.sum()).tobytes().hex()


def with_fingerprints(docs: DataFrame, columns: dict[str, str]) -> DataFrame:
    """``docs`` with texts replaced by their fingerprints.

    ``columns`` names for each text column the column that takes its place.  NULL counts
    as empty.  Other columns, repeated rows and the order of columns stay as they are,
    and an empty table stays empty.  Texts of any length are read whole, with bounded
    memory for all but their words.  ASCII case and the kind and number of blanks make no
    difference.
    """
    new = [columns.get(name, name) for name in docs.columns]
    if len(set(new)) < len(new):
        raise ValueError(f"a fingerprint column has the name of another column: {new}")

    def prints(texts: pa.StringArray) -> pa.StringArray:
        bounds, words = hashed_words(pc.ascii_lower(texts))
        return pa.array([simhash(words[start:end]) for start, end in zip(bounds, bounds[1:])], pa.string())

    def run(batches):
        for batch in small(batches):
            arrays = [
                prints(array) if name in columns else array for name, array in zip(batch.schema.names, batch.columns)
            ]
            yield pa.RecordBatch.from_arrays(arrays, new)

    fields = [
        StructField(columns[f.name], StringType()) if f.name in columns else f for f in docs.schema.fields
    ]
    return docs.mapInArrow(run, StructType(fields))


def likeness(one: str | Column, other: str | Column) -> Column:
    """The share of equal bits of two fingerprints, from 0 to 1."""
    one, other = (F.col(c) if isinstance(c, str) else c for c in (one, other))

    def half(fingerprint: Column, start: int) -> Column:
        return F.conv(F.substring(fingerprint, start, 16), 16, -10).cast("bigint")

    apart = sum(F.bit_count(half(one, start).bitwiseXOR(half(other, start))) for start in (1, 17))
    return 1 - apart / F.lit(float(BITS))


@lru_cache
def _orders(radius: int) -> list[np.ndarray]:
    """For each table the order of its bits: two whole blocks, then the others."""
    blocks = np.array_split(np.arange(BITS), radius + 2)
    return [
        np.concatenate([blocks[i], blocks[j], *(b for k, b in enumerate(blocks) if k not in (i, j))])
        for i, j in itertools.combinations(range(len(blocks)), 2)
    ]


def _key_shift(radius: int) -> int:
    """How far a permuted fingerprint's first 64 bits are shifted to leave only the bits of
    the two leading blocks."""
    return 64 - min(64, 2 * (BITS // (radius + 2)))


def _bits(prints: np.ndarray) -> np.ndarray:
    """Rows of two 64-bit numbers as rows of bits."""
    return np.unpackbits(prints.astype(">u8").view(np.uint8).reshape(-1, BITS // 8), axis=1)


def _numbers(bits: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(np.packbits(bits, axis=1)).view(">u8").astype(np.uint64)


def _spanning_links(prints: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect all fingerprints within the radius of each other, directly or
    through others, without returning every pair.  Each fingerprint is compared only
    with those that aren't connected yet."""
    left = np.arange(len(prints))
    while len(left) > 1:
        front, left = [left[0]], left[1:]
        while front and len(left):
            at = front.pop()
            near = np.bitwise_count(prints[left] ^ prints[at]).sum(axis=1, dtype=np.int64) <= radius
            if near.any():
                found, left = left[near], left[~near]
                front.extend(found)
                yield np.full(len(found), at), found


def _links(table: int, prints: np.ndarray, radius: int) -> Iterator[pa.RecordBatch]:
    """The same links, as pairs ``a, b`` of fingerprints with their bits in order again."""
    found = list(_spanning_links(prints, radius))
    if found:
        back = np.argsort(_orders(radius)[table])
        sides = (_bits(prints[np.concatenate(side)])[:, back] for side in zip(*found))
        sides = (pa.array([row.tobytes().hex() for row in np.packbits(side, axis=1)]) for side in sides)
        yield pa.RecordBatch.from_arrays([*sides], ["a", "b"])


_FOUND = "a string, b string, table int, key bigint, part int, prints binary"
_NAMES = ["a", "b", "table", "key", "part", "prints"]


def _compared(radius: int):
    """Streams rows ``table, high, low`` in this order.  Groups with one key give links
    ``a, b``; groups too large for one step also leave their parts, packed, so that
    other tasks can compare one part with another."""
    shift = np.uint64(_key_shift(radius))

    def run(batches):
        group, number, held = None, 0, []

        def close(prints, last):
            for links in _links(group[0], prints, radius):
                empty = [pa.nulls(len(links), t) for t in (pa.int32(), pa.int64(), pa.int32(), pa.binary())]
                yield pa.RecordBatch.from_arrays([*links.columns, *empty], _NAMES)
            if number or not last:
                values = [None, None, *group, number, prints.tobytes()]
                types = (pa.string(), pa.string(), pa.int32(), pa.int64(), pa.int32(), pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, types)], _NAMES)

        for batch in batches:
            tables = batch.column(0).to_numpy()
            prints = np.stack([c.to_numpy() for c in batch.columns[1:]], axis=1).view(np.uint64)
            keys = (prints[:, 0] >> shift).view(np.int64)
            cuts = np.flatnonzero((np.diff(keys) != 0) | (np.diff(tables) != 0)) + 1
            for start, end in itertools.pairwise([0, *cuts.tolist(), len(keys)]):
                if start == end:
                    continue
                here = (int(tables[start]), int(keys[start]))
                if here != group:
                    if len(held) > 1 or number:
                        yield from close(held, last=True)
                    group, number, held = here, 0, held[:0]
                held = np.concatenate([held, prints[start:end]]) if len(held) else prints[start:end]
                while len(held) > _ROWS_AT_ONCE:
                    yield from close(held[:_ROWS_AT_ONCE], last=False)
                    number, held = number + 1, held[_ROWS_AT_ONCE:]
        if len(held) > 1 or number:
            yield from close(held, last=True)

    return run


def _between_parts(parts: DataFrame, radius: int) -> DataFrame:
    """Links between different parts of one large group."""

    def run(batches):
        for batch in batches:
            for row in batch.to_pylist():
                prints = np.frombuffer(row["prints"] + row["others"], np.uint64).reshape(-1, 2)
                yield from _links(row["table"], prints, radius)

    others = parts.select("table", "key", F.col("part").alias("_part"), F.col("prints").alias("others"))
    cells = parts.join(others, ["table", "key"]).where("part < _part")
    # Each pair of parts is work for a task of its own, however few bytes it has.
    cells = cells.repartition(parts.sparkSession.sparkContext.defaultParallelism, "table", "key", "part", "_part")
    return cells.select("table", "prints", "others").mapInArrow(run, "a string, b string")


def fingerprint_groups(
    prints: DataFrame, radius: int = 6, id_col: str = "doc_id", print_col: str = "fingerprint"
) -> DataFrame:
    """``fingerprint, group_id``, one row for each different fingerprint.

    Fingerprints that differ in at most ``radius`` bits, directly or through others, are
    one group, named after the smallest id among all their rows.  None are missed.  Equal
    fingerprints are compared once, however many rows have them.  NULL fingerprints
    belong to no group; rows with a NULL id count, but name no group unless all ids of a
    fingerprint are NULL, which makes its ``group_id`` NULL.  An empty table gives an
    empty result.  Different fingerprints that share two blocks and aren't linked are
    compared pair by pair, which grows with the square of their number.
    """
    different = staged(
        prints.where(F.col(print_col).isNotNull())
        .groupBy(F.col(print_col).alias("fingerprint"))
        .agg(F.min(id_col).alias("id")),
        "fingerprints",
    )

    def permuted(batches):
        for batch in batches:
            values = np.frombuffer(bytes.fromhex("".join(batch.column(0).to_pylist())), dtype=">u8")
            bits = _bits(values.reshape(-1, 2))
            for table, order in enumerate(_orders(radius)):
                halves = _numbers(bits[:, order]).view(np.int64).T
                columns = [pa.array(np.full(len(bits), table, np.int32)), *(pa.array(half) for half in halves)]
                yield pa.RecordBatch.from_arrays(columns, ["table", "high", "low"])

    tables = different.where("id IS NOT NULL").select("fingerprint")
    tables = tables.mapInArrow(permuted, "table int, high bigint, low bigint")
    dealt = tables.repartition("table", F.shiftrightunsigned("high", _key_shift(radius)))
    found = staged(dealt.sortWithinPartitions("table", "high").mapInArrow(_compared(radius), _FOUND), "fingerprint-links")
    parts = found.where("a IS NULL").select("table", "key", "part", "prints")
    links = found.where("a IS NOT NULL").select("a", "b").unionByName(_between_parts(parts, radius)).distinct()
    for side in ("a", "b"):
        ids = different.select(F.col("fingerprint").alias(side), F.col("id").alias(f"{side}_id"))
        links = links.join(ids, side)
    labels = component_labels(links.select(F.col("a_id").alias("a"), F.col("b_id").alias("b")))
    return different.join(labels, "id", "left").select("fingerprint", F.coalesce("label", "id").alias("group_id"))
