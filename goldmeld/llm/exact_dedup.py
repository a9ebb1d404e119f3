"""Exact deduplication with a two-pass Bloom filter, in SQL functions only.

The first pass counts how often each slot of the filter is hit and keeps the slots
hit twice or more, packed into bitmaps.  The second pass tests every row against
them: a row with a slot that nobody else hit has no copy and goes straight to the
result, and only the others are shuffled and grouped by their full digest.  The
filter has a fixed size, so broadcasting it is safe at any input size; a fuller
filter lets more rows through to the grouping and never changes the result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from goldmeld.llm.texts import staged

# 2**26 bits are 8 MB of bitmaps; one bitmap of Spark's bitmap functions holds 2**15 bits.
FILTER_BITS = 26
BLANKS = " \t\n\x0b\x0c\r"


def _slots(digest: Column, filter_bits: int) -> Column:
    """Two slots of the filter for a digest."""
    return F.array(*(F.pmod(F.xxhash64(digest, F.lit(i)), F.lit(1 << filter_bits)) for i in range(2)))


def bitmaps(slots: DataFrame) -> DataFrame:
    """``bucket, bits``: the column ``slot`` packed into bitmaps."""
    return slots.groupBy(F.bitmap_bucket_number("slot").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits")
    )


def key_filter(keys: DataFrame, key: str, filter_bits: int = FILTER_BITS) -> DataFrame:
    """A Bloom filter of all values of ``key``, as bitmaps."""
    return bitmaps(keys.select(F.explode(_slots(F.col(key), filter_bits)).alias("slot")))


def repeat_filter(rows: DataFrame, key: str, filter_bits: int = FILTER_BITS) -> DataFrame:
    """A Bloom filter of the slots that two or more rows hit, as bitmaps."""
    slots = rows.select(F.explode(_slots(F.col(key), filter_bits)).alias("slot"))
    return bitmaps(slots.groupBy("slot").agg(F.count(F.lit(1)).alias("hits")).where("hits > 1"))


def _hit(slot: Column, bits: Column) -> Column:
    """Whether the bit of ``slot`` is set in its bitmap; no bitmap means no."""
    position = F.bitmap_bit_position(slot)
    byte = F.conv(F.hex(F.substring(bits, (position / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return F.coalesce(F.getbit(byte, (position % 8).cast("int")) == 1, F.lit(False))


def with_hits(rows: DataFrame, key: str, filters: DataFrame, filter_bits: int = FILTER_BITS) -> DataFrame:
    """``rows`` plus ``maybe``, false only where the filter holds no such ``key``.

    The broadcast side has at most 2**filter_bits bits."""
    tested = rows.withColumn("_slots", _slots(F.col(key), filter_bits))
    for i in range(2):
        slot = F.col("_slots")[i]
        side = F.broadcast(filters.select(F.col("bucket").alias("_bucket"), F.col("bits").alias("_bits")))
        tested = (
            tested.join(side, F.bitmap_bucket_number(slot) == F.col("_bucket"), "left")
            .withColumn(f"_hit{i}", _hit(slot, F.col("_bits")))
            .drop("_bucket", "_bits")
        )
    return tested.withColumn("maybe", F.col("_hit0") & F.col("_hit1")).drop("_slots", "_hit0", "_hit1")


def exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", filter_bits: int = FILTER_BITS
) -> DataFrame:
    """One row per input row: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Texts are equal when they agree after all ASCII blanks are deleted.  Of equal
    texts the one with the most characters stays, then the smallest id.  NULL
    counts as an empty text, all empty texts are equal, and other columns of
    ``docs`` are ignored.  A repeated row counts as a copy: each repeat is returned
    and all carry the same ``keep_id``.  Rows without an id lose to rows with one.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = staged(
        docs.select(
            F.col(id_col).alias("doc_id"),
            F.length(text).alias("n_chars"),
            F.unhex(F.sha2(F.translate(text, BLANKS, "").cast("binary"), 256)).alias("digest"),
        ),
        "digests",
    )
    tested = with_hits(rows, "digest", repeat_filter(rows, "digest", filter_bits), filter_bits)
    single = tested.where(~F.col("maybe")).select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), "digest"
    )
    candidates = tested.where("maybe").select("doc_id", "n_chars", "digest")
    # Written out, so that the join below may split a digest that many rows share.
    best = staged(
        candidates.groupBy("digest").agg(
            F.min(F.struct(F.col("doc_id").isNull(), -F.col("n_chars"), F.col("doc_id").alias("id")))["id"].alias("keep_id"),
            F.count(F.lit(1)).alias("group_size"),
        ),
        "groups",
    )
    grouped = candidates.join(best, "digest").select("doc_id", "keep_id", "group_size", "digest")
    return single.unionByName(grouped).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
