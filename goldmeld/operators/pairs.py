"""Skew-safe enumeration of record pairs that share a key.

Every pair inside a key group is part of the result of an equality rule, so a
group of ``n`` records yields ``n (n - 1) / 2`` pairs however the join is
planned.  What the plan can avoid is producing all of them in one task: groups
larger than ``bucket_rows`` are salted.  Each record of such a group draws a
bucket ``b`` in ``[0, s)`` from a hash of its id and is copied to the ``s`` cells
``(min(b, x), max(b, x))``; a pair of records with buckets ``b1 <= b2`` then meets
in exactly one cell, ``(b1, b2)``.  The group's work is spread over
``s (s + 1) / 2`` tasks at the price of copying its rows ``s`` times.  Groups of
one record never reach the join.

Where two groups are linked by different keys, or hold rows of two tables, both are
cut into buckets and every pair of buckets is a cell of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from goldmeld.sources.store import materialize

# Records of one key group that one side of one join task handles.
DEFAULT_BUCKET_ROWS = 2000


def group_sizes(rows: DataFrame, group_cols: list[str]) -> DataFrame:
    """Number of rows per key group (partially aggregated before the shuffle)."""
    return rows.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("n_records"))


def _shared_rows(keyed: DataFrame, group_cols: list[str]) -> DataFrame:
    """The distinct rows whose key another row may have too.

    Most keys occur once.  A count of short key hashes tells which, so that only the other
    rows go through the shuffles that follow; equal hashes of different keys merely keep
    rows that pair with nothing.
    """
    hashed = keyed.withColumn("_hash", F.xxhash64(*group_cols))
    shared = hashed.groupBy("_hash").agg(F.count(F.lit(1)).alias("_n")).where("_n >= 2").select("_hash")
    return hashed.join(shared, "_hash", "left_semi").drop("_hash").distinct().transform(materialize)


def self_pairs(
    rows: DataFrame,
    group_cols: list[str],
    id_col: str = "id",
    bucket_rows: int = DEFAULT_BUCKET_ROWS,
) -> DataFrame:
    """All pairs ``id_1 < id_2`` of rows that share every ``group_cols`` value.

    ``rows`` must not hold NULL keys that are meant never to match; NULLs inside
    array keys compare equal in Spark.  Returns ``group_cols`` plus ``id_1, id_2``.
    """
    keyed = _shared_rows(rows.select(*group_cols, F.col(id_col).alias("_id")), group_cols)
    sizes = group_sizes(keyed, group_cols).where(F.col("n_records") >= 2)
    salt = F.ceil(F.col("n_records") / F.lit(bucket_rows)).cast("int")
    bucket = F.pmod(F.xxhash64("_id"), salt.cast("long")).cast("int")
    sized = keyed.join(sizes, group_cols).select(*group_cols, "_id", salt.alias("_s"), bucket.alias("_b"))
    cells = sized.select(
        *group_cols,
        "_id",
        "_b",
        F.explode(F.sequence(F.lit(0), F.col("_s") - 1)).alias("_x"),
    ).select(
        *group_cols,
        "_id",
        "_b",
        F.least("_b", "_x").alias("_lo"),
        F.greatest("_b", "_x").alias("_hi"),
    )
    left = cells.select(
        *group_cols, "_lo", "_hi", F.col("_id").alias("id_1"), F.col("_b").alias("_b1")
    )
    right = cells.select(
        *group_cols, "_lo", "_hi", F.col("_id").alias("id_2"), F.col("_b").alias("_b2")
    )
    joined = left.join(right, [*group_cols, "_lo", "_hi"])
    return joined.where(
        (F.col("id_1") < F.col("id_2"))
        & ((F.col("_b1") != F.col("_b2")) | (F.col("_lo") == F.col("_hi")))
    ).select(*group_cols, "id_1", "id_2")


def linked_pairs(
    left: DataFrame,
    right: DataFrame,
    links: DataFrame,
    left_key: list[str],
    right_key: list[str],
    left_id: str,
    right_id: str,
    bucket_rows: int = DEFAULT_BUCKET_ROWS,
) -> DataFrame:
    """Every pair of a left and a right row whose keys are linked.

    ``links`` has one row per pair of keys, and its other columns are kept.  Groups of
    more than ``bucket_rows`` rows are dealt into buckets by a hash of their ids; only
    their sizes are joined to the rows, which costs little where no group is large.
    """
    cells = links
    dealt = []
    for rows, key, id_col, side in ((left, left_key, left_id, "_left"), (right, right_key, right_id, "_right")):
        large = (
            group_sizes(rows, key)
            .where(F.col("n_records") > bucket_rows)
            .select(*key, F.ceil(F.col("n_records") / F.lit(bucket_rows)).alias("_buckets"))
        )
        buckets = F.coalesce(F.col("_buckets"), F.lit(1).cast("long"))
        dealt.append(rows.join(large, key, "left").withColumn(side, F.pmod(F.xxhash64(id_col), buckets)).drop("_buckets"))
        cells = (
            cells.join(large, key, "left")
            .withColumn(side, F.explode(F.sequence(F.lit(0).cast("long"), buckets - 1)))
            .drop("_buckets")
        )
    return dealt[0].join(cells, [*left_key, "_left"]).join(dealt[1], [*right_key, "_right"]).drop("_left", "_right")
