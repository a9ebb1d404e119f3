"""Re-pointing fact rows (sales) from source customer keys to golden records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from goldmeld.functions.text import ascii_lower

RELINKED_COLUMNS = (
    "id",
    "transaction_id",
    "product_id",
    "customer_master_id",
    "transaction_date",
    "quantity",
    "total_amount",
    "currency",
    "payment_method",
    "created_date",
    "updated_date",
)


def key_to_master(records: DataFrame, xwalk: DataFrame, key: str = "customer_id") -> DataFrame:
    """One row per non-NULL source key: the highest ``master_id`` over every master
    holding any record with that key, and how many records carry the key.

    Reducing the crosswalk to one row per key first means facts are joined once,
    to a table with a unique key, instead of fanning out through records and
    masters.
    """
    best = xwalk.groupBy("id").agg(F.max("master_id").alias("_best"))
    return (
        records.where(F.col(key).isNotNull())
        .select("id", key)
        .join(best, "id", "left")
        .groupBy(key)
        .agg(F.max("_best").alias("master_id"), F.count(F.lit(1)).alias("n_records"))
    )


def relink_facts(
    facts: DataFrame, keys: DataFrame, key: str = "customer_id", carried: tuple[str, ...] = ()
) -> DataFrame:
    """Facts whose key reaches a master, carrying that master as ``customer_master_id``,
    and the ``carried`` columns of ``keys``.

    Facts with a NULL or unknown key are dropped; amounts and all other columns
    are kept as they are.  ``keys`` has one row per key, so a hot customer key only
    skews the fact side, which adaptive execution splits; the key table is
    broadcast only when its measured size is under the broadcast threshold.
    """
    reached = keys.where(F.col("master_id").isNotNull()).select(
        key, F.col("master_id").alias("customer_master_id"), *[c for c in carried if c != key]
    )
    return facts.join(reached, key).select(*RELINKED_COLUMNS, *carried)


def moved_keys(before: DataFrame, now: DataFrame, key: str = "customer_id") -> DataFrame:
    """Keys that reach another master now than in an earlier key table, or reach one for
    the first time: the key, ``master_id`` and ``old_master_id``."""
    earlier = before.select(key, F.col("master_id").alias("old_master_id"))
    return (
        now.where(F.col("master_id").isNotNull())
        .join(earlier, key, "left")
        .where(~F.col("master_id").eqNullSafe(F.col("old_master_id")))
        .select(key, "master_id", "old_master_id")
    )


def current_versions(facts: DataFrame, keys: DataFrame, key: str = "customer_id") -> DataFrame:
    """The latest (highest id) version of each transaction, with the master that its
    own customer key reaches, the number of versions and the first one's amount.

    Versions are reduced before the join, so each transaction is joined once.
    """
    kept = ("id", key, "product_id", "transaction_date", "quantity", "total_amount", "currency")
    latest = facts.groupBy("transaction_id").agg(
        F.max_by(F.struct(*kept), "id").alias("_latest"),
        F.count(F.lit(1)).alias("n_versions"),
        F.min_by("total_amount", "id").alias("first_amount"),
    )
    masters = keys.select(key, F.col("master_id").alias("customer_master_id"))
    return (
        latest.select("transaction_id", "_latest.*", "n_versions", "first_amount")
        .join(masters, key, "left")
        .select("transaction_id", "id", "customer_master_id", *kept[2:], "n_versions", "first_amount")
    )


def orphan_facts(facts: DataFrame, keys: DataFrame, key: str = "customer_id") -> DataFrame:
    """Facts that reach no master, with the reason: ``null_key``, ``case_mismatch``
    (a key matches only when ASCII case is ignored) or ``unknown_key``."""
    reached = keys.where(F.col("master_id").isNotNull())
    orphans = facts.join(reached.select(key), key, "left_anti")
    folded = reached.select(ascii_lower(key).alias("_folded")).distinct().withColumn("_case", F.lit(True))
    return (
        orphans.join(folded, ascii_lower(key) == F.col("_folded"), "left")
        .select(
            "id",
            key,
            F.when(F.col(key).isNull(), F.lit("null_key"))
            .when(F.col("_case"), F.lit("case_mismatch"))
            .otherwise(F.lit("unknown_key"))
            .alias("reason"),
        )
    )


def upsert(target: DataFrame | None, rows: DataFrame, key: str = "id") -> DataFrame:
    """Rows of ``rows`` replace target rows with the same key; other target rows stay;
    nothing is deleted."""
    if target is None:
        return rows
    return target.join(rows.select(key), key, "left_anti").unionByName(rows.select(*target.columns))
