"""Versions of golden records: which state was valid when, and facts as of their date."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from goldmeld.sources.store import materialize
from goldmeld.spec import MatchSpec


def new_versions(masters: DataFrame, history: DataFrame | None, spec: MatchSpec, valid_from: dt.date) -> DataFrame:
    """The state of every master that is new to ``history`` or has gained records since its
    last version there.  Lineage only grows, so its length tells; only ids and lengths are
    compared, and then the few masters that changed are picked."""
    if history is not None:
        known = history.groupBy("master_id").agg(F.max(F.size("merged_ids")).alias("_known"))
        lengths = masters.select("master_id", F.size("merged_ids").alias("_length"))
        grown = F.col("_known").isNull() | (F.col("_length") > F.col("_known"))
        changed = materialize(lengths.join(known, "master_id", "left").where(grown).select("master_id"))
        masters = masters.join(changed, "master_id", "left_semi")
    return masters.select(
        "master_id", F.lit(valid_from).alias("valid_from"), "reference_id", "merged_ids", *spec.attribute_names
    )


def version_intervals(history: DataFrame) -> DataFrame:
    """``history`` with ``version`` (1, 2, ... for each master) and ``valid_to``: when the next
    version begins, NULL for the latest."""
    by_time = Window.partitionBy("master_id").orderBy("valid_from", F.size("merged_ids"))
    rest = [c for c in history.columns if c not in ("master_id", "valid_from")]
    return history.select(
        "master_id",
        F.row_number().over(by_time).alias("version"),
        "valid_from",
        F.lead("valid_from").over(by_time).alias("valid_to"),
        *rest,
    )


def facts_as_of(
    facts: DataFrame, versions: DataFrame, master_col: str, date: Column, attributes: tuple[str, ...]
) -> DataFrame:
    """``facts`` with the ``version`` of their master that was valid on ``date`` and its
    ``attributes``.  Facts dated before the first version get that one and ``predated``.

    A master's versions, at most one for each cycle, are put into one array first: every
    fact then meets one row, and a master with very many facts skews only their side.
    """
    lists = versions.groupBy(F.col("master_id").alias(master_col)).agg(
        F.array_sort(F.collect_list(F.struct("version", "valid_from", *attributes))).alias("_versions")
    )
    dated = facts.withColumn("_date", date).join(lists, master_col)
    begun = F.filter("_versions", lambda v: v["valid_from"] <= F.col("_date"))
    return (
        dated.withColumn("_begun", begun)
        .withColumn("predated", F.size("_begun") == 0)
        .withColumn("_version", F.when(F.col("predated"), F.col("_versions")[0]).otherwise(F.element_at("_begun", -1)))
        .select(*facts.columns, F.col("_version.version").alias("version"), "predated", *[F.col(f"_version.{a}").alias(a) for a in attributes])
    )
