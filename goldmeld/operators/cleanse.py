"""Cleansing, typing, constraint checks and delta selection of staged rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from goldmeld.functions.text import cleanse_text
from goldmeld.spec import EntitySpec
from goldmeld.functions.conform import timestamp_literal

# High-water mark of an empty target.
EMPTY_MARK = dt.datetime(1900, 1, 1)

_STAMPS = ("created_date", "updated_date")


def cleanse(staged: DataFrame, entity: EntitySpec) -> DataFrame:
    """Cleanse every business text column in one projection; ``id`` and stamps are kept."""
    return staged.select(
        "id",
        *[cleanse_text(c).alias(c) for c in entity.columns],
        *_STAMPS,
    )


def conform(cleansed: DataFrame, entity: EntitySpec, pivot_year: int) -> DataFrame:
    """Convert cleansed text to the entity's declared column types."""
    cols = [F.col("id")]
    for c in entity.columns:
        typed = entity.typed.get(c)
        cols.append(typed.convert(F.col(c), pivot_year).alias(c) if typed else F.col(c))
    return cleansed.select(*cols, *_STAMPS)


def _violation(kind: str, column: str, length: Column | None) -> Column:
    return F.struct(
        F.lit(kind).alias("violation"),
        F.lit(column).alias("column_name"),
        (length if length is not None else F.lit(None)).cast("int").alias("length"),
    )


def row_violations(entity: EntitySpec) -> Column:
    """Per-row constraint breaks of a cleansed row, as ``array<struct<violation,
    column_name, length>>``: a NULL business key, and each value over its limit."""
    checks = [F.when(F.col(entity.key).isNull(), _violation("not_null", entity.key, None))]
    for column, limit in entity.limits.items():
        n = F.length(F.col(column))
        checks.append(F.when(n > limit, _violation("too_long", column, n)))
    return F.filter(F.array(*checks), lambda v: v.isNotNull())


def constraint_violations(cleansed: DataFrame, entity: EntitySpec) -> DataFrame:
    """One row per (id, violation, column_name) that a cleansed row would break:
    ``not_null``, ``too_long`` (with the value's length) and ``repeated_id``."""
    per_row = cleansed.select("id", F.explode(row_violations(entity)).alias("v")).select(
        "id", "v.violation", "v.column_name", "v.length"
    )
    repeated = (
        cleansed.groupBy("id")
        .count()
        .where(F.col("count") > 1)
        .select(
            "id",
            F.lit("repeated_id").alias("violation"),
            F.lit("id").alias("column_name"),
            F.lit(None).cast("int").alias("length"),
        )
    )
    return per_row.unionByName(repeated)


def split_quarantine(cleansed: DataFrame, entity: EntitySpec) -> tuple[DataFrame, DataFrame]:
    """Split cleansed rows into loadable rows and quarantined rows.

    Quarantined rows keep their cleansed values and gain ``violations``.
    """
    flagged = cleansed.withColumn("violations", row_violations(entity))
    loadable = flagged.where(F.size("violations") == 0).drop("violations")
    quarantined = flagged.where(F.size("violations") > 0)
    return loadable, quarantined


def high_water_marks(target: DataFrame | None) -> tuple[dt.datetime, dt.datetime]:
    """Maxima of ``created_date`` and ``updated_date`` over a target, 1900-01-01 when empty."""
    if target is None:
        return EMPTY_MARK, EMPTY_MARK
    row = target.agg(
        F.coalesce(F.max("created_date"), timestamp_literal(EMPTY_MARK)).alias("c"),
        F.coalesce(F.max("updated_date"), timestamp_literal(EMPTY_MARK)).alias("u"),
    ).first()
    return row["c"], row["u"]


def marks_frame(target: DataFrame) -> DataFrame:
    """High-water marks as a one-row DataFrame (``max_created``, ``max_updated``)."""
    floor = timestamp_literal(EMPTY_MARK)
    return target.agg(
        F.coalesce(F.max("created_date"), floor).alias("max_created"),
        F.coalesce(F.max("updated_date"), floor).alias("max_updated"),
    )


def delta_rows(staged: DataFrame, marks: tuple[dt.datetime, dt.datetime]) -> DataFrame:
    """Rows whose ``created_date`` or ``updated_date`` is strictly above the marks.

    The marks are literals, so the predicate reaches the Parquet scan and skips
    row groups that hold only older imports.
    """
    created, updated = marks
    return staged.where(
        (F.col("created_date") > timestamp_literal(created))
        | (F.col("updated_date") > timestamp_literal(updated))
    )


class RepeatedIdError(ValueError):
    """A load would put the same surrogate id into the target twice."""


def check_unique_ids(batch: DataFrame, target: DataFrame | None) -> None:
    """Fail when an id repeats within the batch or is already in the target."""
    repeated = batch.groupBy("id").count().where(F.col("count") > 1).select("id")
    if target is not None:
        repeated = repeated.unionByName(batch.select("id").join(target.select("id"), "id", "left_semi"))
    hit = repeated.limit(1).collect()
    if hit:
        raise RepeatedIdError(f"id {hit[0]['id']} would be loaded twice")


def admitted_rows(staged: DataFrame, target: DataFrame) -> DataFrame:
    """Staged rows a delta load into ``target`` admits, flagged ``is_reload`` when
    the row is already in the target (admitted again through ``updated_date``)."""
    rows = delta_rows(staged, high_water_marks(target))
    present = target.select("id").distinct().withColumn("_present", F.lit(True))
    return rows.join(present, "id", "left").select(
        "id", "created_date", "updated_date", F.coalesce("_present", F.lit(False)).alias("is_reload")
    )
