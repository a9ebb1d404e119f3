"""CSV files as source systems drop them: which ones count, and what their rows become.

A register table remembers every file.  A file is taken or rejected as a whole: it
needs a header with the entity's columns in their order, and every row needs as many
values.  A name that was taken before adds nothing when it comes again, while a
rejected file may be sent again under its old name.  Rows get ids in the order of
files and lines, following those of earlier files, and the landing time as both import
stamps.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from goldmeld.functions.conform import timestamp_literal
from goldmeld.sources.records import csv_records, csv_values, file_lines
from goldmeld.sources.store import TableStore, materialize
from goldmeld.spec import EntitySpec

REGISTER = "landed_files"

TAKEN = "taken"
REJECTED = "rejected"
REPLAYED = "replayed"


class LandedFile(NamedTuple):
    """One file: the name it is known by, where it lies and when it landed.  A large file may
    lie as a folder of pieces in the order of their names, the first of which has the header."""

    name: str
    path: str
    landed_at: dt.datetime


def _plain(name: Column) -> Column:
    """A header field as a column name: ``"Date of Birth"`` is ``date_of_birth``."""
    return F.regexp_replace(F.regexp_replace(F.lower(name), "[^a-z0-9]+", "_"), "^_|_$", "")


def _lines(store: TableStore, entity: EntitySpec, files: list[LandedFile]) -> DataFrame:
    """All records of the files, headers included, as ``file, position, misshapen`` and text
    columns."""
    lines = reduce(DataFrame.unionByName, [file_lines(store.spark, file.path, file.name) for file in files])
    values = csv_values(
        F.col("text"), [*entity.columns, "_misshapen"], mode="PERMISSIVE", columnNameOfCorruptRecord="_misshapen"
    )
    return csv_records(lines).select("file", "position", values.alias("_values")).select(
        "file",
        "position",
        F.col("_values._misshapen").isNotNull().alias("misshapen"),
        *[F.col(f"_values.{c}").alias(c) for c in entity.columns],
    )


def _judged(store: TableStore, entity: EntitySpec, lines: DataFrame, files: list[LandedFile]) -> DataFrame:
    """A register row for each file, with the id of its first row if it is taken."""
    header = F.struct("position", F.array(*[_plain(F.col(c)) for c in entity.columns]).alias("names"))
    found = lines.groupBy("file").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.min(header).alias("header"),
        F.min(F.when(F.col("misshapen"), F.col("position"))).alias("misshapen"),
    )
    listed = store.spark.createDataFrame(
        [(order, file.name) for order, file in enumerate(files)], "landing_order int, file string"
    )
    times = F.array(*[timestamp_literal(file.landed_at) for file in files])
    names = F.array(*[F.lit(c) for c in entity.columns])
    fault = (
        F.when(F.col("n_lines").isNull(), F.lit("no header"))
        .when(
            F.col("misshapen").isNotNull(),
            F.concat(F.lit("other number of columns in record "), F.col("misshapen") - F.col("header.position") + 1),
        )
        .when(~F.col("header.names").eqNullSafe(names), F.lit("other columns in the header"))
    )
    judged = listed.join(found, "file", "left").withColumn("fault", fault)
    rows = F.when(F.col("fault").isNull(), F.col("n_lines") - 1).otherwise(F.lit(0))
    register = store.read(REGISTER)
    last = 0
    if register is not None:
        last = register.where(F.col("table_name") == entity.name).agg(F.max(F.col("first_id") + F.col("n_rows") - 1)).first()[0] or 0
    # One row for each file of this landing.
    before = Window.partitionBy("table_name").orderBy("landing_order").rowsBetween(Window.unboundedPreceding, -1)
    return judged.withColumns({"table_name": F.lit(entity.name), "n_rows": rows}).select(
        "table_name",
        F.col("file").alias("file_name"),
        times[F.col("landing_order")].alias("landed_at"),
        F.when(F.col("fault").isNull(), F.lit(TAKEN)).otherwise(F.lit(REJECTED)).alias("verdict"),
        "fault",
        "n_rows",
        F.when(F.col("fault").isNull(), last + 1 + F.coalesce(F.sum("n_rows").over(before), F.lit(0))).alias("first_id"),
        F.col("header.position").alias("_header"),
    )


def read_landing(store: TableStore, entity: EntitySpec, files: list[LandedFile]) -> tuple[DataFrame | None, DataFrame]:
    """``rows, register``: the staged rows of the files that are new and whole, in the form
    of the entity's staging table, and a register row for every file.

    ``files`` are in landing order.  ``rows`` is None if no file is new.  Nothing is
    written to the store: append ``register`` to the table ``landed_files`` after the
    rows are loaded.  If a load breaks off before that, the same landing gives the same
    ids again, so rows that were loaded can be told from new ones.
    """
    register = store.read(REGISTER)
    known = set()
    if register is not None:
        names = [file.name for file in files]
        taken = register.where((F.col("table_name") == entity.name) & (F.col("verdict") == TAKEN))
        known = {r["file_name"] for r in taken.where(F.col("file_name").isin(names)).select("file_name").collect()}
    new, replayed = [], []
    for file in files:
        (replayed if file.name in known else new).append(file)
        known.add(file.name)
    columns = "table_name string, file_name string, landed_at timestamp_ntz, verdict string, fault string, n_rows bigint, first_id bigint"
    report = store.spark.createDataFrame(
        [(entity.name, file.name, file.landed_at, REPLAYED, None, 0, None) for file in replayed], columns
    )
    if not new:
        return None, report
    lines = _lines(store, entity, new)
    judged = materialize(_judged(store, entity, lines, new))
    taken = judged.where(F.col("verdict") == TAKEN).select(F.col("file_name").alias("file"), "landed_at", "first_id", "_header")
    rows = lines.join(taken, "file").where(F.col("position") > F.col("_header"))
    staged = rows.select(
        (F.col("first_id") + F.col("position") - F.col("_header") - 1).alias("id"),
        *[F.nullif(F.col(c), F.lit("")).alias(c) for c in entity.columns],
        F.col("landed_at").alias("created_date"),
        F.col("landed_at").alias("updated_date"),
    )
    return staged, judged.drop("_header").unionByName(report)
