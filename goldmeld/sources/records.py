"""The records of CSV files whose values may hold line feeds, however large a file is.

Spark reads such files from their start, one task for each.  Here every task reads the
lines of one block.  Whether a block begins inside a quoted value depends on all earlier
ones, so each line is judged for both cases, and one small row per block settles which
case holds.  Only records of several lines are put together in a shuffle.
"""

from __future__ import annotations

import re
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from goldmeld.sources.store import materialize

_QUOTED = r'"[^"]*+(?:""[^"]*+)*+'
# A line whose last value is quoted and doesn't end.  Quotes inside unquoted values are text.
_OPEN = re.compile(rf'(?:(?:{_QUOTED}"[^,]*+|[^",][^,]*+|),)*+{_QUOTED}')
_BLOCK = ["file", "piece", "start"]
_CASES = ("outside", "inside")
_LINES = "file string, piece string, start bigint, line bigint, text string, " + ", ".join(
    f"{case}_record bigint, {case}_whole boolean, {case}_open boolean" for case in _CASES
)


def _ends_open(line: str, open_before: bool) -> bool:
    """Whether a quoted value goes on after this line."""
    if '"' not in line:
        return open_before
    return _OPEN.fullmatch(f'"{line}' if open_before else line) is not None


def _judged_lines(batches):
    """Each line with its record, counted from the block's first, for both cases.  Record
    -1 is the one that the block begins in; blank lines between records belong to none."""
    names = [field.split()[0] for field in _LINES.split(", ")]
    types = [pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), *[pa.int64(), pa.bool_(), pa.bool_()] * 2]

    def judged():
        rows = (row for batch in batches for row in zip(*[column.to_pylist() for column in batch.columns]))
        for block, lines in groupby(rows, itemgetter(0, 1, 2)):
            opened, records = [False, True], [-1, -1]
            for number, (*_, text) in enumerate(lines):
                row = [*block, number, text]
                after = [_ends_open(text, opened[0])]
                after.append(after[0] if opened[0] == opened[1] else _ends_open(text, opened[1]))
                for case in (0, 1):
                    blank = not opened[case] and text in ("", "\r")
                    records[case] += not (opened[case] or blank)
                    row += [None if blank else records[case], not (opened[case] or after[case]), after[case]]
                opened = after
                yield row

    found = []
    for row in judged():
        found.append(row)
        if len(found) == 10_000:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), types)], names)
            found = []
    if found:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), types)], names)


def file_lines(spark: SparkSession, path: str, name: str = "") -> DataFrame:
    """The lines of a CSV file, which is known as ``name``, for ``csv_records``.  Where ``path``
    is a folder, its files are the pieces of one CSV file in the order of their names."""
    return spark.read.option("lineSep", "\n").text(path).select(
        F.lit(name).alias("file"),
        F.col("_metadata.file_name").alias("piece"),
        F.col("_metadata.file_block_start").alias("start"),
        F.col("value").alias("text"),
    )


def csv_records(lines: DataFrame) -> DataFrame:
    """``file, position, leads, text``: the records of one or more CSV files.

    ``position`` counts the records of a file from 0, and ``leads`` marks the first one of
    each piece.  Records end with LF or CRLF; line ends inside quoted values are kept.
    """
    lines = materialize(lines.mapInArrow(_judged_lines, _LINES))
    last = F.max_by(F.struct(*[f"{case}_open" for case in _CASES]), "line")
    blocks = lines.groupBy(*_BLOCK).agg(last.alias("open"), *[F.max(f"{case}_record").alias(case) for case in _CASES])
    settled, file = [], None
    # One row per block of a file.
    for block in sorted(blocks.collect(), key=itemgetter(*_BLOCK)):
        if block["file"] != file:
            file, before, inside = block["file"], 0, False
        settled.append((*[block[c] for c in _BLOCK], before, inside))
        before += (block[_CASES[inside]] if block[_CASES[inside]] is not None else -1) + 1
        inside = block["open"][int(inside)]
    cases = lines.sparkSession.createDataFrame(
        settled, "file string, piece string, start bigint, before bigint, begins_inside boolean"
    )

    def settle(what: str) -> Column:
        return F.when(F.col("begins_inside"), F.col(f"inside_{what}")).otherwise(F.col(f"outside_{what}"))

    found = (
        lines.join(F.broadcast(cases), _BLOCK)
        .withColumns({
            "position": F.col("before") + settle("record"),
            "whole": settle("whole"),
            "leads": (F.col("start") == 0) & (F.col("line") == 0),
        })
        .where("position IS NOT NULL")
    )
    ordered = F.array_sort(F.collect_list(F.struct("piece", "start", "line", "text")))
    parts = found.where("NOT whole").groupBy("file", "position").agg(
        F.max("leads").alias("leads"), F.array_join(ordered["text"], "\n").alias("text")
    )
    columns = ["file", "position", "leads", "text"]
    records = found.where("whole").select(*columns).unionByName(parts)
    text = F.when(F.endswith("text", F.lit("\r")), F.expr("left(text, length(text) - 1)")).otherwise(F.col("text"))
    return records.withColumn("text", text)


def csv_values(text: Column, columns: list[str], **options: str) -> Column:
    """The values of a record as a struct of text columns."""
    schema = ", ".join(f"`{c}` string" for c in columns)
    return F.from_csv(text, schema, {"multiLine": "true", "lineSep": "\n", "quote": '"', "escape": '"', **options})
