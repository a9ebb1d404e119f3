"""Repeated runs of lines, found with a suffix array over line ids.

The corpus is read as sequences of line ids, one for each document, and a suffix
starts at every line.  Prefix doubling sorts the suffixes by their first line, then
by their first two, four and so on: the order by 2h lines follows from a suffix's
rank by h lines and that of the suffix h lines further on.  Suffixes of equal rank
are an interval of the suffix array whose common prefix has at least h lines, and
intervals of one suffix are dropped, as nothing can repeat there any more.  So the
work shrinks from step to step and ends with the longest repeated run.

In each interval the suffix that comes first in the corpus is the original.  The h
lines at each other suffix are a later copy that stands together at one earlier place.

A run is only deleted if it has enough words, and lines that are known from different
places don't make a run.  Every line of a long enough run also lies in one of its
parts that has enough words but no more lines than that, so windows of all heights up
to there are looked up.  The ranks of two overlapping windows identify those between
two powers of two.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from goldmeld.llm.texts import rewrite_texts, staged
from goldmeld.operators.ids import number_rows

MIN_WORDS = 5
_BLANKS = " \t\x0b\x0c\r"


def numbered_lines(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``doc_id, line, digest``: lines with a word, numbered within their document."""
    lines = F.filter(F.transform(F.split(text_col, "\n"), lambda line: F.trim(line, F.lit(_BLANKS))), lambda line: line != "")
    rows = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("doc_id"), F.posexplode(lines).alias("line", "text"))
    return rows.select("doc_id", "line", F.unhex(F.md5(F.col("text").cast("binary"))).alias("digest"))


def repeated(suffixes: DataFrame, keys: list[str]) -> DataFrame:
    """``keys, original``: the keys of two or more suffixes, and the first suffix of each."""
    return (
        suffixes.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("doc_id", "line")).alias("original"))
        .where("n > 1")
        .drop("n")
    )


def intervals(suffixes: DataFrame, keys: list[str]) -> DataFrame:
    """``doc_id, line, rank, later`` for the suffixes that agree with another in ``keys``.

    ``rank`` follows the order of the keys; ``later`` is false for the first suffix.
    Groups are counted before the shuffle, and only groups are sorted.
    """
    ranked = number_rows(repeated(suffixes, keys), keys, "rank")
    return suffixes.join(ranked, keys).select(
        "doc_id", "line", "rank", (F.struct("doc_id", "line") != F.col("original")).alias("later")
    )


def windows_between(ranked: DataFrame, height: int, highest: int) -> DataFrame:
    """``doc_id, line, height`` of later windows with more than ``height`` lines, up to ``highest``.
    ``ranked`` are the intervals by ``height`` lines, and ``highest`` is less than twice that."""
    starts = ranked.select(
        "doc_id", "line", "rank", F.explode(F.sequence(F.lit(height + 1), F.lit(highest))).alias("height")
    ).withColumn("end_line", F.col("line") + F.col("height") - height)
    ends = ranked.select("doc_id", F.col("line").alias("end_line"), F.col("rank").alias("end_rank"))
    found, keys = starts.join(ends, ["doc_id", "end_line"]), ["height", "rank", "end_rank"]
    later = found.join(repeated(found, keys), keys).where(F.struct("doc_id", "line") != F.col("original"))
    return later.select("doc_id", "line", "height")


def later_windows(lines: DataFrame, all_to: int = 0) -> DataFrame:
    """``doc_id, line, height``: ``height`` lines from ``line`` on also stand together earlier.
    Heights are the powers of two, and all others up to ``all_to``."""
    height, windows = 1, None
    ranked = staged(intervals(lines, ["digest"]).dropDuplicates(["doc_id", "line"]), "suffixes")
    while not ranked.isEmpty():
        found = ranked.where("later").select("doc_id", "line", F.lit(height).alias("height"))
        windows = found if windows is None else windows.unionByName(found)
        highest = min(2 * height - 1, all_to)
        if highest > height:
            windows = windows.unionByName(windows_between(ranked, height, highest))
        ahead = ranked.select("doc_id", (F.col("line") - height).alias("line"), F.col("rank").alias("next_rank"))
        doubled = ranked.select("doc_id", "line", "rank").join(ahead, ["doc_id", "line"])
        ranked = staged(intervals(doubled.withColumnRenamed("rank", "own_rank"), ["own_rank", "next_rank"]), "suffixes")
        height *= 2
    return windows if windows is not None else ranked.select("doc_id", "line", F.lit(0).alias("height"))


def without_runs(text: str, windows: list[dict], min_words: int) -> tuple[str, int]:
    """The text without the windows that have ``min_words`` words, and how many lines went."""
    lines = text.split("\n")
    counted = [i for i, line in enumerate(lines) if line.strip(_BLANKS)]
    words = [0, *accumulate(max(1, len(lines[i].split())) for i in counted)]
    edges = [0] * (len(counted) + 1)
    for window in windows:
        start, stop = window["line"], min(window["line"] + window["height"], len(counted))
        if start < stop and words[stop] - words[start] >= min_words:
            edges[start] += 1
            edges[stop] -= 1
    deleted = {i for i, depth in zip(counted, accumulate(edges)) if depth}
    return "\n".join(line for i, line in enumerate(lines) if i not in deleted), len(deleted)


def delete_repeated_lines(
    docs: DataFrame, min_words: int = MIN_WORDS, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``docs`` with later copies of line runs deleted from the text, plus ``removed_lines``.

    Lines are compared without blanks at their ends.  A run is deleted if it stands
    together at one earlier place and has at least ``min_words`` words, so short lines
    that recur by chance stay, also next to each other.  Lines
    without a word never count and stay.  NULL texts stay NULL.  A row that repeats
    an id counts as that document and loses the same lines; rows without an id are
    returned as they are.
    """
    windows = later_windows(numbered_lines(docs, id_col, text_col), min_words)
    by_document = windows.groupBy("doc_id").agg(F.collect_list(F.struct("line", "height")).alias("windows"))

    def rewrite(text: str, found: list[dict]) -> tuple[str, int]:
        return without_runs(text, found, min_words)

    return rewrite_texts(docs, by_document, rewrite, "removed_lines", id_col, text_col)
