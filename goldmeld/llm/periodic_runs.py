"""Periodic runs of words: stretches that repeat one passage two or more times in a row.

A run is a stretch of words with smallest period q (words q apart are the same) that
is at least twice as long as q and that no neighbouring word extends.  All runs of a
text are found, not only the longest:

* Periods below ``4 * _BLOCK`` are found by comparing the text with itself, shifted by
  every such lag.
* For longer periods, one scale after the other takes minimizers: positions whose
  block of words has the smallest hash in a window.  Inside a run they come back one
  period later, so two minimizers with equal surroundings, as far apart as the scale's
  periods, are a seed, and both ends of the run are found from it by comparing hashes
  of 1, 2, 4, 8, ... words.
* Blocks inside a run of a much shorter period look alike at every period and would
  all be minimizers.  They are left out.  What only they could find lies across two
  short runs that touch, and is seeded from those.

So the number of seeds grows with the length of a text, whatever it repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from goldmeld.llm.texts import small, utf8, window_hashes, word_hashes

# Words of the blocks at the first scale.
_BLOCK = 16
# Words that are searched together, unless one text has more.
_WORDS_AT_ONCE = 1 << 18
_NONE = np.iinfo(np.uint64).max

RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"


class _Runs:
    """Runs found so far, as arrays ``start, end, period``, each with its smallest period."""

    def __init__(self):
        self.rows = np.empty((0, 3), dtype=np.int64)

    def add(self, rows: np.ndarray) -> np.ndarray:
        """Add runs and return those that are new.  A stretch with period q also has the
        periods 2q, 3q, ..., and only the smallest counts."""
        known = len(self.rows)
        rows = np.concatenate([self.rows, rows])
        order = np.lexsort((np.arange(len(rows)), rows[:, 2], rows[:, 1], rows[:, 0]))
        ends = rows[order, :2]
        first = np.ones(len(rows), dtype=bool)
        first[1:] = (ends[1:] != ends[:-1]).any(axis=1)
        kept = np.sort(order[first])
        self.rows = rows[kept]
        return rows[kept[kept >= known]]


def _runs_of_lag(words: np.ndarray, lag: int, least: int) -> np.ndarray:
    """Runs with period ``lag`` and at least ``least`` words."""
    same = np.flatnonzero(words[lag:] == words[:-lag])
    if len(same) == 0:
        return np.empty((0, 3), dtype=np.int64)
    cuts = np.flatnonzero(np.diff(same) != 1) + 1
    first, last = same[np.concatenate([[0], cuts])], same[np.concatenate([cuts, [len(same)]]) - 1]
    ends = last + 1 + lag
    long = ends - first >= max(least, 2 * lag)
    return np.stack([first[long], ends[long], np.full(long.sum(), lag)], axis=1)


def _levels(words: np.ndarray, longest: int) -> list[np.ndarray]:
    """Hashes of the 1, 2, 4, ... words from each position on, up to ``longest``."""
    levels = [words]
    while 2 << (len(levels) - 1) <= min(longest, len(words)):
        half, last = 1 << (len(levels) - 1), levels[-1]
        mixed = last[:-half] * np.uint64(0x9E3779B97F4A7C15) + (last[half:] ^ np.uint64(len(levels)))
        mixed ^= mixed >> np.uint64(29)
        mixed *= np.uint64(0xC2B2AE3D27D4EB4F)
        levels.append(mixed ^ (mixed >> np.uint64(32)))
    return levels


def _extended(levels: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The longest stretches around ``a`` and ``b`` in which words ``b - a`` apart are the same."""
    right, left = np.zeros(len(a), dtype=np.int64), np.zeros(len(a), dtype=np.int64)
    for j in range(len(levels) - 1, -1, -1):
        hashes, size = levels[j], 1 << j

        def equal(here, there):
            inside = (here >= 0) & (there < len(hashes))
            return inside & (hashes[np.where(inside, here, 0)] == hashes[np.where(inside, there, 0)])

        right += size * equal(a + right, b + right)
        left += size * equal(a - left - size, b - left - size)
    return np.stack([a - left, b + right, b - a], axis=1)


def _minimizers(levels: list[np.ndarray], scale: int, short: np.ndarray) -> np.ndarray:
    """Positions chosen by the ``2 * block`` words from there on, with block = 2 ** scale.
    ``short`` are the runs whose period is at most a third of a block."""
    block, hashes = 1 << scale, levels[scale]
    inside = np.zeros(len(hashes) + 1, dtype=np.int64)
    short = short[short[:, 1] - short[:, 0] >= block]
    np.add.at(inside, short[:, 0], 1)
    np.add.at(inside, short[:, 1] - block + 1, -1)
    hashes = np.where(np.cumsum(inside[:-1]) > 0, _NONE, hashes)
    least = hashes
    for j in range(scale):
        least = np.minimum(least[: -(1 << j)], least[1 << j :])
    least = np.minimum(least[:-1], least[1:])
    chosen = (least == hashes[:-block]) | (least == hashes[block:])
    return np.flatnonzero(chosen & (least != _NONE))


def _equal_pairs(keys: np.ndarray, places: np.ndarray, low: int, high: int) -> Iterator[tuple]:
    """Pairs of places with equal keys that are ``low`` to ``high - 1`` apart."""
    order = np.argsort(keys, kind="stable")
    keys, places = keys[order], places[order]
    for step in range(1, len(keys)):
        apart = places[step:] - places[:-step]
        near = (keys[step:] == keys[:-step]) & (apart < high)
        if not near.any():
            return
        near &= apart >= low
        yield places[:-step][near], places[step:][near]


def _across(levels: list[np.ndarray], runs: np.ndarray, least: int) -> Iterator[tuple]:
    """Seeds of runs that lie across two touching runs of one shorter period: every lag
    from ``least`` on at which the first matches the second."""
    runs = runs[runs[:, 1] - runs[:, 0] >= np.maximum(12 * runs[:, 2], least)]
    runs = runs[np.lexsort((runs[:, 0], runs[:, 2]))]
    touch = np.flatnonzero((runs[1:, 2] == runs[:-1, 2]) & (runs[1:, 0] <= runs[:-1, 1]))
    for i in touch.tolist():
        (start, end, period), (next_start, next_end, _) = runs[i].tolist(), runs[i + 1].tolist()
        # Where the repeated passage begins, counted from its smallest block.
        hashes = levels[(period - 1).bit_length()]
        shift = next_start + int(np.argmin(hashes[next_start : next_start + period]))
        shift -= start + int(np.argmin(hashes[start : start + period]))
        first = max(least, 12 * period)
        lags = np.arange(first + (shift - first) % period, min(end - start, next_end - next_start) + 1, period)
        a = np.maximum(start, next_start - lags)
        yield a, a + lags


def find_runs(words: np.ndarray, longest: int, least: int) -> np.ndarray:
    """All runs in a sequence of word hashes, as rows ``start, end, period``.

    ``words`` may hold several texts, each followed by a value found nowhere else;
    ``longest`` is the length of the longest text.
    """
    runs = _Runs()
    direct = 4 * _BLOCK
    lags = range(1, min(direct - 1, longest // 2) + 1)
    # Runs down to a block's length are needed below, whatever ``least`` is.
    found = [_runs_of_lag(words, lag, min(least, _BLOCK)) for lag in lags]
    if found:
        new = runs.add(np.concatenate(found))
    if longest >= 2 * direct:
        levels = _levels(words, longest)
        seeds = list(_across(levels, new, direct))
        scale = _BLOCK.bit_length() - 1
        while 8 << scale <= longest:
            low, high = 4 << scale, 8 << scale
            places = _minimizers(levels, scale, runs.rows[runs.rows[:, 2] <= (1 << scale) // 3])
            pairs = [*_equal_pairs(levels[scale + 1][places], places, low, high), *seeds]
            a, b = (np.concatenate(side) for side in zip(*pairs)) if pairs else (places[:0], places[:0])
            later = b - a >= high
            seeds = [(a[later], b[later])]
            new = _extended(levels, a[~later], b[~later])
            new = runs.add(new[new[:, 1] - new[:, 0] >= 2 * new[:, 2]])
            seeds += _across(levels, new, high)
            scale += 1
    rows = runs.rows[runs.rows[:, 1] - runs.rows[:, 0] >= least]
    return rows[np.lexsort((rows[:, 2], rows[:, 0]))]


def _joined(texts: list[list[bytes]]) -> np.ndarray:
    """Word hashes of several texts, each followed by a hash of its own."""
    hashes = word_hashes([word for words in texts for word in [*words, b" "]])
    ends = np.cumsum([len(words) + 1 for words in texts]) - 1
    # A blank is no word, so these differ from all words and, by their place, from each other.
    hashes[ends] = window_hashes(hashes[ends] + np.arange(len(texts), dtype=np.uint64), 1)
    return hashes


def _groups(sizes: list[int]) -> Iterator[list[int]]:
    """Texts of similar length together, so that short ones skip the larger scales."""
    group, words, bits = [], 0, 0
    for i in sorted(range(len(sizes)), key=sizes.__getitem__):
        if group and (words + sizes[i] > _WORDS_AT_ONCE or sizes[i].bit_length() != bits):
            yield group
            group, words = [], 0
        group.append(i)
        words, bits = words + sizes[i] + 1, sizes[i].bit_length()
    if group:
        yield group


def text_runs(texts: list[list[bytes]], least: int = 12) -> list[np.ndarray]:
    """For each text, given as words, its runs of ``least`` or more words as rows
    ``start, end, period``, by start, then period."""
    result = [np.empty((0, 3), dtype=np.int64)] * len(texts)
    for group in _groups([len(words) for words in texts]):
        sizes = np.array([len(texts[i]) for i in group])
        if sizes[-1] < max(least, 2):
            continue
        runs = find_runs(_joined([texts[i] for i in group]), int(sizes[-1]), least)
        begins = np.cumsum(sizes + 1) - sizes - 1
        cuts = np.searchsorted(runs[:, 0], [*begins, begins[-1] + sizes[-1] + 1])
        for place, i in enumerate(group):
            result[i] = runs[cuts[place] : cuts[place + 1]] - [begins[place], begins[place], 0]
    return result


def _collapsed(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words that no run repeats, joined by blanks."""
    if len(runs) == 0:
        return b" ".join(words)
    change = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 1], -1)
    return b" ".join([words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)])


def periodic_runs(docs: DataFrame, least_words: int = 12, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, runs, collapsed`` for every row: all periodic runs of ``least_words`` or
    more words of the whole text, by start, then period, and the text without repeats.

    ``runs`` holds structs ``start`` (number of the first word, from 0), ``length`` and
    ``period``.  ``collapsed`` keeps of every run only its first period, with one blank
    between words.  NULL and empty texts, and texts without words, have no runs and an
    empty ``collapsed``.  Repeated rows and NULL ids come back as they are, other columns
    are ignored, and an empty table gives an empty result.  Very long texts are searched
    whole; a worker needs about 250 bytes for each word of the longest.
    """

    def run(batches):
        for batch in small(batches):
            texts = [text.split() for text in batch.column(1).to_pylist()]
            found = text_runs(texts, least_words)
            rows = np.concatenate([*found, np.empty((0, 3), dtype=np.int64)])
            runs = pa.StructArray.from_arrays(
                [pa.array(rows[:, 0]), pa.array(rows[:, 1] - rows[:, 0]), pa.array(rows[:, 2])],
                ["start", "length", "period"],
            )
            offsets = pa.array(np.cumsum([0, *map(len, found)]), pa.int32())
            collapsed = pa.array(map(_collapsed, texts, found), pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.ListArray.from_arrays(offsets, runs), collapsed],
                ["doc_id", "runs", "collapsed"],
            )

    rows = docs.select(F.col(id_col).alias("doc_id"), utf8(text_col).alias("text"))
    schema = rows.select("doc_id", F.lit(None).cast(RUNS).alias("runs"), F.lit("").alias("collapsed")).schema
    return rows.mapInArrow(run, schema)
