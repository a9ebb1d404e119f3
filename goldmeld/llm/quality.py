"""Quality rules for documents, with a verdict on their hosts.

Every text is measured and tested on its own.  The failures are then added up by
host, and each host's failure rate is shrunk towards the rate that is usual among
hosts: a beta distribution is fitted to all hosts' rates by the method of moments
and serves as the prior.  A host with few documents thus stays near the usual
rate, and only hosts whose shrunk rate is at least ``host_limit`` lose their
remaining documents too.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from goldmeld.llm.texts import small, staged, utf8, window_hashes, word_hashes

SYMBOLS = b"#*$%&|<>"
BLANKS = b" \t\n\x0b\x0c\r"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# Nearly every document of a host must fail before its clean ones are dropped.
HOST_LIMIT = 0.9


def repeated_words(hashes: np.ndarray, size: int = 3) -> int:
    """Words inside windows of ``size`` words that occur twice or more in the text."""
    if len(hashes) <= size:
        return 0
    _, which, counts = np.unique(window_hashes(hashes, size), return_inverse=True, return_counts=True)
    inside = np.zeros(len(hashes) + 1, dtype=np.int64)
    starts = np.flatnonzero(counts[which] > 1)
    np.add.at(inside, starts, 1)
    np.add.at(inside, starts + size, -1)
    return int(np.count_nonzero(np.cumsum(inside)[:-1]))


def repeated_lines(text: bytes) -> int:
    """Lines with a word that equal an earlier line of the text."""
    lines = [line for line in text.split(b"\n") if line.strip(BLANKS)]
    return len(lines) - len(set(lines))


def measure(text: bytes) -> tuple[int, int, int, int, int]:
    """The values of ``MEASURES`` for one text in UTF-8."""
    words = text.split()
    joined = b"".join(words)
    chars = len(joined) - len(joined.translate(None, bytes(range(128)) + bytes(range(192, 256))))
    symbols = len(joined) - len(joined.translate(None, SYMBOLS))
    return len(words), chars, symbols, repeated_lines(text), repeated_words(word_hashes(words))


def measured(docs: DataFrame, text_col: str = "text", keep_text: bool = True) -> DataFrame:
    """``docs``, with or without the text, plus a column for each of ``MEASURES``.

    A NULL or empty text has no words, and all its measures are 0.
    """

    def run(batches):
        for batch in small(batches):
            values = [measure(text.as_py()) for text in batch.column("_text")]
            columns = zip(*values) if values else [[]] * len(MEASURES)
            kept = batch.drop_columns(["_text"])
            yield pa.RecordBatch.from_arrays(
                [*kept.columns, *(pa.array(c, pa.int64()) for c in columns)], [*kept.schema.names, *MEASURES]
            )

    docs = docs.drop(*MEASURES).withColumn("_text", utf8(text_col))
    docs = docs if keep_text else docs.drop(text_col)
    schema = docs.drop("_text").withColumns({m: F.lit(0).cast("long") for m in MEASURES}).schema
    return docs.mapInArrow(run, schema)


def host_rates(docs: DataFrame, host_col: str, failed_col: str) -> DataFrame:
    """``host, host_rate``: each host's failure rate after shrinking.

    With mean m and variance v of the hosts' rates, the prior weighs as much as
    m (1 - m) / v - 1 documents, 1 at least.  A NULL host is a host of its own.
    """
    hosts = docs.groupBy(F.col(host_col).alias("host")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col(failed_col)).alias("failed")
    )
    rate = F.col("failed") / F.col("n")
    mean, variance = hosts.agg(F.avg(rate), F.var_pop(rate)).first()
    mean = mean or 0.0
    weight = max(1.0, mean * (1 - mean) / variance - 1) if variance else 1.0
    return hosts.select("host", ((F.col("failed") + mean * weight) / (F.col("n") + weight)).alias("host_rate"))


def quality_verdicts(
    docs: DataFrame,
    text_col: str = "text",
    host_col: str = "source",
    min_words: int = MIN_WORDS,
    max_repeated_percent: int = MAX_REPEATED_PERCENT,
    host_limit: float = HOST_LIMIT,
    keep_text: bool = True,
) -> DataFrame:
    """``docs``, with or without the text, plus ``MEASURES``, ``base_failed``, ``host_rate`` and ``kept``.

    A text fails by itself with fewer than ``min_words`` words or with more than
    ``max_repeated_percent`` of them in repeated three-word windows; NULL and empty
    texts fail.  ``kept`` is false for those and for every document of a host whose
    shrunk failure rate reaches ``host_limit``.  Repeated rows are judged one by one.
    """
    docs = docs.drop("base_failed", "host_rate", "kept").withColumn("_host", F.col(host_col))
    judged = measured(docs, text_col, keep_text).withColumn(
        "base_failed",
        (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated_percent * F.col("n_words")),
    )
    judged = staged(judged, "quality")
    rates = host_rates(judged, "_host", "base_failed").withColumnRenamed("host", "_rated")
    return (
        judged.join(rates, F.col("_host").eqNullSafe(F.col("_rated")), "left")
        .withColumn("kept", ~F.col("base_failed") & (F.col("host_rate") < host_limit))
        .drop("_host", "_rated")
    )
