"""Words, word hashes and scratch tables shared by the text operators.

Words are runs of characters other than the ASCII blanks (space, tab, line feed,
vertical tab, form feed, carriage return), which is how ``bytes.split`` cuts.
Word windows are compared by 64-bit hashes.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from goldmeld.sources.store import scratch_root

_MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], dtype=np.uint64)


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash for each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def hashed_words(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """``bounds, hashes``: the word hashes of all texts in a row, and where each text's
    begin and end among them.  A word that comes back is hashed once."""
    cut = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    words = cut.flatten().dictionary_encode()
    different, places = words.dictionary.cast(pa.binary()).to_pylist(), words.indices.to_numpy()
    # Blanks at the ends of a text leave empty words.
    real = np.fromiter(map(bool, different), bool, len(different))[places]
    bounds = np.concatenate([[0], np.cumsum(real)])[cut.offsets.to_numpy() - cut.offsets[0].as_py()]
    return bounds, word_hashes(different)[places[real]]


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash for each run of ``size`` neighbours; order counts.  Fewer than
    ``size`` hashes give one window over all of them, and none give none."""
    size = min(size, len(hashes))
    if size == 0:
        return hashes
    count = len(hashes) - size + 1
    mixed = np.full(count, size, dtype=np.uint64)
    for i in range(size):
        mixed = mixed * _MULTIPLIERS[0] + hashes[i : i + count]
        mixed ^= mixed >> np.uint64(29)
    mixed *= _MULTIPLIERS[1]
    return mixed ^ (mixed >> np.uint64(32))


def utf8(column: str | Column) -> Column:
    """A text column as UTF-8 bytes, NULL as empty, ready for Arrow functions."""
    column = F.col(column) if isinstance(column, str) else column
    return F.coalesce(column, F.lit("")).cast("binary")


def staged(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet to a new folder in the cluster's shared scratch space
    and read it back, so that later steps neither recompute it nor depend on the
    executors that made it, and read only the columns they need."""
    path = f"{scratch_root(df.sparkSession)}/goldmeld-{label}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def release_memory() -> None:
    """Give back what this worker has freed but still holds.  Workers wait for later tasks, and
    the memory of finished texts would be missing from the executor until then."""
    pa.default_memory_pool().release_unused()
    # The pool behind Python's own objects.
    pa.system_memory_pool().release_unused()


def small(batches: Iterable[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``, so that a worker holds few texts and
    results as Python objects at once.  After the last one, unused memory is given back."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)
    release_memory()


def rewrite_texts(
    docs: DataFrame,
    found: DataFrame,
    rewrite: Callable[[str, list], tuple[str, int]],
    count_col: str,
    id_col: str,
    text_col: str,
) -> DataFrame:
    """``docs`` with new texts for the documents in ``found``, plus ``count_col``.

    ``found`` has ``doc_id`` and one array column.  ``rewrite`` gets a text and its
    array and returns the new text and a count; other texts stay and count 0.
    """
    docs = docs.drop(count_col)
    place = docs.columns.index(text_col)
    key, values = found.columns
    found = found.select(F.col(key).alias("_found_id"), F.col(values).alias("_found"))
    joined = docs.join(found, docs[id_col] == F.col("_found_id"), "left").drop("_found_id")

    def run(batches):
        for batch in small(batches):
            columns, counts = batch.columns, [0] * batch.num_rows
            found = columns.pop()
            if found.null_count < len(found):
                texts = []
                for i, (text, array) in enumerate(zip(columns[place], found)):
                    text = text.as_py()
                    if array.is_valid and text is not None:
                        text, counts[i] = rewrite(text, array.as_py())
                    texts.append(text)
                columns[place] = pa.array(texts, columns[place].type)
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(counts, pa.int64())], [*batch.schema.names[:-1], count_col]
            )

    return joined.mapInArrow(run, docs.withColumn(count_col, F.lit(0).cast("long")).schema)
