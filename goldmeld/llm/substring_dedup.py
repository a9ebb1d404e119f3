"""Repeated passages, found by content-defined chunking.

A gear hash rolls over each text's bytes, and a word starts a new chunk where the
hash of the 16 bytes before it allows it.  That depends on nothing further away, so
a passage is cut at the same words wherever it stands, and an insertion shifts no
cut beyond itself.  Chunks are short and often recur by chance, so they are compared
in windows: as many in a row as it takes to reach ``min_words`` words, from each chunk
on and back from each.  These windows cover every longer run of chunks.  A window found
in several documents stays in the one with the smallest id and is deleted in the
others.  A passage can lose the words before its first and after its last cut from
what is found, a few on either side.

Only window digests are grouped.  Digests that pass a filter of bounded size are
shuffled once more to find the documents that hold later copies.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from goldmeld.llm.exact_dedup import key_filter, with_hits
from goldmeld.llm.texts import rewrite_texts, small, staged, utf8

CHUNK_WORDS = 5
MIN_WORDS = 16
_GEAR = np.random.default_rng(3).integers(0, 1 << 32, 256, dtype=np.uint32)
_IS_BLANK = np.isin(np.arange(256), list(b" \t\n\x0b\x0c\r"))


def rolling_hash(data: np.ndarray) -> np.ndarray:
    """The gear hash of the 16 bytes that end at each byte: every step shifts the hash
    by one bit and adds the byte's gear, here for all bytes at once."""
    rolled = _GEAR[data]
    for width in (1, 2, 4, 8):
        wider = rolled.copy()
        wider[width:] += rolled[:-width] << np.uint32(width)
        rolled = wider
    return rolled


def cut(text: bytes, chunk_words: int = CHUNK_WORDS) -> tuple[list[int], list[int], list[int]]:
    """Where chunks start in the text, with its end as the last entry; their digests;
    and their numbers of words.  What stands before the first word belongs to no chunk."""
    data = np.frombuffer(text, np.uint8)
    blank = _IS_BLANK[data]
    words = np.flatnonzero(~blank & np.concatenate([[True], blank[:-1]])) if len(data) else np.empty(0, np.int64)
    if not len(words):
        return [], [], []
    # The byte before a word is a blank; the hash that counts ends with the word before it.
    starts = np.ones(len(words), dtype=bool)
    starts[1:] = rolling_hash(data)[words[1:] - 2] % np.uint32(chunk_words) == 0
    first = np.flatnonzero(starts)
    bounds = [*words[first].tolist(), len(text)]
    digests = [xxhash.xxh3_64_intdigest(text[a:b].rstrip()) >> 1 for a, b in zip(bounds, bounds[1:])]
    return bounds, digests, np.diff(first, append=len(words)).tolist()


def windows(digests: list[int], counts: list[int], min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The shortest runs of chunks with ``min_words`` words that start or end at each chunk:
    their first chunks, the chunks after their last, and their digests."""
    words, size = np.concatenate([[0], np.cumsum(counts, dtype=np.int64)]), len(digests)
    stops = np.searchsorted(words, words[:-1] + min_words)
    starts = np.searchsorted(words, words[1:] - min_words, side="right") - 1
    onward, back = np.flatnonzero(stops <= size), np.flatnonzero(starts >= 0)
    spans = np.unique(np.concatenate([onward * (size + 1) + stops[onward], starts[back] * (size + 1) + back + 1]))
    firsts, ends = np.divmod(spans, size + 1)
    row = np.array(digests, np.int64).tobytes()
    found = [xxhash.xxh3_64_intdigest(row[8 * i : 8 * j]) >> 1 for i, j in zip(firsts.tolist(), ends.tolist())]
    return firsts, ends, np.array(found, np.int64)


def without_repeats(text: bytes, repeated: list[int], chunk_words: int, min_words: int) -> tuple[bytes, int]:
    """The text without its repeated windows, and how many words went."""
    bounds, digests, counts = cut(text, chunk_words)
    firsts, ends, found = windows(digests, counts, min_words)
    gone = np.isin(found, np.array(repeated, np.int64))
    edges = np.zeros(len(digests) + 1, np.int64)
    np.add.at(edges, firsts[gone], 1)
    np.add.at(edges, ends[gone], -1)
    deleted = np.cumsum(edges)[:-1] > 0
    kept = [text[a:b] for a, b, out in zip(bounds, bounds[1:], deleted.tolist()) if not out]
    return b"".join([text[: bounds[0]] if bounds else text, *kept]), int(np.array(counts, np.int64)[deleted].sum())


def later_copies(docs: DataFrame, id_col: str, text_col: str, chunk_words: int, min_words: int) -> DataFrame:
    """``doc_id, repeated``: the digests of a document's windows that a smaller id has too."""

    def run(batches):
        for batch in small(batches):
            digests = [np.unique(windows(*cut(t.as_py(), chunk_words)[1:], min_words)[2]) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(digests, pa.list_(pa.int64()))], ["doc_id", "digests"]
            )

    rows = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("doc_id"), utf8(text_col).alias("text"))
    found = staged(rows.mapInArrow(run, "doc_id bigint, digests array<bigint>"), "windows")
    found = found.select("doc_id", F.explode("digests").alias("digest"))
    firsts = staged(
        found.groupBy("digest")
        .agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
        .where("first_id < last_id")
        .select("digest", "first_id"),
        "repeated",
    )
    found = with_hits(found, "digest", key_filter(firsts, "digest")).where("maybe").select("doc_id", "digest")
    return (
        found.join(firsts, "digest")
        .where("doc_id > first_id")
        .groupBy("doc_id")
        .agg(F.collect_set("digest").alias("repeated"))
    )


def delete_repeated_passages(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    chunk_words: int = CHUNK_WORDS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``docs`` with repeated passages deleted from the text, plus ``removed_words``.

    A passage is deleted if it stands as a whole in one document with a smaller id.
    Passages repeated only within one document stay.  A whole copy of a document
    with a smaller id ends up empty.  NULL texts stay NULL.  Rows with the same id
    count as one document, and rows without an id are returned as they are.
    """

    def rewrite(text: str, repeated: list[int]) -> tuple[str, int]:
        kept, removed = without_repeats(text.encode(), repeated, chunk_words, min_words)
        return kept.decode(), removed

    copies = later_copies(docs, id_col, text_col, chunk_words, min_words)
    return rewrite_texts(docs, copies, rewrite, "removed_words", id_col, text_col)
