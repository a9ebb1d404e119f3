"""Token counts of whole texts by looking words up instead of encoding texts.

For tokenizers whose ids don't depend on what stands across a blank, a text has as
many tokens as its words have.  The words that are frequent in the corpus are
counted once and sent to every worker with their lengths, as a table of bounded
size; a worker encodes the other words when it first meets them and remembers
them.  Words never leave the worker that reads them, so nothing but the candidates
for the table is shuffled.
"""

from __future__ import annotations

import heapq
import json
import uuid
from collections import Counter
from dataclasses import dataclass, field
from functools import lru_cache

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from goldmeld.llm.tokens import load_tokenizer

FREQUENT_WORDS = 1 << 16
# Words that a worker counts or remembers at once; about 60 MB.
CACHED_WORDS = 500_000
# str.split cuts at these too, while tokenizers take them for characters.
_SEPARATORS = "\x1c\x1d\x1e\x1f"


def _text(docs: DataFrame, text_col: str):
    return F.coalesce(F.col(text_col), F.lit("")).alias("text")


def frequent_words(docs: DataFrame, text_col: str = "text", size: int = FREQUENT_WORDS) -> list[str]:
    """The ``size`` words with the highest counts over all texts.

    Each task counts its words, forgets those seen once whenever it holds
    ``CACHED_WORDS``, and hands on its ``size`` most frequent ones.  The choice only
    affects speed.
    """

    def count(batches):
        words: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column(0):
                words.update(text.as_py().split())
                if len(words) > CACHED_WORDS:
                    words = Counter(dict(heapq.nlargest(size, words.items(), key=lambda x: x[1])))
        top = heapq.nlargest(size, words.items(), key=lambda x: x[1])
        yield pa.RecordBatch.from_pydict(
            {"word": pa.array([w for w, _ in top], pa.string()), "n": pa.array([n for _, n in top], pa.int64())}
        )

    counted = docs.select(_text(docs, text_col)).mapInArrow(count, "word string, n bigint")
    top = counted.groupBy("word").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word").limit(size)
    return [r["word"] for r in top.collect()]


@dataclass(frozen=True)
class SharedTable:
    """A broadcast table of word lengths, told apart by its number."""

    number: int
    words: Broadcast = field(compare=False)


class WordLengths(dict):
    """Token counts by word; unknown words are encoded and remembered."""

    def __init__(self, path: str, frequent: dict[str, int], cached_words: int = CACHED_WORDS):
        super().__init__(frequent)
        self.tokenizer, self.frequent, self.cached_words = load_tokenizer(path), frequent, cached_words
        setup = json.loads(self.tokenizer.to_str())
        self.special = [token["content"] for token in setup["added_tokens"]]

    def whole(self, text: str) -> int:
        return len(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def __missing__(self, word: str) -> int:
        if len(self) > self.cached_words:
            self.clear()
            self.update(self.frequent)
        self[word] = n = self.whole(word)
        return n

    def count(self, text: str) -> int:
        if any(s in text for s in self.special) or any(s in text for s in _SEPARATORS):
            return self.whole(text)
        return sum(map(self.__getitem__, text.split()))


@lru_cache(maxsize=1)
def word_lengths(path: str, table: SharedTable) -> WordLengths:
    """The worker's lengths for one broadcast table; they last from task to task."""
    return WordLengths(path, table.words.value)


def drops_blanks(path: str) -> bool:
    """Whether the tokenizer ends words at blanks and gives blanks no tokens."""
    tokenizer = load_tokenizer(path)
    count = lambda text: len(tokenizer.encode(text, add_special_tokens=False).ids)
    return count(" \n ") == 0 and count("a b") == count("a") + count("b")


def token_counts(
    docs: DataFrame,
    tokenizer: str,
    limit: int = 2048,
    id_col: str = "doc_id",
    text_col: str = "text",
    table_size: int = FREQUENT_WORDS,
) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for every row.

    ``n_tokens`` is what the tokenizers library gives for the whole text without
    added special tokens.  NULL and empty texts have no bytes and no tokens.
    Repeated rows are counted one by one.  The tokenizer must drop blanks.
    """
    if not drops_blanks(tokenizer):
        raise ValueError("the tokenizer gives blanks tokens of their own; use token_ids")
    words = frequent_words(docs, text_col, table_size)
    encoded = load_tokenizer(tokenizer).encode_batch_fast(words, add_special_tokens=False)
    lengths_of = {w: len(e.ids) for w, e in zip(words, encoded)}
    table = SharedTable(uuid.uuid4().int, docs.sparkSession.sparkContext.broadcast(lengths_of))

    def run(batches):
        lengths = word_lengths(tokenizer, table)
        for batch in batches:
            counts = [lengths.count(text.as_py()) for text in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(counts, pa.int64())], ["doc_id", "n_bytes", "n_tokens"]
            )

    rows = docs.select(
        F.col(id_col).alias("doc_id"),
        F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes"),
        _text(docs, text_col),
    )
    counted = rows.mapInArrow(run, rows.select("doc_id", "n_bytes", F.col("n_bytes").alias("n_tokens")).schema)
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
