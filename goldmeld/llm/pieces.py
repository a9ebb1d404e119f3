"""SentencePiece encoding by a relational lattice of the corpus's words.

No piece of a model holds a blank after another character, so words, each with the
blanks before it, can be encoded by themselves, and every different word only once:

1. each word is exploded into its substrings up to the length of the longest piece;
2. an equi-join with the piece table keeps those that are pieces, the lattice edges;
3. the edges are grouped by word and folded into the word's ids.

The fold follows the model's kind: byte-pair models join the neighbours that make
the best-scored piece, again and again, which is not the path with the best sum.
Words that are long or hold characters without a piece take the same steps in an
Arrow function, as an SQL fold takes time with the square of a word's length.

Ids go back to the documents in two ways.  The words most frequent in the corpus are
sent to every worker as a table of bounded size, and the others are joined by word.
"""

from __future__ import annotations

import heapq
import re
from array import array
from collections import Counter
from collections.abc import Callable
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from goldmeld.llm.texts import small, staged

FREQUENT_WORDS = 1 << 17
FOLDED_CHARS = 32
_WORD = re.compile("▁*[^▁]+|▁+")


@lru_cache(maxsize=4)
def load_model(path: str) -> SentencePieceProcessor:
    """One processor per worker process and file."""
    return SentencePieceProcessor(model_file=path)


def words_of(text: str, model: SentencePieceProcessor) -> list[str]:
    """The words of a text as the model normalises it, each with the blanks before it."""
    return _WORD.findall(model.normalize(text)) if text else []


def piece_table(docs: DataFrame, model: SentencePieceProcessor) -> DataFrame:
    """``piece, id, score`` for the pieces that text can turn into."""
    special = lambda i: model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i)
    rows = [(model.id_to_piece(i), i, model.get_score(i)) for i in range(model.vocab_size()) if not special(i)]
    return docs.sparkSession.createDataFrame(rows, "piece string, id int, score double")


def corpus_words(docs: DataFrame, model_path: str, text_col: str) -> DataFrame:
    """``word, n``: every different word of the corpus and its number of occurrences."""

    def count(batches):
        model = load_model(model_path)
        for batch in small(batches):
            words = Counter()
            for text in batch.column(0):
                words.update(words_of(text.as_py(), model))
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(words), pa.string()), pa.array(list(words.values()), pa.int64())], ["word", "n"]
            )

    texts = docs.select(F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return texts.mapInArrow(count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def lattices(words: DataFrame, pieces: DataFrame, longest: int) -> DataFrame:
    """``words`` plus ``edges``: ``start, stop, id, score`` of every piece inside the word."""
    size = F.length("word")
    starts = words.select("word", F.explode(F.sequence(F.lit(0), size - 1)).alias("start"))
    spans = starts.select(
        "word", "start", F.explode(F.sequence(F.col("start") + 1, F.least(size, F.col("start") + longest))).alias("stop")
    ).withColumn("piece", F.substring("word", F.col("start") + 1, F.col("stop") - F.col("start")))
    # The piece table is the model's vocabulary, whose size does not depend on the corpus.
    edges = spans.join(F.broadcast(pieces), "piece").groupBy("word").agg(
        F.collect_list(F.struct("start", "stop", "id", "score")).alias("edges")
    )
    return words.join(edges, "word", "left")


def named(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` mentions it."""
    return F.transform(F.array(value), use)[0]


def folded(edges: Column, size: Column) -> Column:
    """The ids of a word of ``size`` characters that all have pieces.

    The state is the list of cuts in the word.  Each step takes out the cut between
    the two neighbours that make the best piece, the first of equals.
    """
    key = lambda start, stop: start * (FOLDED_CHARS + 1) + stop

    def fold(found: Column) -> Column:
        def merged(cuts: Column, _) -> Column:
            joins = F.transform(
                F.slice(cuts, 1, F.size(cuts) - 2),
                lambda cut, i: F.struct(found[key(cut, F.get(cuts, i + 2))]["score"].alias("score"), (-i).alias("at")),
            )
            best = F.array_max(F.filter(joins, lambda j: j["score"].isNotNull()))
            without = named(1 - best["at"], lambda at: F.filter(cuts, lambda _, i: at.isNull() | (i != at)))
            return F.when(F.size(cuts) > 2, without).otherwise(cuts)

        def ids(cuts: Column) -> Column:
            return F.transform(
                F.slice(cuts, 1, F.size(cuts) - 1), lambda cut, i: found[key(cut, F.get(cuts, i + 1))]["id"]
            )

        return named(F.aggregate(F.sequence(F.lit(1), size), F.sequence(F.lit(0), size), merged), ids)

    return named(F.map_from_entries(F.transform(edges, lambda e: F.struct(key(e["start"], e["stop"]), e))), fold)


def merged_ids(word: str, edges: list[dict], byte_ids: dict[int, int]) -> list[int]:
    """The same for any word: characters without a piece become their bytes' ids."""
    found = {(e["start"], e["stop"]): (e["score"], e["id"]) for e in edges}
    stop_of = {i: i + 1 for i in range(len(word))}
    start_of = {i + 1: i for i in range(len(word))}
    waiting: list[tuple[float, int, int, int]] = []

    def offer(start: int | None, middle: int, stop: int | None):
        if (start, stop) in found:
            heapq.heappush(waiting, (-found[start, stop][0], start, middle, stop))

    for i in range(1, len(word)):
        offer(i - 1, i, i + 1)
    while waiting:
        _, start, middle, stop = heapq.heappop(waiting)
        if stop_of.get(start) == middle and stop_of.get(middle) == stop:
            del stop_of[middle], start_of[middle]
            stop_of[start], start_of[stop] = stop, start
            offer(start_of.get(start), start, stop)
            offer(start, stop, stop_of.get(stop))
    ids = []
    for start, stop in sorted(stop_of.items()):
        known = found.get((start, stop))
        ids += [known[1]] if known else [byte_ids[b] for b in word[start:stop].encode()]
    return ids


def encoded_words(words: DataFrame, pieces: DataFrame, model: SentencePieceProcessor) -> DataFrame:
    """``word, n, ids`` for every word."""
    longest = max(len(model.id_to_piece(i)) for i in range(model.vocab_size()))
    byte_ids = {b: model.piece_to_id(f"<0x{b:02X}>") for b in range(256)}
    size = F.length("word")
    single = F.size(F.filter("edges", lambda e: e["stop"] == e["start"] + 1))
    lattice = lattices(words, pieces, longest).withColumn(
        "simple", F.coalesce((size <= FOLDED_CHARS) & (single == size), F.lit(False))
    )
    simple = F.col("simple")
    lattice = staged(
        lattice.select(
            "word",
            "n",
            "simple",
            F.when(simple, folded(F.col("edges"), size)).alias("ids"),
            F.when(~simple, F.col("edges")).alias("edges"),
        ),
        "lattice",
    )

    def fold(batches):
        for batch in batches:
            ids = [merged_ids(r["word"], r["edges"] or [], byte_ids) for r in batch.to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(ids, pa.list_(pa.int32()))], ["word", "n", "ids"]
            )

    others = lattice.where("NOT simple").select("word", "n", "edges")
    return lattice.where("simple").select("word", "n", "ids").unionByName(
        others.mapInArrow(fold, "word string, n bigint, ids array<int>")
    )


def encode_pieces(
    docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text", table_size: int = FREQUENT_WORDS
) -> DataFrame:
    """``doc_id, ids``: the ids that the model gives for each whole text, without begin or
    end marks, four bytes each, little-endian.

    NULL and empty texts have none.  Repeated rows are encoded one by one; rows
    without an id are left out.
    """
    model = load_model(model_path)
    # Written first, as the lattice reads the words twice and cutting texts takes long.
    words = staged(corpus_words(docs, model_path, text_col), "corpus-words")
    words = staged(encoded_words(words, piece_table(docs, model), model), "words")
    top = words.orderBy(F.desc("n"), "word").limit(table_size).select("word", "ids").toArrow().to_pydict()
    frequent = docs.sparkSession.sparkContext.broadcast(
        {word: array("I", ids).tobytes() for word, ids in zip(top["word"], top["ids"])}
    )
    texts = docs.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")
    )

    def rare(batches):
        model, table = load_model(model_path), frequent.value
        for batch in small(batches):
            found = [list(set(words_of(text.as_py(), model)).difference(table)) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.string()))], ["doc_id", "words"])

    def join(batches):
        model, table = load_model(model_path), frequent.value
        for batch in small(batches):
            encoded = []
            for text, own in zip(batch.column(1), batch.column(2)):
                own = {r["word"]: array("I", r["ids"]).tobytes() for r in own.as_py() or ()}
                encoded.append(b"".join([table.get(w) or own[w] for w in words_of(text.as_py(), model)]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(encoded, pa.binary())], ["doc_id", "ids"])

    needed = texts.mapInArrow(rare, "doc_id bigint, words array<string>").select("doc_id", F.explode("words").alias("word"))
    own = needed.join(words.select("word", "ids"), "word").groupBy("doc_id").agg(
        F.collect_set(F.struct("word", "ids")).alias("own")
    )
    return texts.join(own, "doc_id", "left").select("doc_id", "text", "own").mapInArrow(join, "doc_id bigint, ids binary")


def decode_pieces(encoded: DataFrame, model_path: str) -> DataFrame:
    """``doc_id, ids`` and the ``text`` that they stand for: pieces and bytes joined, blanks restored.
    Bytes that aren't UTF-8 become replacement characters; NULL ids give an empty text."""

    def run(batches):
        model = load_model(model_path)
        as_bytes = [
            bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i)
            else b"" if model.is_control(i) else model.id_to_piece(i).replace("▁", " ").encode()
            for i in range(model.vocab_size())
        ]
        for batch in batches:
            texts = [
                b"".join(map(as_bytes.__getitem__, array("I", ids.as_py() or b""))).decode(errors="replace")[1:]
                for ids in batch.column(1)
            ]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id bigint, ids binary, text string")
