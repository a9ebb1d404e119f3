"""The corpus operators applied to whole tables of a landing folder.

Each function reads ``documents`` or ``pages`` and returns a row for every row (or
piece) of it; texts and token ids are given as digests where only they are needed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goldmeld.llm.exact_dedup import exact_duplicates
from goldmeld.llm.html_text import main_texts
from goldmeld.llm.line_dedup import delete_repeated_lines
from goldmeld.llm.near_dedup import near_duplicates
from goldmeld.llm.packing import pack_documents
from goldmeld.llm.pieces import decode_pieces, encode_pieces
from goldmeld.llm.quality import quality_verdicts
from goldmeld.llm.substring_dedup import delete_repeated_passages
from goldmeld.llm.token_counts import token_counts
from goldmeld.llm.token_store import read_token_store, write_token_store
from goldmeld.llm.tokens import tokenizer_path
from goldmeld.sources.staging import read_table
from goldmeld.sources.store import scratch_root


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles."""
    return near_duplicates(read_table(spark, folder, "documents"), shingle_words=3, percent=85)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict for every document, with its source as the host."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", "text")
    verdicts = quality_verdicts(docs, keep_text=False)
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return verdicts.select(*first, *[c for c in verdicts.columns if c not in first])


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document piece in training sequences of 1024 tokens."""
    packed = pack_documents(read_table(spark, folder, "documents"), tokenizer_path("byte_bpe_50k.json"))
    digest = F.crc32("ids").alias("ids_crc32")
    return packed.select("doc_id", "piece", "start", "length", digest, "sequence_id", "offset")


def stored_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all documents to a token store and reads them back, as digests."""
    path = f"{scratch_root(spark)}/goldmeld-tokens-{uuid.uuid4().hex}"
    write_token_store(read_table(spark, folder, "documents"), path, tokenizer_path("byte_bpe_50k.json"))
    return read_token_store(spark, path).select(
        "doc_id",
        "start",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 2048 tokens."""
    return token_counts(read_table(spark, folder, "documents"), tokenizer_path("word_bpe_49k.json"))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document after later copies of line runs are deleted."""
    return delete_repeated_lines(read_table(spark, folder, "documents").select("doc_id", "text"))


def documents_without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document after passages that an earlier document has are deleted."""
    return delete_repeated_passages(read_table(spark, folder, "documents").select("doc_id", "text"))


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece ids of every document and the text decoded from them, as digests."""
    model = tokenizer_path("piece_bpe_32k.model")
    decoded = decode_pieces(encode_pieces(read_table(spark, folder, "documents"), model), model)
    return decoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_pieces"),
        F.crc32("ids").alias("ids_crc32"),
        F.crc32(F.col("text").cast("binary")).alias("text_crc32"),
    )


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are equal up to blanks, and which of them stays."""
    return exact_duplicates(read_table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every web page."""
    return main_texts(read_table(spark, folder, "pages"))
