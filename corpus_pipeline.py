"""From crawled documents to packed training sequences, in five stages.

Each stage gets the documents that the one before it kept and returns documents
again; the last returns the packed sequences.  ``run`` writes every stage's result
to the cluster's shared scratch folder before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from goldmeld.llm.line_dedup import delete_repeated_lines
from goldmeld.llm.near_dedup import near_duplicates
from goldmeld.llm.packing import pack_documents
from goldmeld.llm.quality import quality_verdicts
from goldmeld.llm.substring_dedup import delete_repeated_passages
from goldmeld.llm.texts import staged
from goldmeld.llm.tokens import tokenizer_path
from goldmeld.sources.staging import read_table


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules and whose source isn't rejected."""
    return quality_verdicts(docs).where("kept").select(docs.columns)


def repeated_lines_deleted(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without later copies of line runs."""
    return delete_repeated_lines(docs).select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates: 80 % of five-word shingles shared."""
    dropped = near_duplicates(docs).where("NOT kept").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def repeated_passages_deleted(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without passages that an earlier document has."""
    return delete_repeated_passages(docs).select(docs.columns)


def training_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of all documents, placed in sequences of 1024."""
    return pack_documents(docs, tokenizer_path("byte_bpe_50k.json"))


STAGES = [
    ("quality rules", good_documents),
    ("line dedup", repeated_lines_deleted),
    ("near dedup", one_of_each_group),
    ("passage dedup", repeated_passages_deleted),
    ("packing", training_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages, from the ``documents`` table of a landing folder."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
