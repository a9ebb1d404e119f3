"""Readers for staged entity tables.

Staging tables carry a surrogate ``id`` first, the entity's business columns as
text, and two import stamps last.  They are always read with an explicit schema,
so a file with other columns or types fails instead of being guessed at.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType

from goldmeld.sources.records import csv_records, csv_values, file_lines
from goldmeld.spec import EntitySpec


def staging_schema(entity: EntitySpec) -> StructType:
    """``id`` bigint, the business columns as text, ``created_date`` and ``updated_date``."""
    fields = [StructField("id", LongType(), True)]
    fields += [StructField(c, StringType(), True) for c in entity.columns]
    fields += [
        StructField("created_date", TimestampNTZType(), True),
        StructField("updated_date", TimestampNTZType(), True),
    ]
    return StructType(fields)


def staging_path(folder: str, table: str) -> str:
    """Location of one staged table (``<table>.parquet``) inside a landing folder."""
    return f"{folder.rstrip('/')}/{table}.parquet"


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan that yields fewer partitions than the cluster has cores.

    Cleansing is CPU-bound (several regular expressions per value), so a table
    landed as one large row group would otherwise be cleansed by a single task.
    Scans of many files already have enough partitions and are left alone, so
    no shuffle is added at scale.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def read_staging(spark: SparkSession, folder: str, entity: EntitySpec) -> DataFrame:
    """Read an entity's staging table from a landing folder with its explicit schema."""
    return spread(spark.read.schema(staging_schema(entity)).parquet(staging_path(folder, entity.staging_table)))


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read any other landed table (for example reviewers' decisions) by name."""
    return spark.read.parquet(staging_path(folder, table))


def read_staging_csv(spark: SparkSession, path: str, entity: EntitySpec) -> DataFrame:
    """Read an entity exported as CSV with display-name headers.

    Values may hold quoted commas, quoted line feeds and doubled quotes.  Columns
    are taken by position under an all-text schema, and a file whose rows have
    another number of columns fails the read.  Empty fields and empty quoted
    strings both come back as NULL.  ``path`` may be a folder of files, each with the
    header, or of one file's pieces, the first of which has it.
    """
    records = csv_records(file_lines(spark, path))
    header = records.where("position = 0").first()
    rows = records.where("position > 0")
    if header is not None:
        rows = rows.where(~(F.col("leads") & (F.col("text") == F.lit(header["text"]))))
    values = csv_values(F.col("text"), list(entity.columns), mode="FAILFAST")
    return rows.select(values.alias("_values")).select(
        *[F.nullif(F.col(f"_values.{c}"), F.lit("")).alias(c) for c in entity.columns]
    )
