"""Streaming relink, daily revenue, import quality and the streamed MDM cycle.

Every job reads staged files with ``readStream`` under the staging schema,
checkpoints its offsets (and aggregation state) in the shared scratch folder, and
writes through ``foreachBatch``.  Each micro-batch writes into a folder named by
its batch id with overwrite, so a batch replayed after a failure replaces its own
output instead of adding to it; readers keep, per key, the row of the latest
batch.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from goldmeld.functions.validity import email_is_valid, phone_is_valid
from goldmeld.functions.conform import parse_short_date
from goldmeld.operators.cleanse import cleanse
from goldmeld.operators.relink import key_to_master, orphan_facts, relink_facts
from goldmeld.operators.survive import crosswalk
from goldmeld.plans.config import PIVOT_YEAR
from goldmeld.plans.customers import customer_records, golden_masters
from goldmeld.plans.cycle import MdmCycle
from goldmeld.plans.loads import loaded_rows
from goldmeld.presets import CUSTOMER, SALES
from goldmeld.sources.staging import read_table, staging_schema
from goldmeld.sources.store import TableStore, scratch_root
from goldmeld.spec import EntitySpec
from goldmeld.sources.store import materialize


def staged_stream(spark: SparkSession, source: str, entity: EntitySpec, files_per_batch: int | None = 1) -> DataFrame:
    """Staged ``entity`` files under ``source`` as a stream, with at most ``files_per_batch``
    files in a batch; None takes all that have landed at once.

    ``source`` is a folder of Parquet files of the entity, or a landing folder
    holding ``<staging_table>*.parquet``, each a file or a folder of files.
    """
    reader = spark.readStream.schema(staging_schema(entity))
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if source.rstrip("/").endswith(".parquet"):
        return reader.parquet(source)
    # A pattern in the path, unlike a filter on file names, also finds what lies in a folder.
    return reader.parquet(f"{source.rstrip('/')}/{entity.staging_table}*.parquet")


def run_until_drained(stream, checkpoint: str) -> None:
    query = stream.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"stream failed: {query.exception()}")


def _write_batch(df: DataFrame, table_root: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{table_root}/batch_id={batch_id}")


def latest_per_key(table_root: str, spark: SparkSession, keys: list[str]) -> DataFrame:
    """Rows of a batch-partitioned table, keeping for each key the latest batch's row."""
    rows = spark.read.parquet(table_root)
    latest = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("batch_id")))
    return rows.withColumn("_r", latest).where(F.col("_r") == 1).drop("_r", "batch_id")


def workspace(spark: SparkSession, label: str) -> str:
    return f"{scratch_root(spark)}/goldmeld-{label}-{uuid.uuid4().hex[:12]}"


def relink_stream(
    spark: SparkSession, sales_source: str, keys: DataFrame, root: str, files_per_batch: int | None = 1
) -> DataFrame:
    """Relink a stream of staged sales against fixed ``keys`` (customer key to master).

    Per micro-batch the sales are cleansed and typed, relinked rows are upserted
    into ``<root>/sales_post_mdm`` and orphans go to ``<root>/sales_orphans``.
    Restarting with the same ``root`` resumes from the checkpointed offsets.
    Returns the relinked table, one row per sale id.
    """
    relinked_root, orphans_root = f"{root}/sales_post_mdm", f"{root}/sales_orphans"

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        sales = loaded_rows(batch, SALES)
        _write_batch(relink_facts(sales, keys), relinked_root, batch_id)
        _write_batch(orphan_facts(sales, keys), orphans_root, batch_id)

    stream = staged_stream(spark, sales_source, SALES, files_per_batch).writeStream.foreachBatch(per_batch)
    run_until_drained(stream, f"{root}/_checkpoint")
    return latest_per_key(relinked_root, spark, ["id"])


def _fixed_keys(spark: SparkSession, folder: str) -> DataFrame:
    records = customer_records(spark, folder)
    keys = key_to_master(records, crosswalk(golden_masters(spark, folder, records)))
    return keys.transform(materialize)


def streaming_sales_relink(spark: SparkSession, folder: str) -> DataFrame:
    """Staged sales relinked as a stream against the current golden records."""
    return relink_stream(spark, folder, _fixed_keys(spark, folder), workspace(spark, "relink-stream"), None)


def daily_revenue_stream(
    spark: SparkSession, sales_source: str, keys: DataFrame, root: str, files_per_batch: int | None = 1
) -> DataFrame:
    """Running daily revenue per golden customer over a sales stream.

    The aggregation keeps its running totals in the checkpointed state store and
    has no watermark, so a sale dated weeks back still updates its day.  Each
    batch emits the updated (master, day) totals, which replace earlier ones.
    """
    sales = loaded_rows(staged_stream(spark, sales_source, SALES, files_per_batch), SALES)
    relinked = relink_facts(sales, keys).where(F.col("transaction_date").isNotNull())
    totals = relinked.groupBy("customer_master_id", "transaction_date").agg(
        F.count(F.lit(1)).alias("n_sales"), F.sum("total_amount").alias("revenue")
    )
    out_root = f"{root}/daily_revenue"

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch, out_root, batch_id)

    stream = totals.writeStream.outputMode("update").foreachBatch(per_batch)
    run_until_drained(stream, f"{root}/_checkpoint")
    return latest_per_key(out_root, spark, ["customer_master_id", "transaction_date"]).select(
        "customer_master_id",
        "transaction_date",
        "n_sales",
        F.coalesce("revenue", F.lit(0)).cast("decimal(20,2)").alias("revenue"),
    )


def streaming_daily_revenue_per_master(spark: SparkSession, folder: str) -> DataFrame:
    """Daily revenue per golden customer maintained from the sales stream."""
    return daily_revenue_stream(spark, folder, _fixed_keys(spark, folder), workspace(spark, "revenue-stream"), None)


def import_quality_stream(
    spark: SparkSession, customer_source: str, root: str, files_per_batch: int | None = 1, pivot_year: int = PIVOT_YEAR
) -> DataFrame:
    """Invalid contact data per import day over a stream of staged customers."""
    rows = cleanse(staged_stream(spark, customer_source, CUSTOMER, files_per_batch), CUSTOMER)
    email, phone, dob = F.col("email_address"), F.col("phone_number"), F.col("date_of_birth")
    counts = rows.groupBy(F.to_date("created_date").alias("import_day")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("customer_id").isNull(), 1)).alias("n_blank_key"),
        F.count(F.when(email.isNotNull() & ~email_is_valid(email), 1)).alias("n_bad_email"),
        F.count(F.when(phone.isNotNull() & ~phone_is_valid(phone), 1)).alias("n_bad_phone"),
        F.count(F.when(dob.isNotNull() & parse_short_date(dob, pivot_year).isNull(), 1)).alias("n_bad_dob"),
    )
    out_root = f"{root}/import_quality"

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch, out_root, batch_id)

    stream = counts.writeStream.outputMode("update").foreachBatch(per_batch)
    run_until_drained(stream, f"{root}/_checkpoint")
    return latest_per_key(out_root, spark, ["import_day"])


def streaming_import_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Invalid contact data per import day as staged customers stream in."""
    return import_quality_stream(spark, folder, workspace(spark, "quality-stream"), None)


def both_streams(spark: SparkSession, customer_source: str, sales_source: str, files_per_batch: int | None = 1) -> DataFrame:
    """Staged customers and sales as one stream, each row tagged with its entity."""
    customers, sales = (
        staged_stream(spark, source, entity, files_per_batch).withColumn("_entity", F.lit(entity.name))
        for source, entity in ((customer_source, CUSTOMER), (sales_source, SALES))
    )
    return customers.unionByName(sales, allowMissingColumns=True)


def rows_of(batch: DataFrame, entity: EntitySpec) -> DataFrame:
    """The staged rows of one entity in a micro-batch of ``both_streams``."""
    return batch.where(F.col("_entity") == entity.name).select(*staging_schema(entity).fieldNames())


def cycle_stream(
    spark: SparkSession,
    customer_source: str,
    sales_source: str,
    decisions: DataFrame,
    store: TableStore,
    root: str,
    files_per_batch: int | None = 1,
) -> MdmCycle:
    """Run one MDM cycle per micro-batch of staged customers and sales.

    Both file streams are unioned into one stream (each row tagged with its
    entity), so a micro-batch carries whatever customers and sales arrived
    together.  State lives in ``store``: the stream's offsets
    decide which files are new and loads skip ids they know, so late files count and
    replayed ones don't; matching appends only new (pair, rule) rows, and relinking
    upserts, so a replayed batch changes nothing.
    """
    both = both_streams(spark, customer_source, sales_source, files_per_batch)
    cycle = MdmCycle(spark, store)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            cycle.load(rows_of(batch, CUSTOMER), rows_of(batch, SALES), late_rows=True)
            if cycle.store.exists(cycle.t_records):
                cycle.match()
                cycle.reject(decisions)
                cycle.merge()
                if cycle.store.exists(cycle.t_facts):
                    cycle.relink()
        finally:
            batch.unpersist()

    run_until_drained(both.writeStream.foreachBatch(per_batch), f"{root}/_checkpoint")
    return cycle


def mdm_streaming_runs(spark: SparkSession, folder: str) -> DataFrame:
    """The MDM cycle run as a stream over staged customers and sales; one summary
    row per golden record once the stream is drained.

    All files that have landed make one cycle: a writer cuts a large import into files,
    which says nothing about what belongs together."""
    root = workspace(spark, "cycle-stream")
    decisions = read_table(spark, folder, "match_decisions")
    cycle = cycle_stream(spark, folder, folder, decisions, TableStore(spark, f"{root}/tables"), root, None)
    return cycle.summary()
