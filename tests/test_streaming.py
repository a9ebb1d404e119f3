"""Streams give the batch result whatever the micro-batches, also after a restart."""

from pyspark.sql import functions as F

from goldmeld.operators.relink import key_to_master, relink_facts
from goldmeld.operators.survive import crosswalk
from goldmeld.plans.customers import customer_records, golden_masters
from goldmeld.plans.loads import loaded_rows
from goldmeld.presets import SALES
from goldmeld.sources.staging import read_staging
from goldmeld.streaming.jobs import daily_revenue_stream, relink_stream


def _land(df, path):
    """Write rows as one Parquet file, as a landing zone receives them."""
    import pyarrow as pa
    import pyarrow.parquet as pq

    path.parent.mkdir(parents=True, exist_ok=True)
    table = pa.Table.from_pandas(df.toPandas(), preserve_index=False)
    for name in ("created_date", "updated_date"):
        i = table.schema.get_field_index(name)
        table = table.set_column(i, name, table.column(name).cast(pa.timestamp("us")))
    pq.write_table(table, str(path))


def _split_sales(spark, folder, out, parts):
    staged = read_staging(spark, folder, SALES)
    for i in range(parts):
        _land(staged.where(F.col("id") % parts == i), out / f"stg_sales_{i}.parquet")


def test_relink_stream_equals_batch_after_restart(spark, data_dir, tmp_path):
    folder = f"{data_dir}/sf0.001"
    records = customer_records(spark, folder)
    keys = key_to_master(records, crosswalk(golden_masters(spark, folder, records))).checkpoint()
    want = {tuple(r) for r in relink_facts(loaded_rows(read_staging(spark, folder, SALES), SALES), keys).collect()}

    landing = tmp_path / "landing"
    root = str(tmp_path / "stream")
    staged = read_staging(spark, folder, SALES)
    _land(staged.where(F.col("id") % 3 == 0), landing / "stg_sales_0.parquet")
    first = relink_stream(spark, str(landing), keys, root)
    assert first.count() < len(want)
    _land(staged.where(F.col("id") % 3 == 1), landing / "stg_sales_1.parquet")
    _land(staged.where(F.col("id") % 3 == 2), landing / "stg_sales_2.parquet")
    got = relink_stream(spark, str(landing), keys, root)
    assert {tuple(r) for r in got.collect()} == want


def test_daily_revenue_counts_late_sales_once(spark, data_dir, tmp_path):
    folder = f"{data_dir}/sf0.001"
    records = customer_records(spark, folder)
    keys = key_to_master(records, crosswalk(golden_masters(spark, folder, records))).checkpoint()
    landing = tmp_path / "landing"
    _split_sales(spark, folder, landing, 4)
    got = daily_revenue_stream(spark, str(landing), keys, str(tmp_path / "stream"))
    relinked = relink_facts(loaded_rows(read_staging(spark, folder, SALES), SALES), keys)
    want = relinked.where(F.col("transaction_date").isNotNull()).groupBy("customer_master_id", "transaction_date").agg(
        F.count(F.lit(1)).alias("n_sales"), F.coalesce(F.sum("total_amount"), F.lit(0)).cast("decimal(20,2)").alias("revenue")
    )
    assert {tuple(r) for r in got.collect()} == {tuple(r) for r in want.collect()}
