"""Sales that wait for their customer.

Sales and customers stream in independently, so a sale can come long before the customer
record that its key names.  Nothing is held in memory: sales that found no customer yet
are rows of a table, laid out in parts by customer key, and a micro-batch looks only at
the keys that it brings.  Each batch is committed to the store as a whole, and rows that
were loaded before add nothing, so a batch that is run again after a stop changes nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from goldmeld.plans.loads import load_entity
from goldmeld.presets import CUSTOMER, SALES
from goldmeld.sources.store import TableStore, materialize
from goldmeld.streaming.jobs import both_streams, rows_of, run_until_drained, workspace

KEY = "customer_id"
LINKS = "sales_customer_links"
WAITING = "sales_waiting"
_SALE = ("id", KEY, "sold_at")


def _record() -> Column:
    """A customer record in the order of import: the smallest one came first."""
    return F.struct(F.col("created_date").isNull().alias("undated"), "created_date", F.col("id").alias("record_id"))


def _first_records(customers: DataFrame) -> DataFrame:
    """The first record of every customer key."""
    return customers.where(F.col(KEY).isNotNull()).groupBy(KEY).agg(F.min(_record()).alias("record"))


def _parts(store: TableStore, rows: DataFrame) -> list[int]:
    return [r[0] for r in rows.select(store.part_of(KEY)).distinct().collect()]


def link_arrivals(store: TableStore, staged_customers: DataFrame, staged_sales: DataFrame) -> None:
    """Load one batch and link what it makes possible: new sales to the first record with
    their key, waiting sales to customers that arrive, and linked sales anew if an earlier
    record of their customer comes late."""
    with store.together():
        earlier = store.segments(CUSTOMER.name)
        new_records = load_entity(store, staged_customers, CUSTOMER, late_rows=True, part_by=KEY)
        new_sales = load_entity(store, staged_sales, SALES, late_rows=True, part_by=KEY)
        new_sales = new_sales.select("id", KEY, F.col("created_date").alias("sold_at"))

        arrived = _first_records(new_records)
        known = store.read_segments(CUSTOMER.name, earlier, _parts(store, new_records)) if earlier else None
        if known is not None:
            before = _first_records(known).withColumnRenamed("record", "_before")
            arrived = arrived.join(before, KEY, "left").where("_before IS NULL OR record < _before").drop("_before")
        arrived = materialize(arrived)

        records = store.read(CUSTOMER.name, _parts(store, new_sales))
        links = []
        if records is not None:
            links.append(new_sales.join(_first_records(records), KEY).select(*_SALE, "record"))
        # Sales of earlier batches, waiting or linked, whose key has a new first record.
        parts = _parts(store, arrived)
        waiting, linked = store.read(WAITING, parts), store.read(LINKS, parts)
        if waiting is not None:
            links.append(waiting.where("NOT linked").join(arrived, KEY).select(*_SALE, "record"))
        if linked is not None:
            links.append(linked.select(*_SALE).distinct().join(arrived, KEY).select(*_SALE, "record"))
        if links:
            links = materialize(reduce(DataFrame.unionByName, links))
            store.append(LINKS, links, KEY)
            if waiting is not None:
                _strike_off(store, waiting, links)
            new_sales = new_sales.join(links.select("id"), "id", "left_anti")
        store.append(WAITING, new_sales.withColumn("linked", F.lit(False)), KEY)


def _strike_off(store: TableStore, waiting: DataFrame, links: DataFrame) -> None:
    """Mark waiting sales as linked, rewriting only the parts that hold one.  Those marked
    earlier go when their part is rewritten."""
    found = materialize(waiting.where("NOT linked").join(links.select("id"), "id", "left_semi").select("id", KEY))
    parts = _parts(store, found)
    if parts:
        done = found.select("id", F.lit(True).alias("_done"))
        rows = store.read(WAITING, parts).where("NOT linked").join(done, "id", "left")
        store.replace_parts(WAITING, rows.select(*_SALE, F.coalesce("_done", "linked").alias("linked")), KEY)


def waiting_sales(store: TableStore) -> DataFrame:
    """Loaded sales whose customer hasn't come: ``id, customer_id, sold_at``."""
    return store.read(WAITING).where("NOT linked").select(*_SALE)


def linked_sales(store: TableStore) -> DataFrame:
    """Each linked sale with the first record of its customer, when the two were first
    both there, and how many days the sale waited for it."""
    links = store.read(LINKS).groupBy("id").agg(
        F.first(KEY).alias(KEY), F.first("sold_at").alias("sold_at"), F.min("record").alias("record")
    )
    linked_at = F.greatest("sold_at", "record.created_date")
    return links.select(
        "id",
        KEY,
        F.col("record.record_id").alias("record_id"),
        linked_at.alias("linked_at"),
        F.datediff(linked_at, "sold_at").alias("waited_days"),
    )


def await_customers(
    spark: SparkSession, customer_source: str, sales_source: str, root: str, files_per_batch: int | None = 1
) -> TableStore:
    """Take all files that have landed since the last call with this ``root``; read the
    result with ``linked_sales`` and ``waiting_sales``."""
    store = TableStore(spark, f"{root}/tables")

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        link_arrivals(store, rows_of(batch, CUSTOMER), rows_of(batch, SALES))

    both = both_streams(spark, customer_source, sales_source, files_per_batch)
    run_until_drained(both.writeStream.foreachBatch(per_batch), f"{root}/_checkpoint")
    return store


def streaming_sales_await_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Streamed sales linked to the first record of their customer, however much later
    that is imported; sales whose customer never comes stay on the waiting list."""
    return linked_sales(await_customers(spark, folder, folder, workspace(spark, "await-customers"), None))
