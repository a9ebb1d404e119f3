"""Sales find their customer in whatever order the two arrive."""

import datetime as dt

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from goldmeld.sources.store import TableStore
from goldmeld.streaming.arrivals import await_customers, link_arrivals, linked_sales, waiting_sales
from tests.rows import customers, sales

SOLD = [(1, "k1", 2), (2, "k2", 3), (3, None, 2), (4, "K1", 5), (5, "k1", 20)]
# Sale 1 waits from the 2nd to the 4th; sale 5 comes after its customer.
LINKED = [
    (1, "k1", 3, dt.datetime(2024, 1, 4), 2),
    (2, "k2", 9, dt.datetime(2024, 1, 3), 0),
    (5, "k1", 3, dt.datetime(2024, 1, 20), 0),
]


def _people(spark, rows):
    people = customers(spark, [(i, "Ann", "Lee", None, None, day) for i, _, day in rows])
    keys = F.create_map(*[F.lit(v) for i, key, _ in rows for v in (i, key)])
    return people.withColumn("customer_id", keys[F.col("id").cast("int")])


def _land(rows, path):
    path.parent.mkdir(exist_ok=True)
    pq.write_table(rows.toArrow(), str(path))


def _check(store):
    assert sorted(tuple(r) for r in linked_sales(store).collect()) == LINKED
    assert sorted(r["id"] for r in waiting_sales(store).collect()) == [3, 4]


def test_sales_wait_for_customers_over_restarts(spark, tmp_path):
    landing, root = tmp_path / "landing", str(tmp_path / "stream")
    _land(sales(spark, SOLD), landing / "stg_sales_1.parquet")
    store = await_customers(spark, str(landing), str(landing), root)
    assert waiting_sales(store).count() == 5
    _land(_people(spark, [(7, "k1", 9)]), landing / "stg_customer_1.parquet")
    store = await_customers(spark, str(landing), str(landing), root)
    assert {r["id"]: r["record_id"] for r in linked_sales(store).collect()} == {1: 7, 5: 7}
    # An earlier record of the same customer comes late, along with a row that was there.
    _land(_people(spark, [(7, "k1", 9), (3, "k1", 4), (9, "k2", 3)]), landing / "stg_customer_2.parquet")
    _check(await_customers(spark, str(landing), str(landing), root))


def test_tables_that_are_folders_of_files(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    for name, rows in (
        ("stg_sales", sales(spark, SOLD)),
        ("stg_customer", _people(spark, [(7, "k1", 9), (3, "k1", 4), (9, "k2", 3)])),
    ):
        rows.repartition(3, "id").write.parquet(str(landing / f"{name}.parquet"))
    _check(await_customers(spark, str(landing), str(landing), str(tmp_path / "stream"), None))


def test_all_in_one_batch_and_again(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "tables"))
    people = _people(spark, [(7, "k1", 9), (3, "k1", 4), (9, "k2", 3)])
    for _ in range(2):
        link_arrivals(store, people, sales(spark, SOLD))
    _check(store)
