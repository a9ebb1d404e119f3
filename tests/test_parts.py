"""What is left out of shuffles: keys that occur once, and rows already in their parts."""

import pytest

from goldmeld.operators.pairs import _shared_rows
from goldmeld.sources.store import TableStore


def test_keys_that_occur_once_are_dropped_before_pairing(spark):
    rows = spark.createDataFrame([("a", 1), ("a", 2), ("a", 2), ("b", 3), ("c", 4), ("c", 5)], "key string, _id long")
    assert sorted(tuple(r) for r in _shared_rows(rows, ["key"]).collect()) == [("a", 1), ("a", 2), ("c", 4), ("c", 5)]


def test_rows_are_laid_out_in_parts_without_gathering(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "tables"), parts=4)
    rows = spark.range(100).selectExpr("id", "cast(id % 10 as string) AS key").repartition(3)
    store.append("t", rows, "key", gather=False)
    assert sorted(r["id"] for r in store.read("t").collect()) == list(range(100))
    for part in range(4):
        kept = store.read("t", [part])
        wanted = {r["id"] for r in rows.where(store.part_of("key") == part).collect()}
        assert {r["id"] for r in kept.collect()} == wanted if kept else not wanted


def test_a_block_of_writes_inside_another_takes_effect_with_it(spark, tmp_path):
    root = str(tmp_path / "tables")
    store = TableStore(spark, root)
    with pytest.raises(ValueError), store.together():
        with store.together():
            store.write("t", spark.range(3))
        assert store.read("t").count() == 3
        raise ValueError("the outer block fails")
    assert store.read("t") is None and TableStore(spark, root).read("t") is None
