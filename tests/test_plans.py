"""Physical plans: no Cartesian product, no row-at-a-time Python, pushed-down scans."""

from goldmeld.operators.match import initial_matches
from goldmeld.operators.relink import key_to_master, relink_facts
from goldmeld.operators.survive import crosswalk, merge_matches
from goldmeld.plans.config import AS_OF
from goldmeld.plans.customers import SPEC, customer_records, proposed_ledger
from goldmeld.plans.loads import loaded_rows
from goldmeld.presets import SALES
from goldmeld.operators.cleanse import delta_rows
from goldmeld.sources.staging import read_staging
import datetime as dt


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_matching_merging_and_relinking_plans(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    records = customer_records(spark, folder)
    ledger = proposed_ledger(records)
    masters = merge_matches(ledger.checkpoint(), records, None, SPEC, AS_OF)
    relinked = relink_facts(loaded_rows(read_staging(spark, folder, SALES), SALES), key_to_master(records, crosswalk(masters)))
    for df in (initial_matches(records, SPEC), masters, relinked):
        plan = _plan(df)
        assert "CartesianProduct" not in plan
        assert "BroadcastNestedLoopJoin" not in plan
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_delta_load_filter_reaches_the_scan(spark, data_dir):
    staged = spark.read.parquet(f"{data_dir}/sf0.001/stg_customer.parquet")
    mark = dt.datetime(2024, 7, 1)
    plan = _plan(delta_rows(staged, (mark, mark)))
    assert "PushedFilters: [Or(" in plan or "PushedFilters: [Or" in plan
