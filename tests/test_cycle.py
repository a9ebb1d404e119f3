"""The writing cycle: reruns change nothing, single merges, late matches."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from goldmeld.operators.history import facts_as_of
from goldmeld.operators.relink import key_to_master, orphan_facts, relink_facts
from goldmeld.operators.survive import crosswalk
from goldmeld.plans.cycle import MdmCycle
from goldmeld.presets import CUSTOMER, SALES
from goldmeld.sources.staging import read_staging, read_table
from goldmeld.sources.store import TableStore
from tests.rows import customers, sales


def _snapshot(store, cycle):
    return {
        name: sorted(tuple(r) for r in store.read(name).drop("created_date", "updated_date").collect())
        for name in (cycle.t_ledger, cycle.t_masters, cycle.t_relinked)
    }


def test_rerun_with_no_new_input_changes_nothing(spark, data_dir, tmp_path):
    folder = f"{data_dir}/sf0.001"
    store = TableStore(spark, str(tmp_path / "tables"))
    cycle = MdmCycle(spark, store)
    args = (read_staging(spark, folder, CUSTOMER), read_staging(spark, folder, SALES), read_table(spark, folder, "match_decisions"))
    cycle.run(*args)
    before = _snapshot(store, cycle)
    cycle.run(*args)
    assert _snapshot(store, cycle) == before
    records = store.read(cycle.t_records)
    assert records.where(~F.col("mdm_complete")).count() == 0


def test_single_anchor_then_rematch_never_pairs_a_record_with_its_master(spark, data_dir, tmp_path):
    folder = f"{data_dir}/sf0.001"
    store = TableStore(spark, str(tmp_path / "tables"))
    cycle = MdmCycle(spark, store)
    cycle.load(read_staging(spark, folder, CUSTOMER))
    ledger = cycle.match()
    anchor = ledger.agg(F.min("matched_id_1").alias("anchor"))
    masters = cycle.merge(anchors=anchor, with_singletons=False)
    assert masters.count() == 1
    lineage = set(masters.first()["merged_ids"])
    before = ledger.agg(F.max("id")).first()[0]
    again = cycle.match().where(F.col("id") > before)
    assert again.where(F.col("matched_id_2").isin(list(lineage))).count() == 0


def test_late_record_joins_an_existing_singleton(spark, data_dir, tmp_path):
    folder = f"{data_dir}/sf0.001"
    staged = read_staging(spark, folder, CUSTOMER)
    first = staged.orderBy("id").limit(40)
    copy = first.where(F.col("id") == first.agg(F.max("id")).first()[0]).withColumn("id", F.lit(10_000_000).cast("long")).withColumn(
        "created_date", F.lit("2030-01-01 00:00:00").cast("timestamp_ntz")
    ).withColumn("updated_date", F.col("created_date"))
    store = TableStore(spark, str(tmp_path / "tables"))
    cycle = MdmCycle(spark, store)
    cycle.load(first)
    cycle.match()
    cycle.merge()
    masters_before = {r.reference_id: r.master_id for r in store.read(cycle.t_masters).collect()}
    cycle.load(copy)
    cycle.match()
    cycle.merge()
    after = store.read(cycle.t_masters)
    holder = after.where(F.array_contains("merged_ids", F.lit(10_000_000))).collect()
    assert len(holder) == 1
    assert holder[0].master_id == masters_before[holder[0].reference_id]


def test_rejected_pair_stays_apart_after_a_partial_merge(spark, tmp_path):
    people = [(1, "Ann", "Lee", "a@x.org", None, 2), (2, "Ann", "Lee", "a@x.org", "1/2/80", 2),
              (3, "Ann", "Poe", None, "1/2/80", 2)]
    store = TableStore(spark, str(tmp_path / "tables"))
    cycle = MdmCycle(spark, store)
    cycle.load(customers(spark, people))
    cycle.match()
    veto = spark.createDataFrame([(1, 2, None)], "reference_id long, matched_id long, rule_number int")
    cycle.reject(veto)
    cycle.merge(anchors=spark.createDataFrame([(2,)], "anchor long"), with_singletons=False)
    cycle.match()
    cycle.reject(veto)
    masters = [set(r["merged_ids"]) for r in cycle.merge().collect()]
    assert {2, 3} in masters
    assert not any({1, 2} <= ids for ids in masters)


def test_late_and_replayed_rows_of_a_stream(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "tables"))
    cycle = MdmCycle(spark, store)
    newer = customers(spark, [(9, "Bo", "Ray", "b@x.org", None, 20)])
    older = customers(spark, [(i, "Cy", f"Fox{i}", None, None, 3) for i in (1, 2, 3)])
    for batch in (newer, older, older):
        cycle.load(batch, late_rows=True)
    assert sorted(r["id"] for r in store.read(cycle.t_records).collect()) == [1, 2, 3, 9]


def test_damaged_commit_log_is_an_error_and_a_missing_one_is_empty(spark, tmp_path):
    assert TableStore(spark, str(tmp_path / "none")).read("t") is None
    TableStore(spark, str(tmp_path / "s")).write("t", spark.range(3))
    for part in (tmp_path / "s" / "_commits").glob("*.parquet"):
        part.write_bytes(b"damaged")
    for checksum in (tmp_path / "s" / "_commits").glob(".*.crc"):
        checksum.write_bytes(b"")
    with pytest.raises(Exception):
        TableStore(spark, str(tmp_path / "s")).read("t")


def _reviewed_cycle(spark, folder, path, decisions):
    cycle = MdmCycle(spark, TableStore(spark, str(path)))
    cycle.load(read_staging(spark, folder, CUSTOMER), read_staging(spark, folder, SALES))
    cycle.match()
    if decisions:
        cycle.reject(read_table(spark, folder, "match_decisions"))
    return cycle


def test_merged_groups_are_the_components_of_pending_matches(spark, data_dir, tmp_path):
    cycle = _reviewed_cycle(spark, f"{data_dir}/sf0.001", tmp_path / "tables", decisions=True)
    records = {r["id"]: r for r in cycle.store.read(cycle.t_records).collect()}
    pending = [r for r in cycle.store.read(cycle.t_ledger).collect() if r["status"] == "pending"]
    group = {i: {i} for i in records}
    for r in pending:
        joined = group[r["matched_id_1"]] | group[r["matched_id_2"]]
        for i in joined:
            group[i] = joined
    masters = cycle.merge_groups().orderBy("master_id").collect()
    expected = {min(g): sorted(g) for g in group.values()}
    assert {m["reference_id"]: m["merged_ids"] for m in masters} == expected
    order = sorted(expected, key=lambda i: (len(expected[i]) == 1, i))
    assert [(m["master_id"], m["reference_id"]) for m in masters] == list(enumerate(order, 1))
    for m in masters:
        first, *others = m["merged_ids"]
        assert m["merged_with_rules"] == sorted({r["rule_number"] for r in pending if r["matched_id_1"] in group[first]})
        values = [records[i]["address"] for i in others if records[i]["address"] is not None]
        assert m["address"] == (values or [records[first]["address"]])[0]
        trusted = [records[i] for i in others if records[i]["source_system"] == "CRM"]
        names = [r["last_name"] for r in trusted if r["last_name"] is not None]
        assert m["last_name"] == (names or [records[first]["last_name"]])[0]
    assert cycle.store.read(cycle.t_ledger).where("status = 'pending'").isEmpty()
    assert cycle.store.read(cycle.t_records).where("NOT mdm_complete").isEmpty()


def test_late_rejections_end_where_early_ones_do(spark, data_dir, tmp_path):
    folder = f"{data_dir}/sf0.001"

    def references(cycle):
        masters = {r["master_id"]: r["reference_id"] for r in cycle.store.read(cycle.t_masters).collect()}
        return {r["id"]: masters[r["customer_master_id"]] for r in cycle.store.read(cycle.t_relinked).collect()}

    early = _reviewed_cycle(spark, folder, tmp_path / "early", decisions=True)
    early.merge()
    early.relink()
    late = _reviewed_cycle(spark, folder, tmp_path / "late", decisions=False)
    late.merge()
    late.relink()
    before, after = references(late), references(early)
    moved = late.unmerge(read_table(spark, folder, "match_decisions")).collect()
    assert {r["id"]: (r["old_reference_id"], r["new_reference_id"]) for r in moved} == {
        i: (before[i], after[i]) for i in before if before[i] != after[i]
    }
    assert len(moved) > 0
    assert _snapshot(late.store, late) == _snapshot(early.store, early)


def test_rows_are_quarantined_once(spark, tmp_path):
    """The newest row breaks a constraint, so it stays above the marks of loaded rows."""
    rows = customers(spark, [(1, "Ann", "Lee", None, None, 2), (2, "Bo" * 100, "Ray", None, None, 9)])
    store = TableStore(spark, str(tmp_path / "tables"))
    cycle = MdmCycle(spark, store)
    for _ in range(3):
        cycle.load(rows)
    assert [r["id"] for r in store.read("customer_quarantine").collect()] == [2]
    corrected = customers(spark, [(2, "Bo", "Ray", None, None, 10)])
    cycle.load(corrected)
    assert sorted(r["id"] for r in store.read("customer").collect()) == [1, 2]


def _partly_merged(spark, path, people, decisions):
    """Merge anchor 2 alone, match again, merge the rest: the groups of records."""
    cycle = MdmCycle(spark, TableStore(spark, str(path)))
    cycle.load(people)
    cycle.match()
    cycle.reject(spark.createDataFrame(decisions, "reference_id long, matched_id long, rule_number int"))
    cycle.merge(anchors=spark.createDataFrame([(2,)], "anchor long"), with_singletons=False)
    cycle.match()
    return sorted(r["merged_ids"] for r in cycle.merge().collect())


def test_partial_merge_keeps_approved_matches_and_rejections(spark, tmp_path):
    # Made-up people: 1 and 2 share names and e-mail, 2 and 3 last name and birth date, and
    # the phone number that 3 brings into the golden record of 2 is that of 1.
    people = customers(spark, [(1, "Ann", "Lee", "a@x.org", None, 2), (2, "Ann", "Lee", "a@x.org", "1/2/80", 2), (3, None, "Lee", None, "1/2/80", 2)])
    people = people.withColumn("phone_number", F.when(F.col("id") != 2, F.lit("+14155550100")))
    assert _partly_merged(spark, tmp_path / "a", people, []) == [[1, 2, 3]]
    assert _partly_merged(spark, tmp_path / "b", people, [(1, 2, None)]) == [[1], [2, 3]]


def test_versions_of_golden_records_over_two_months(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "tables"))
    cycle = MdmCycle(spark, store)
    first = [(1, "Ann", "Lee", "a@x.org", None, 2), (2, "Bo", "Ray", "b@x.org", None, 2)]
    second = [(3, "Ann", "Lee", "a@x.org", "1/2/80", 20), (4, "Cy", "Fox", None, None, 20)]
    for rows, month in ((first, dt.date(2024, 1, 1)), (second, dt.date(2024, 2, 1)), ([], dt.date(2024, 3, 1))):
        if rows:
            cycle.load(customers(spark, rows))
        cycle.match()
        cycle.merge()
        cycle.keep_versions(month)
    january, february = dt.date(2024, 1, 1), dt.date(2024, 2, 1)
    versions = cycle.versions()
    assert sorted((r["master_id"], r["version"], r["valid_from"], r["valid_to"], r["merged_ids"], r["date_of_birth"]) for r in versions.collect()) == [
        (1, 1, january, february, [1], None),
        (1, 2, february, None, [1, 3], dt.date(1980, 1, 2)),
        (2, 1, january, None, [2], None),
        (3, 1, february, None, [4], None),
    ]
    facts = spark.createDataFrame(
        [(1, 1, dt.date(2023, 5, 5)), (2, 1, dt.date(2024, 1, 31)), (3, 1, february), (4, 3, january), (5, 9, january)],
        "id long, m long, day date",
    )
    placed = facts_as_of(facts, versions, "m", F.col("day"), ("date_of_birth",))
    assert sorted((r["id"], r["version"], r["predated"], r["date_of_birth"]) for r in placed.collect()) == [
        (1, 1, True, None), (2, 1, False, None), (3, 2, False, dt.date(1980, 1, 2)), (4, 1, True, None),
    ]


def test_relinking_reads_only_new_and_moved_sales_and_equals_full_relinking(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "tables"), parts=64)
    cycle = MdmCycle(spark, store)

    def changes():
        rows = store.last_segment(cycle.t_changes).collect()
        return sorted((r["id"], r["old_master_id"], r["new_master_id"]) for r in rows)

    def check():
        keys = key_to_master(store.read(cycle.t_records), crosswalk(store.read(cycle.t_masters)))
        full = relink_facts(store.read(cycle.t_facts), keys)
        relinked = cycle.relink()
        assert sorted(map(tuple, relinked.collect())) == sorted(map(tuple, full.collect()))
        orphans = orphan_facts(store.read(cycle.t_facts), keys)
        assert sorted(map(tuple, store.read(cycle.t_orphans).collect())) == sorted(map(tuple, orphans.collect()))
        done = {r["id"] for r in cycle.loaded_facts().where("mdm_complete").collect()}
        assert done == {r["id"] for r in full.collect()}

    cycle.load(customers(spark, [(1, "Ann", "Lee", "a@x.org", None, 2), (2, "Bo", "Ray", "b@x.org", None, 2)]),
               sales(spark, [(1, "k1", 2), (2, "k2", 2), (3, "k3", 2), (4, None, 2), (5, "K1", 2)]))
    cycle.match()
    cycle.merge()
    check()
    assert changes() == [(1, None, 1), (2, None, 2)]
    before = set(store.segments(cycle.t_relinked))
    # Record 3 brings the customer of sale 3; record 4 has the key of record 1 but is
    # another person, so sale 1 moves to the newer golden customer.
    later = customers(spark, [(3, "Cy", "Fox", None, None, 9), (4, "Di", "Orr", None, None, 9)])
    later = later.withColumn("customer_id", F.when(F.col("id") == 4, F.lit("k1")).otherwise(F.col("customer_id")))
    cycle.load(later, sales(spark, [(6, "k2", 9)]))
    cycle.match()
    cycle.merge()
    check()
    assert changes() == [(1, 1, 4), (3, None, 3), (6, None, 2)]
    # The part of k2 stays as it was written.
    assert len(before & set(store.segments(cycle.t_relinked))) == 1
    # Another session finds the same state.
    reopened = TableStore(spark, str(tmp_path / "tables"), parts=64)
    assert reopened.segments(cycle.t_relinked) == store.segments(cycle.t_relinked)
    n_changes = store.read(cycle.t_changes).count()
    MdmCycle(spark, reopened).relink()
    assert reopened.read(cycle.t_changes).count() == n_changes


def test_writes_made_together_fail_together(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "tables"))
    store.write("a", spark.range(2))
    with pytest.raises(ZeroDivisionError), store.together():
        store.write("a", spark.range(5))
        store.append("b", spark.range(5), "id")
        1 / 0
    for s in (store, TableStore(spark, str(tmp_path / "tables"))):
        assert s.read("a").count() == 2
        assert s.read("b") is None
    with store.together():
        store.append("b", spark.range(0), "id")
        store.append("b", spark.range(100), "id")
    assert TableStore(spark, str(tmp_path / "tables")).read("b").count() == 100
