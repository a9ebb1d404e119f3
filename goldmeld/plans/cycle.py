"""The MDM cycle: load, match, review, merge and relink, writing every table.

One ``MdmCycle`` owns a ``TableStore``; each step reads the current tables,
composes the operators and commits new versions.  The first ``match`` runs in
initial mode (records against records); once masters exist it runs in delta
mode (pending records against golden records).  Running a step again with no
new input changes nothing: loads admit only rows above the high-water marks,
matching appends only (pair, rule) rows not yet in the ledger, and merging only
touches pending matches.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goldmeld.operators.history import facts_as_of, new_versions, version_intervals
from goldmeld.operators.match import delta_matches, initial_matches, match_key_sizes
from goldmeld.operators.relink import (
    RELINKED_COLUMNS,
    key_to_master,
    moved_keys,
    orphan_facts,
    relink_facts,
    upsert,
)
from goldmeld.operators.review import apply_rejections, decision_outcomes, without_rejected
from goldmeld.operators.survive import (
    MERGED,
    PENDING,
    close_matches,
    crosswalk,
    grouped_matches,
    mark_complete,
    merge_matches,
    pending_links,
)
from goldmeld.plans.config import AS_OF, PIVOT_YEAR
from goldmeld.plans.loads import load_entity
from goldmeld.presets import CUSTOMER_MATCH, SALES
from goldmeld.sources.staging import read_staging, read_table
from goldmeld.sources.store import TableStore, materialize
from goldmeld.spec import MatchSpec
from goldmeld.functions.conform import timestamp_literal

LEDGER_COLUMNS = ("id", "matched_id_1", "matched_id_2", "rule_number", "status", "created_date")


class MdmCycle:
    """Runs the cycle's steps against one store of tables."""

    def __init__(
        self,
        spark: SparkSession,
        store: TableStore,
        spec: MatchSpec = CUSTOMER_MATCH,
        facts=SALES,
        as_of=AS_OF,
        pivot_year: int = PIVOT_YEAR,
    ):
        self.spark = spark
        self.store = store
        self.spec = spec
        self.facts = facts
        self.as_of = as_of
        self.pivot_year = pivot_year
        name = spec.entity.name
        self.t_records = name
        self.t_ledger = f"{name}_match_ledger"
        self.t_key_sizes = f"{name}_match_key_sizes"
        self.t_outcomes = f"{name}_rejection_outcomes"
        self.t_decisions = f"{name}_match_decisions"
        self.t_masters = f"{name}_master"
        self.t_history = f"{name}_master_history"
        self.t_facts = facts.name
        self.t_relinked = f"{facts.name}_post_mdm"
        self.t_orphans = f"{facts.name}_orphans"
        self.t_keys = f"{facts.name}_linked_keys"
        self.t_linked = f"{facts.name}_linked_loads"
        self.t_changes = f"{facts.name}_relink_changes"

    # -- load ---------------------------------------------------------------
    def load(
        self,
        staged_records: DataFrame | None = None,
        staged_facts: DataFrame | None = None,
        late_rows: bool = False,
    ) -> None:
        """Append new staged records and facts to the cleansed tables; see ``load_entity``."""
        if staged_records is not None:
            load_entity(self.store, staged_records, self.spec.entity, self.pivot_year, late_rows)
        if staged_facts is not None:
            load_entity(self.store, staged_facts, self.facts, self.pivot_year, late_rows, "customer_id")

    # -- match --------------------------------------------------------------
    def is_initial(self) -> bool:
        masters = self.store.read(self.t_masters)
        return masters is None or masters.isEmpty()

    def match(self, within_batch: bool = False) -> DataFrame:
        """Append newly found (pair, rule) rows to the ledger as pending.

        A pair that was rejected isn't proposed again, whichever way round it is found:
        after a merge, a record can meet the master of one that it was rejected for.  In
        delta mode, ``within_batch`` also matches the pending records that met
        no master with each other, so that two copies of one new person merge.
        """
        records = self.store.read(self.t_records)
        ledger = self.store.read(self.t_ledger)
        if self.is_initial():
            self.store.write(self.t_key_sizes, match_key_sizes(records, self.spec.rules))
            found = initial_matches(records, self.spec)
        else:
            masters = self.store.read(self.t_masters)
            pending = records.where(~F.col("mdm_complete"))
            self.store.write(self.t_key_sizes, match_key_sizes(pending, self.spec.rules))
            found = delta_matches(pending, masters, self.spec).select(
                F.col("reference_id").alias("matched_id_1"),
                F.col("matched_id").alias("matched_id_2"),
                "rule_number",
            )
            if within_batch:
                lonely = pending.join(found.select(F.col("matched_id_2").alias("id")), "id", "left_anti")
                found = found.unionByName(initial_matches(lonely, self.spec))
        start = 1
        if ledger is not None:
            rows = ["matched_id_1", "matched_id_2", "rule_number"]
            found = found.join(ledger.select(*rows), rows, "left_anti")
            start = (ledger.agg(F.max("id")).first()[0] or 0) + 1
        decisions = self.store.read(self.t_decisions)
        if decisions is not None:
            found = without_rejected(found, decisions)
        # Ledger ids only need to be unique: each write task numbers its own rows
        # above ``start`` (partition index in the high bits), with no extra pass.
        new_rows = found.select(
            (F.lit(start) + F.monotonically_increasing_id()).alias("id"),
            "matched_id_1",
            "matched_id_2",
            "rule_number",
            F.lit(PENDING).alias("status"),
            timestamp_literal(self.as_of).alias("created_date"),
        )
        return self.store.append(self.t_ledger, new_rows)

    # -- review -------------------------------------------------------------
    def reject(self, decisions: DataFrame) -> DataFrame:
        """Apply reviewers' rejections to the ledger; record each decision's outcome, and
        keep the decisions for later matching."""
        ledger = self.store.read(self.t_ledger)
        kept = decisions.select("reference_id", "matched_id", "rule_number")
        earlier = self.store.read(self.t_decisions)
        with self.store.together():
            self.store.write(self.t_decisions, (kept if earlier is None else earlier.unionByName(kept)).distinct())
            self.store.write(self.t_outcomes, decision_outcomes(ledger, decisions))
            return self.store.write(self.t_ledger, apply_rejections(ledger, decisions))

    # -- merge --------------------------------------------------------------
    def merge(
        self, anchors: DataFrame | None = None, with_singletons: bool = True, rebuild: bool = False
    ) -> DataFrame:
        """Create or update masters from pending matches, close those matches and
        mark the covered records complete.  ``anchors`` limits the merge to some
        anchors (column ``anchor``); every listed anchor must have a pending match.
        ``rebuild`` replaces all masters instead of updating them."""
        ledger = self.store.read(self.t_ledger)
        records = self.store.read(self.t_records)
        masters = None if rebuild else self.store.read(self.t_masters)
        links = pending_links(ledger)
        if anchors is not None:
            missing = anchors.select("anchor").join(links, "anchor", "left_anti").limit(1).collect()
            if missing:
                raise ValueError(f"anchor {missing[0]['anchor']} has no pending match")
        merged = merge_matches(
            ledger, records, masters, self.spec, self.as_of, anchors, with_singletons
        )
        done = links.select("anchor") if anchors is None else anchors.select("anchor")
        with self.store.together():
            masters = self._write_masters(merged)
            self.store.write(self.t_ledger, close_matches(ledger, done))
            self.store.write(self.t_records, mark_complete(records, crosswalk(masters)))
        return masters

    def merge_groups(self) -> DataFrame:
        """Create one master per connected component of pending matches, so that every
        record is in exactly one; for the first merge of a store."""
        if not self.is_initial():
            raise ValueError("groups can only be merged before there are masters")
        ledger = self.store.read(self.t_ledger)
        records = self.store.read(self.t_records)
        groups = materialize(grouped_matches(ledger))
        masters = self._write_masters(merge_matches(groups, records, None, self.spec, self.as_of))
        self.store.write(self.t_ledger, close_matches(ledger, pending_links(ledger).select("anchor")))
        self.store.write(self.t_records, mark_complete(records, crosswalk(masters)))
        return masters

    def _write_masters(self, merged: DataFrame) -> DataFrame:
        """Replace the masters; a ``reference_id`` that two of them share fails the merge."""

        def check(written: DataFrame) -> None:
            shared = written.groupBy("reference_id").count().where("count > 1").limit(1).collect()
            if shared:
                raise ValueError(f"several masters have reference_id {shared[0]['reference_id']}")

        return self.store.write(self.t_masters, merged.drop("_changed"), check)

    def unmerge(self, decisions: DataFrame) -> DataFrame:
        """Apply rejections that arrive after the merge and undo what they forbid.

        Merged matches are opened again, the rejected ones among them stay rejected,
        masters are built anew from the others, and facts are re-pointed.  Returns the
        facts whose master now stands for another record: ``id, old_reference_id,
        new_reference_id, total_amount``.
        """
        before = self._key_references("old_reference_id")
        ledger = self.store.read(self.t_ledger)
        merged = F.col("status") == MERGED
        self.store.write(
            self.t_ledger, ledger.withColumn("status", F.when(merged, F.lit(PENDING)).otherwise(F.col("status")))
        )
        self.reject(decisions)
        self.merge(rebuild=True)
        relinked = self.relink()
        moved = before.join(self._key_references("new_reference_id"), "customer_id").where(
            "old_reference_id != new_reference_id"
        )
        facts = self.store.read(self.t_facts).join(relinked.select("id"), "id", "left_semi")
        return facts.join(moved, "customer_id").select("id", "old_reference_id", "new_reference_id", "total_amount")

    def _key_references(self, name: str) -> DataFrame:
        """``customer_id`` and the ``reference_id`` of the master it reaches, as ``name``."""
        masters = self.store.read(self.t_masters)
        keys = key_to_master(self.store.read(self.t_records), crosswalk(masters))
        references = masters.select("master_id", F.col("reference_id").alias(name))
        return materialize(keys.join(references, "master_id").select("customer_id", name))

    # -- history ------------------------------------------------------------
    def keep_versions(self, valid_from: dt.date) -> None:
        """Add the masters that are new or have gained records to the history, as valid
        from this day on.  Earlier versions are never rewritten, and a repeated call adds
        nothing."""
        history = self.store.read(self.t_history)
        changed = new_versions(self.store.read(self.t_masters), history, self.spec, valid_from)
        self.store.append(self.t_history, changed)

    def versions(self) -> DataFrame:
        """Every version of every master, with the interval in which it was valid."""
        return version_intervals(self.store.read(self.t_history))

    # -- relink -------------------------------------------------------------
    def relink(self) -> DataFrame:
        """Point the facts at their masters and return the relinked table.

        Only two kinds of facts are joined: those loaded since the last relinking, and
        those whose customer key reaches another master than it did then.  Facts and
        relinked facts lie in parts by customer key, so parts without a moved key are
        neither read nor written.  What changed is appended to the change table, and
        facts that reach no master wait among the orphans.  All tables change together.
        """
        store, key = self.store, "customer_id"
        masters = store.read(self.t_masters)
        before, seen = store.read(self.t_keys), store.read(self.t_linked)
        known = set() if seen is None else {r["path"] for r in seen.collect()}
        loads = store.segments(self.t_facts)
        new = store.read_segments(self.t_facts, [path for path in loads if path not in known])
        with store.together():
            keys = store.write(self.t_keys, key_to_master(store.read(self.t_records), crosswalk(masters)))
            first, changes = [], []
            if before is not None:
                moved = materialize(moved_keys(before, keys))
                parts = [r[0] for r in moved.select(store.part_of(key)).distinct().collect()]
                older = store.read_segments(self.t_facts, [path for path in loads if path in known], parts)
                if older is not None:
                    found = materialize(relink_facts(older, moved, key, (key, "old_master_id")))
                    first.append(found.where("old_master_id IS NULL").drop("old_master_id"))
                    changes.append(found.where("old_master_id IS NOT NULL"))
                    self._move(changes[0])
            if new is not None:
                first.append(relink_facts(new, keys, key, (key,)))
            if first:
                store.append(self.t_relinked, reduce(DataFrame.unionByName, first), key, gather=False)
                changes.append(store.last_segment(self.t_relinked).withColumn("old_master_id", F.lit(None).cast("long")))
                columns = ["id", "old_master_id", F.col("customer_master_id").alias("new_master_id"), "total_amount"]
                store.append(self.t_changes, reduce(DataFrame.unionByName, changes).select(*columns))
            waiting = [rows.select("id", key) for rows in (store.read(self.t_orphans), new) if rows is not None]
            if waiting:
                store.write(self.t_orphans, orphan_facts(reduce(DataFrame.unionByName, waiting), keys))
            if new is not None:
                store.write(self.t_linked, self.spark.createDataFrame([(path,) for path in loads], "path string"))
        return store.read(self.t_relinked).select(*RELINKED_COLUMNS)

    def _move(self, facts: DataFrame) -> None:
        """Upsert facts that reach another master than before into their parts."""
        store, key = self.store, "customer_id"
        parts = [r[0] for r in facts.select(store.part_of(key)).distinct().collect()]
        if parts:
            target = store.read(self.t_relinked, parts)
            store.replace_parts(self.t_relinked, upsert(target, facts.select(*target.columns)), key)

    def loaded_facts(self) -> DataFrame:
        """All loaded facts; ``mdm_complete`` tells which ones are relinked."""
        return mark_complete(self.store.read(self.t_facts), self.store.read(self.t_relinked).select("id"))

    # -- whole cycle --------------------------------------------------------
    def run(
        self,
        staged_records: DataFrame | None,
        staged_facts: DataFrame | None,
        decisions: DataFrame | None,
        within_batch: bool = False,
    ) -> None:
        self.load(staged_records, staged_facts)
        self.match(within_batch=within_batch)
        if decisions is not None:
            self.reject(decisions)
        self.merge()
        self.relink()

    def summary(self) -> DataFrame:
        """One row per master: records merged, relinked facts and their revenue."""
        masters = self.store.read(self.t_masters)
        relinked = self.store.read(self.t_relinked)
        per_master = relinked.groupBy(F.col("customer_master_id").alias("master_id")).agg(
            F.count(F.lit(1)).alias("n_sales"), F.sum("total_amount").alias("_revenue")
        )
        return masters.select("master_id", F.size("merged_ids").alias("n_records")).join(
            per_master, "master_id", "left"
        ).select(
            "master_id",
            "n_records",
            F.coalesce("n_sales", F.lit(0)).cast("long").alias("n_sales"),
            F.coalesce("_revenue", F.lit(0)).cast("decimal(20,2)").alias("revenue"),
        )


def upsert_into(store: TableStore, name: str, rows: DataFrame, key: str = "id") -> DataFrame:
    """Atomically replace ``name`` by its rows overlaid with ``rows`` on ``key``.

    The new version is written to a fresh folder and committed in one step, so a
    reader sees either the old or the new table; replaying the same rows gives
    the same table again.
    """
    return store.write(name, upsert(store.read(name), rows, key))


def import_months(staged: DataFrame) -> list[dt.date]:
    """The first day of every month in which rows were imported, in order."""
    month = F.trunc(F.to_date("created_date"), "month").alias("m")
    return [r["m"] for r in staged.select(month).distinct().orderBy("m").collect()]


def _month_end(month: dt.date):
    return F.add_months(F.lit(month), 1).cast("timestamp_ntz")


def monthly_cycles(
    spark: SparkSession, folder: str, store: TableStore | None = None, within_batch: bool = False
) -> DataFrame:
    """Run the cycle once per import month and report each cycle.

    Month ``m`` sees the staged rows imported before the end of ``m``; the load
    admits only rows above the high-water marks, the first cycle matches in
    initial mode and later ones match the month's new records against the
    existing golden records, updating them in place.  Returns one row per month:
    records loaded so far, ledger rows, masters, relinked sales and their revenue.
    """
    store = store or TableStore.fresh(spark, "monthly")
    cycle = MdmCycle(spark, store)
    customers = read_staging(spark, folder, CUSTOMER_MATCH.entity)
    sales = read_staging(spark, folder, SALES)
    decisions = read_table(spark, folder, "match_decisions")
    months = import_months(customers.select("created_date").unionByName(sales.select("created_date")))
    reports = []
    for month in months:
        end = _month_end(month)
        cycle.run(
            customers.where(F.col("created_date") < end),
            sales.where(F.col("created_date") < end),
            decisions,
            within_batch=within_batch,
        )
        relinked = store.read(cycle.t_relinked)
        row = (
            relinked.agg(F.count(F.lit(1)).alias("n"), F.sum("total_amount").alias("rev")).first()
        )
        reports.append(
            (
                month,
                store.read(cycle.t_records).count(),
                store.read(cycle.t_ledger).count(),
                store.read(cycle.t_masters).count(),
                row["n"],
                row["rev"],
            )
        )
    return spark.createDataFrame(
        reports,
        "import_month date, n_records long, n_ledger_rows long, n_masters long, "
        "n_relinked_sales long, revenue decimal(20,2)",
    )


def mdm_monthly_delta_runs(spark: SparkSession, folder: str) -> DataFrame:
    """The monthly cycle over all import months; one report row per month."""
    return monthly_cycles(spark, folder)


def relinked_sales_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """What each monthly cycle changes in the relinked sales: sales that reach a golden
    customer for the first time or another one than after the cycle before.

    Copies elsewhere stay current by taking each sale's latest row.  A sale whose customer
    is imported later appears in that later month.
    """
    cycle = MdmCycle(spark, TableStore.fresh(spark, "change-feed"))
    customers = read_staging(spark, folder, CUSTOMER_MATCH.entity)
    sales = read_staging(spark, folder, SALES)
    decisions = read_table(spark, folder, "match_decisions")
    feed = []
    for month in import_months(customers.select("created_date").unionByName(sales.select("created_date"))):
        end = _month_end(month)
        cycle.run(customers.where(F.col("created_date") < end), sales.where(F.col("created_date") < end), decisions)
        feed.append(cycle.store.last_segment(cycle.t_changes).select(F.lit(month).alias("cycle_month"), "*"))
    return reduce(DataFrame.unionByName, feed)


def monthly_history(spark: SparkSession, folder: str) -> MdmCycle:
    """Match and merge customers once per import month, as ``monthly_cycles`` does, and
    keep every version of the golden records.  Sales don't change them and are left out."""
    cycle = MdmCycle(spark, TableStore.fresh(spark, "history"))
    customers = read_staging(spark, folder, CUSTOMER_MATCH.entity)
    decisions = read_table(spark, folder, "match_decisions")
    for month in import_months(customers):
        cycle.load(customers.where(F.col("created_date") < _month_end(month)))
        cycle.match()
        cycle.reject(decisions)
        cycle.merge()
        cycle.keep_versions(month)
    return cycle


def golden_customer_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of each golden customer, from the month that made it to the month
    that changed it."""
    return monthly_history(spark, folder).versions()


def sales_customer_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Every sale of a golden customer with the customer's address, status and country as
    they stood on the day of the sale, however late the sale was imported."""
    cycle = monthly_history(spark, folder)
    cycle.load(staged_facts=read_staging(spark, folder, SALES))
    masters = cycle.store.read(cycle.t_masters)
    keys = key_to_master(cycle.store.read(cycle.t_records), crosswalk(masters))
    sales = relink_facts(cycle.store.read(cycle.t_facts), keys)
    sale_date = F.coalesce("transaction_date", F.to_date("created_date")).alias("sale_date")
    sales = sales.select("id", "customer_master_id", sale_date, "total_amount", "currency")
    placed = facts_as_of(
        sales, cycle.versions(), "customer_master_id", F.col("sale_date"), ("address", "account_status", "country")
    )
    return placed.select(
        "id", "customer_master_id", "sale_date", "version", "predated",
        "address", "account_status", "country", "total_amount", "currency",
    )


def _customer_cycle(spark: SparkSession, folder: str, label: str) -> MdmCycle:
    cycle = MdmCycle(spark, TableStore.fresh(spark, label))
    cycle.load(read_staging(spark, folder, CUSTOMER_MATCH.entity))
    return cycle


def customer_match_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Initial matching of all loaded customers: one ledger row per pair and rule."""
    cycle = _customer_cycle(spark, folder, "ledger")
    cycle.match()
    return cycle.store.read(cycle.t_ledger).select("matched_id_1", "matched_id_2", "rule_number", "status")


def match_rejections(spark: SparkSession, folder: str) -> DataFrame:
    """The ledger after reviewers' rejections are applied."""
    cycle = _customer_cycle(spark, folder, "rejections")
    cycle.match()
    cycle.reject(read_table(spark, folder, "match_decisions"))
    return cycle.store.read(cycle.t_ledger).select("matched_id_1", "matched_id_2", "rule_number", "status")


def rejection_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Per reviewer decision: found forward, reversed or not at all, and rows rejected."""
    cycle = _customer_cycle(spark, folder, "outcomes")
    cycle.match()
    cycle.reject(read_table(spark, folder, "match_decisions"))
    return cycle.store.read(cycle.t_outcomes)


def ledger_rerun_idempotence(spark: SparkSession, folder: str) -> DataFrame:
    """The ledger after matching, rejecting and matching the same records again."""
    cycle = _customer_cycle(spark, folder, "rerun")
    cycle.match()
    cycle.reject(read_table(spark, folder, "match_decisions"))
    cycle.match()
    return cycle.store.read(cycle.t_ledger).select("matched_id_1", "matched_id_2", "rule_number", "status")


def golden_customer_masters(spark: SparkSession, folder: str) -> DataFrame:
    """Golden customer records after one full merge, singletons included."""
    cycle = _customer_cycle(spark, folder, "masters")
    cycle.match()
    cycle.reject(read_table(spark, folder, "match_decisions"))
    masters = cycle.merge()
    return masters.select(
        "master_id",
        "reference_id",
        "merged_ids",
        "merged_with_rules",
        *CUSTOMER_MATCH.attribute_names,
        "source_system",
        "created_date",
        "updated_date",
    )


def golden_masters_transitive(spark: SparkSession, folder: str) -> DataFrame:
    """One golden record per chain of matches: every customer record is in exactly one."""
    cycle = _customer_cycle(spark, folder, "groups")
    cycle.match()
    cycle.reject(read_table(spark, folder, "match_decisions"))
    return cycle.merge_groups().select(
        "master_id",
        "reference_id",
        "merged_ids",
        "merged_with_rules",
        *CUSTOMER_MATCH.attribute_names,
        "source_system",
    )


def late_rejection_unmerge(spark: SparkSession, folder: str) -> DataFrame:
    """Sales that move to another golden customer when all rejections arrive only after
    the merge."""
    cycle = _customer_cycle(spark, folder, "unmerge")
    cycle.load(staged_facts=read_staging(spark, folder, SALES))
    cycle.match()
    cycle.merge()
    cycle.relink()
    return cycle.unmerge(read_table(spark, folder, "match_decisions"))


def sales_relink(spark: SparkSession, folder: str) -> DataFrame:
    """Cleansed sales re-pointed at golden customers, as upserted into the relinked table."""
    cycle = _customer_cycle(spark, folder, "relink")
    cycle.load(staged_facts=read_staging(spark, folder, SALES))
    cycle.match()
    cycle.reject(read_table(spark, folder, "match_decisions"))
    cycle.merge()
    return cycle.relink()


def mdm_initial_run(spark: SparkSession, folder: str) -> DataFrame:
    """One whole cycle from raw staging to golden customers and relinked sales;
    one summary row per master."""
    cycle = MdmCycle(spark, TableStore.fresh(spark, "initial"))
    cycle.run(
        read_staging(spark, folder, CUSTOMER_MATCH.entity),
        read_staging(spark, folder, SALES),
        read_table(spark, folder, "match_decisions"),
    )
    return cycle.summary()
