"""Golden records as groups that grow: new records can join a group or fuse several.

Each import brings new records and the matches that involve them.  Only the groups that
these matches touch are looked at: every one of them is a single vertex, whatever its
size, and connected components over these vertices tell which groups fuse.  A fused
group keeps its lowest ``master_id``; the others are retired, and every id that was ever
issued still leads to the master that stands for its records.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goldmeld.operators.graph import component_labels
from goldmeld.operators.ids import number_rows
from goldmeld.operators.survive import pending_links
from goldmeld.plans.cycle import MdmCycle, import_months
from goldmeld.presets import CUSTOMER
from goldmeld.sources.staging import read_staging, read_table
from goldmeld.sources.store import TableStore, materialize


class GrowingGroups:
    """The groups of one store, kept in three tables.

    ``group_members`` (``id, master_id``) tells under which master a record came in and is
    only appended to, as is ``group_masters`` (``master_id, issued_month``).
    ``group_fusions`` (``master_id, current_master_id, retired_month``) has a row for each
    retired master.
    """

    def __init__(self, store: TableStore):
        self.store = store

    def _current(self, members: DataFrame) -> DataFrame:
        """``id, master_id`` with the master that stands now."""
        fusions = self.store.read("group_fusions")
        if fusions is None:
            return members
        return members.join(fusions.drop("retired_month"), "master_id", "left").select(
            "id", F.coalesce("current_master_id", "master_id").alias("master_id")
        )

    def grow(self, records: DataFrame, pairs: DataFrame, month: dt.date) -> None:
        """Add new records (``id``) and the pairs (``a, b``) between them or between one of
        them and an earlier record.  All tables change together."""
        members = self.store.read("group_members")
        # A vertex is an earlier group (kind 0, its master) or a new record (kind 1, its
        # id), so that the smallest vertex of a component is its lowest master if it has one.
        ends = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
        itself = F.struct(F.lit(1).alias("kind"), F.col("id").alias("number"))
        if members is None:
            vertices = ends.select("id", itself.alias("vertex"))
        else:
            earlier = self._current(members.join(ends, "id", "left_semi"))
            master = F.struct(F.lit(0).alias("kind"), F.col("master_id").alias("number"))
            vertices = ends.join(earlier, "id", "left").select(
                "id", F.when(F.col("master_id").isNull(), itself).otherwise(master).alias("vertex")
            )
        vertices = materialize(vertices)
        edges = pairs.join(vertices.select(F.col("id").alias("a"), F.col("vertex").alias("_a")), "a").join(
            vertices.select(F.col("id").alias("b"), F.col("vertex").alias("_b")), "b"
        )
        labels = materialize(component_labels(edges.select(F.col("_a").alias("a"), F.col("_b").alias("b"))))

        fused = labels.where("id.kind = 0 AND id != label").select(
            F.col("id.number").alias("master_id"),
            F.col("label.number").alias("current_master_id"),
            F.lit(month).alias("retired_month"),
        )
        joined = labels.where("id.kind = 1").select(F.col("id.number").alias("id"), "label")
        placed = materialize(
            records.select("id").join(joined, "id", "left").withColumn("label", F.coalesce("label", itself))
        )
        masters = self.store.read("group_masters")
        last = 0 if masters is None else masters.agg(F.max("master_id")).first()[0] or 0
        lowest = placed.where("label.kind = 1").select(F.col("label.number").alias("lowest")).distinct()
        issued = materialize(number_rows(lowest, ["lowest"], "master_id", last + 1))
        new = placed.join(issued, (F.col("label.kind") == 1) & (F.col("label.number") == F.col("lowest")), "left")

        with self.store.together():
            fusions = self.store.read("group_fusions")
            if fusions is not None:
                # Masters that were fused into one that is retired now follow it.
                follow = fused.select(
                    F.col("master_id").alias("current_master_id"), F.col("current_master_id").alias("_next")
                )
                fused = fused.unionByName(
                    fusions.join(follow, "current_master_id", "left").select(
                        "master_id", F.coalesce("_next", "current_master_id").alias("current_master_id"), "retired_month"
                    )
                )
            self.store.write("group_fusions", fused)
            self.store.append("group_members", new.select("id", F.coalesce("master_id", "label.number").alias("master_id")))
            self.store.append("group_masters", issued.select("master_id", F.lit(month).alias("issued_month")))

    def masters(self) -> DataFrame:
        """Every master ever issued, the one that stands for it now, and the records of
        those that stand."""
        members = self._current(self.store.read("group_members"))
        merged = members.groupBy("master_id").agg(F.array_sort(F.collect_list("id")).alias("merged_ids"))
        return (
            self.store.read("group_masters")
            .join(self.store.read("group_fusions"), "master_id", "left")
            .join(merged, "master_id", "left")
            .select(
                "master_id",
                "issued_month",
                "retired_month",
                F.coalesce("current_master_id", "master_id").alias("current_master_id"),
                F.coalesce("merged_ids", F.array().cast("array<bigint>")).alias("merged_ids"),
            )
        )


def golden_master_fusions(spark: SparkSession, folder: str) -> DataFrame:
    """Every golden customer id ever issued by monthly grouping, when it was retired, and
    the golden customer that stands for its records today.

    Reviewed matches are taken up in the month in which the later of the two records was
    imported.
    """
    cycle = MdmCycle(spark, TableStore.fresh(spark, "fusions"))
    cycle.load(read_staging(spark, folder, CUSTOMER))
    cycle.match()
    cycle.reject(read_table(spark, folder, "match_decisions"))
    month = F.trunc(F.to_date("created_date"), "month")
    records = materialize(cycle.store.read(cycle.t_records).select("id", month.alias("month")))
    links = pending_links(cycle.store.read(cycle.t_ledger)).select("anchor", "member").distinct()
    pairs = materialize(
        links.join(records.select(F.col("id").alias("anchor"), F.col("month").alias("_1")), "anchor")
        .join(records.select(F.col("id").alias("member"), F.col("month").alias("_2")), "member")
        .select(F.col("anchor").alias("a"), F.col("member").alias("b"), F.greatest("_1", "_2").alias("month"))
    )
    groups = GrowingGroups(cycle.store)
    for day in import_months(cycle.store.read(cycle.t_records)):
        groups.grow(records.where(F.col("month") == F.lit(day)), pairs.where(F.col("month") == F.lit(day)), day)
    return groups.masters()
