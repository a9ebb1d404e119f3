"""Survivorship: merging matched records into golden records.

A golden attribute takes the value of the lowest-id member whose value is
eligible under the attribute's strategy, else the seed's value (the anchor's
record for a new master, the master itself for an update).  That is one
``groupBy(anchor)`` with ``min_by`` per attribute; the ordering column is NULL for
ineligible values so that a NULL can never win.  Lineage is kept as sorted
distinct arrays of record ids and rule numbers.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from goldmeld.operators.graph import component_labels
from goldmeld.operators.ids import number_rows
from goldmeld.sources.store import materialize
from goldmeld.spec import MatchSpec, Survivorship
from goldmeld.functions.conform import timestamp_literal

PENDING = "pending"
REJECTED = "rejected"
MERGED = "merged"


def eligible_value(attr: Survivorship, spec: MatchSpec) -> Column:
    """The member's value if it may survive under ``attr``'s strategy, else NULL."""
    value = F.col(attr.column)
    trusted = F.col(spec.source_column) == F.lit(spec.trusted_source)
    present = value.isNotNull()
    if attr.strategy == "trusted_source":
        ok = trusted & present
    elif attr.strategy == "trusted_or_valid":
        ok = (trusted & present) | F.coalesce(attr.validator(value), F.lit(False))
    elif attr.strategy in ("non_null", "latest_non_null"):
        ok = present
    elif attr.strategy == "valid":
        ok = F.coalesce(attr.validator(value), F.lit(False))
    else:
        raise ValueError(f"unknown survivorship strategy {attr.strategy!r} for {attr.column}")
    return F.when(F.coalesce(ok, F.lit(False)), value)


def pending_links(ledger: DataFrame) -> DataFrame:
    """Pending ledger rows as (anchor, member, rule)."""
    return ledger.where(F.col("status") == PENDING).select(
        F.col("matched_id_1").alias("anchor"),
        F.col("matched_id_2").alias("member"),
        F.col("rule_number").alias("rule"),
    )


def member_choices(links: DataFrame, records: DataFrame, spec: MatchSpec) -> DataFrame:
    """Per anchor: the winning eligible value and its record id for every attribute,
    and the members and rules applied (``_members``, ``_rules``)."""
    attrs = spec.attributes
    values = records.select(
        F.col("id").alias("member"),
        *[eligible_value(a, spec).alias(a.column) for a in attrs],
    )
    # One row per member, however many rules link it, before its values are attached.
    members = links.groupBy("anchor", "member").agg(F.collect_set("rule").alias("rules")).join(values, "member")
    aggs = []
    for a in attrs:
        order = F.when(F.col(a.column).isNotNull(), F.col("member"))
        if a.strategy == "latest_non_null":
            aggs.append(F.max_by(F.col(a.column), order).alias(f"{a.column}__value"))
            aggs.append(F.max(order).alias(f"{a.column}__source"))
        else:
            aggs.append(F.min_by(F.col(a.column), order).alias(f"{a.column}__value"))
            aggs.append(F.min(order).alias(f"{a.column}__source"))
    aggs.append(F.collect_set("member").alias("_members"))
    aggs.append(F.array_distinct(F.flatten(F.collect_set("rules"))).alias("_rules"))
    return members.groupBy("anchor").agg(*aggs)


def golden_from_choices(choices: DataFrame, seeds: DataFrame, spec: MatchSpec) -> DataFrame:
    """Combine per-anchor choices with seeds (``anchor``, attributes, ``_seed_ids``,
    ``_seed_rules``).  Adds ``<attr>__source``: the winning member or the anchor."""
    cols = [F.col("anchor").alias("reference_id")]
    for a in spec.attribute_names:
        cols.append(F.coalesce(F.col(f"{a}__value"), F.col(f"seed_{a}")).alias(a))
    for a in spec.attribute_names:
        cols.append(F.coalesce(F.col(f"{a}__source"), F.col("anchor")).alias(f"{a}__source"))
    cols.append(
        F.array_sort(F.array_union(F.col("_seed_ids"), F.col("_members").cast("array<bigint>"))).alias(
            "merged_ids"
        )
    )
    cols.append(
        F.array_sort(F.array_union(F.col("_seed_rules"), F.col("_rules").cast("array<int>"))).alias(
            "merged_with_rules"
        )
    )
    return choices.join(seeds, "anchor").select(*cols)


def record_seeds(anchors: DataFrame, records: DataFrame, spec: MatchSpec) -> DataFrame:
    """Seeds of new masters: the anchor's own record, lineage starting at [anchor]."""
    return records.join(anchors.select(F.col("anchor").alias("id")), "id", "left_semi").select(
        F.col("id").alias("anchor"),
        *[F.col(a).alias(f"seed_{a}") for a in spec.attribute_names],
        F.array(F.col("id")).alias("_seed_ids"),
        F.array().cast("array<int>").alias("_seed_rules"),
    )


def master_seeds(masters: DataFrame, spec: MatchSpec) -> DataFrame:
    """Seeds of updated masters: the master's golden values and lineage."""
    return masters.select(
        F.col("reference_id").alias("anchor"),
        *[F.col(a).alias(f"seed_{a}") for a in spec.attribute_names],
        F.col("merged_ids").alias("_seed_ids"),
        F.col("merged_with_rules").alias("_seed_rules"),
    )


def singleton_masters(records: DataFrame, spec: MatchSpec) -> DataFrame:
    """Records as masters of their own: lineage [id], no rules."""
    return records.select(
        F.col("id").alias("reference_id"),
        *spec.attribute_names,
        *[F.col("id").alias(f"{a}__source") for a in spec.attribute_names],
        F.array(F.col("id")).alias("merged_ids"),
        F.array().cast("array<int>").alias("merged_with_rules"),
    )


def master_columns(spec: MatchSpec) -> list[str]:
    return [
        "master_id",
        "reference_id",
        "merged_ids",
        "merged_with_rules",
        *spec.attribute_names,
        "source_system",
        "created_date",
        "updated_date",
    ]


def crosswalk(masters: DataFrame) -> DataFrame:
    """One row per (record id, master_id) of the lineage, anchor included."""
    return masters.select(
        F.explode("merged_ids").alias("id"),
        "master_id",
        "reference_id",
    ).select("id", "master_id", (F.col("id") == F.col("reference_id")).alias("is_anchor"))


def merge_matches(
    ledger: DataFrame,
    records: DataFrame,
    masters: DataFrame | None,
    spec: MatchSpec,
    as_of,
    anchors: DataFrame | None = None,
    with_singletons: bool = True,
) -> DataFrame:
    """The master table after merging the pending matches of ``ledger``.

    Every anchor of a pending row (or only those listed in ``anchors``) gets its
    master created or updated; an update keeps ``master_id``, ``created_date`` and
    the source, and restamps ``updated_date``.  With ``with_singletons``, every
    record in no master afterwards becomes a master of its own.  New masters are
    numbered above the existing ones: anchors ascending, then singletons by id.
    Rows carry ``<attr>__source`` provenance and a ``_changed`` flag.

    With ``masters``, records that are complete must be in one of them.
    """
    links = pending_links(ledger)
    if anchors is not None:
        links = links.join(anchors.select("anchor").distinct(), "anchor", "left_semi")
    # Written out so that joins to all masters or records know how few anchors there are.
    choices = materialize(member_choices(links, records, spec))
    stamp = timestamp_literal(as_of)
    cols = master_columns(spec) + [f"{a}__source" for a in spec.attribute_names] + ["_changed"]

    if masters is None:
        fresh_choices, start = choices, 1
    else:
        existing = masters.select(F.col("reference_id").alias("anchor")).join(choices, "anchor", "left_semi")
        fresh_choices = choices.join(existing, "anchor", "left_anti")
        start = (masters.agg(F.max("master_id")).first()[0] or 0) + 1

    parts = [
        golden_from_choices(fresh_choices, record_seeds(fresh_choices, records, spec), spec).withColumn(
            "_kind", F.lit(0)
        )
    ]
    if with_singletons:
        covered = links.select(F.col("anchor").alias("id")).unionByName(links.select(F.col("member").alias("id")))
        if masters is not None:
            covered = covered.unionByName(masters.select(F.explode("merged_ids").alias("id")))
        unmerged = records if masters is None else records.where(~F.col("mdm_complete"))
        lonely = unmerged.join(covered, "id", "left_anti")
        parts.append(singleton_masters(lonely, spec).withColumn("_kind", F.lit(1)))
    created = number_rows(reduce(DataFrame.unionByName, parts), ["_kind", "reference_id"], "master_id", start)
    created = created.withColumns(
        {
            "source_system": F.lit(spec.golden_source),
            "created_date": stamp,
            "updated_date": stamp,
            "_changed": F.lit(True),
        }
    ).select(*cols)
    if masters is None:
        return created

    chosen = choices.select(F.col("anchor").alias("reference_id"))
    found = masters.join(chosen, "reference_id", "left_semi")
    updated = (
        golden_from_choices(choices, master_seeds(found, spec), spec)
        .join(found.select("reference_id", "master_id", "source_system", "created_date"), "reference_id")
        .withColumns({"updated_date": stamp, "_changed": F.lit(True)})
        .select(*cols)
    )
    untouched = masters.join(chosen, "reference_id", "left_anti")
    for a in spec.attribute_names:
        if f"{a}__source" not in masters.columns:
            untouched = untouched.withColumn(f"{a}__source", F.lit(None).cast("long"))
    untouched = untouched.withColumn("_changed", F.lit(False)).select(*cols)
    return created.unionByName(updated).unionByName(untouched)


def grouped_matches(ledger: DataFrame) -> DataFrame:
    """Pending matches turned towards their group: every connected component of pending
    pairs gets rows from its lowest id to each other member, one for each rule that
    links the member, so that merging them gives one master per component."""
    links = pending_links(ledger)
    labels = component_labels(links.select(F.col("anchor").alias("a"), F.col("member").alias("b")))
    ends = links.select(F.explode(F.array("anchor", "member")).alias("id"), "rule").distinct()
    return ends.join(labels, "id").where("id != label").select(
        F.col("label").alias("matched_id_1"),
        F.col("id").alias("matched_id_2"),
        F.col("rule").alias("rule_number"),
        F.lit(PENDING).alias("status"),
    )


def close_matches(ledger: DataFrame, anchors: DataFrame) -> DataFrame:
    """Mark pending ledger rows merged wherever a processed anchor is on either side."""
    done = anchors.select(F.col("anchor").alias("_a")).distinct()
    left = done.select(F.col("_a").alias("matched_id_1"), F.lit(True).alias("_hit1"))
    right = done.select(F.col("_a").alias("matched_id_2"), F.lit(True).alias("_hit2"))
    hit = F.coalesce(F.col("_hit1"), F.lit(False)) | F.coalesce(F.col("_hit2"), F.lit(False))
    return (
        ledger.join(left, "matched_id_1", "left")
        .join(right, "matched_id_2", "left")
        .withColumn("status", F.when((F.col("status") == PENDING) & hit, F.lit(MERGED)).otherwise(F.col("status")))
        .drop("_hit1", "_hit2")
        .select(*ledger.columns)
    )


def mark_complete(rows: DataFrame, done_ids: DataFrame) -> DataFrame:
    """Set ``mdm_complete`` on the rows whose id is in ``done_ids`` (others keep theirs)."""
    done = done_ids.select("id").distinct().withColumn("_done", F.lit(True))
    complete = F.coalesce("mdm_complete", F.lit(False))
    marked = (
        rows.where(~complete)
        .join(done, "id", "left")
        .withColumn("mdm_complete", F.col("mdm_complete") | F.coalesce(F.col("_done"), F.lit(False)))
        .select(*rows.columns)
    )
    return rows.where(complete).unionByName(marked)
