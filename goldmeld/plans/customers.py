"""Customer matching, merging and relinking reports.

These jobs compose the operators without writing the cycle's tables: records
are the rows a load into an empty target would append, the ledger is initial
matching with reviewers' rejections applied, and masters are one full merge.
The reviewed ledger is checkpointed once, since matching is the expensive part
and several later steps read it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goldmeld.operators.graph import connected_components
from goldmeld.operators.match import (
    initial_matches,
    match_key_sizes,
    similarity_pairs,
    single_rule_pairs,
)
from goldmeld.operators.relink import current_versions, key_to_master, orphan_facts, relink_facts
from goldmeld.operators.review import apply_rejections, review_queue
from goldmeld.operators.similarity import similar_values, similarity
from goldmeld.operators.survive import MERGED, PENDING, REJECTED, crosswalk, merge_matches
from goldmeld.plans.config import AS_OF
from goldmeld.plans.loads import loaded_rows
from goldmeld.presets import CUSTOMER, CUSTOMER_MATCH, CUSTOMER_RULES, PRODUCT, SALES
from goldmeld.sources.staging import read_staging, read_table
from goldmeld.spec import EqualityRule, SimilarityRule
from goldmeld.operators.cleanse import cleanse
from goldmeld.sources.store import materialize

SPEC = CUSTOMER_MATCH


def customer_records(spark: SparkSession, folder: str) -> DataFrame:
    """Cleansed, typed customer records that a load into an empty target appends,
    materialised once because every later step reads them several times."""
    return loaded_rows(read_staging(spark, folder, CUSTOMER), CUSTOMER).transform(materialize)


def proposed_ledger(records: DataFrame) -> DataFrame:
    """Initial-mode matches of ``records`` as pending ledger rows."""
    return initial_matches(records, SPEC).withColumn("status", F.lit(PENDING))


def reviewed_ledger(
    spark: SparkSession, folder: str, records: DataFrame, decisions: DataFrame | None = None
) -> DataFrame:
    """Proposed matches with reviewers' rejections applied, materialised once."""
    ledger = proposed_ledger(records).transform(materialize)
    if decisions is None:
        decisions = read_table(spark, folder, "match_decisions")
    return apply_rejections(ledger, decisions).transform(materialize)


def golden_masters(
    spark: SparkSession,
    folder: str,
    records: DataFrame | None = None,
    decisions: DataFrame | None = None,
) -> DataFrame:
    """Masters of one full merge (with ``<attr>__source`` provenance columns)."""
    records = records if records is not None else customer_records(spark, folder)
    ledger = reviewed_ledger(spark, folder, records, decisions)
    return merge_matches(ledger, records, None, SPEC, AS_OF).drop("_changed")


def relinked_from(
    spark: SparkSession, staged_customers: DataFrame, staged_sales: DataFrame, decisions: DataFrame
) -> DataFrame:
    """Sales re-pointed at the golden records built from the given staged rows."""
    records = loaded_rows(staged_customers, CUSTOMER).transform(materialize)
    masters = golden_masters(spark, "", records, decisions)
    return relink_facts(loaded_rows(staged_sales, SALES), key_to_master(records, crosswalk(masters)))


def _rule(number: int):
    return next(r for r in CUSTOMER_RULES if r.number == number)


# -- single rules ---------------------------------------------------------------


def match_rule_name_email(spark: SparkSession, folder: str) -> DataFrame:
    """Rule 1 alone: equal first name, last name and e-mail."""
    return single_rule_pairs(customer_records(spark, folder), _rule(1))


def match_rule_names_email_or_dob(spark: SparkSession, folder: str) -> DataFrame:
    """Rule 2 alone: a shared first or last name and a shared e-mail or birth date."""
    return single_rule_pairs(customer_records(spark, folder), _rule(2))


def match_rule_first_name_phone_or_address(spark: SparkSession, folder: str) -> DataFrame:
    """Rule 3 alone: equal first name and a shared phone or address."""
    return single_rule_pairs(customer_records(spark, folder), _rule(3))


def match_rule_fuzzy_name(spark: SparkSession, folder: str) -> DataFrame:
    """Rule 4 alone: first and last names both trigram-similar at 0.8, with the similarities."""
    rule: SimilarityRule = _rule(4)
    pairs = similarity_pairs(customer_records(spark, folder), rule)
    first, last = rule.columns
    return pairs.select(
        "matched_id_1",
        "matched_id_2",
        similarity(f"{first}__shared", f"{first}__union").alias("first_sim"),
        similarity(f"{last}__shared", f"{last}__union").alias("last_sim"),
    )


def trigram_name_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of different cleansed first-name values with trigram similarity of 0.8 or more."""
    cleansed = cleanse(read_staging(spark, folder, CUSTOMER), CUSTOMER)
    pairs = similar_values(cleansed.select(F.col("first_name").alias("v")))
    return pairs.select(
        "v1",
        "v2",
        F.col("shared").cast("int").alias("shared"),
        F.col("union").cast("int").alias("union"),
        similarity().alias("similarity"),
    )


def match_key_skew_report(spark: SparkSession, folder: str) -> DataFrame:
    """Size of every exact-match key group and the pairs it would produce."""
    return match_key_sizes(customer_records(spark, folder), CUSTOMER_RULES)


def namesake_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs proposed only by the fuzzy name rule whose records share no contact data."""
    records = customer_records(spark, folder)
    ledger = proposed_ledger(records)
    only_fuzzy = (
        ledger.groupBy("matched_id_1", "matched_id_2")
        .agg(F.collect_set("rule_number").alias("rules"))
        .where(F.col("rules") == F.array(F.lit(4)))
    )
    fields = ("email_address", "phone_number", "address", "date_of_birth")
    left = records.select(F.col("id").alias("matched_id_1"), F.col("customer_id").alias("customer_id_1"),
                          *[F.col(f).alias(f"{f}_1") for f in fields])
    right = records.select(F.col("id").alias("matched_id_2"), F.col("customer_id").alias("customer_id_2"),
                           *[F.col(f).alias(f"{f}_2") for f in fields])
    joined = only_fuzzy.join(left, "matched_id_1").join(right, "matched_id_2")
    for f in fields:
        joined = joined.where(~F.coalesce(F.col(f"{f}_1") == F.col(f"{f}_2"), F.lit(False)))
    return joined.select("matched_id_1", "matched_id_2", "customer_id_1", "customer_id_2")


def match_review_queue(spark: SparkSession, folder: str) -> DataFrame:
    """Every anchor with its pending matches and their attributes, in review order."""
    records = customer_records(spark, folder)
    return review_queue(proposed_ledger(records), records)


# -- masters ----------------------------------------------------------------------


def master_crosswalk(spark: SparkSession, folder: str) -> DataFrame:
    """One row per (record, master) of the golden records' lineage."""
    return crosswalk(golden_masters(spark, folder))


def unmatched_singletons(spark: SparkSession, folder: str) -> DataFrame:
    """Records on neither side of a pending match, and whether a rejected match touched them."""
    records = customer_records(spark, folder)
    ledger = reviewed_ledger(spark, folder, records)

    def sides(status: str) -> DataFrame:
        rows = ledger.where(F.col("status") == status)
        return rows.select(F.col("matched_id_1").alias("id")).unionByName(
            rows.select(F.col("matched_id_2").alias("id"))
        )

    rejected = sides(REJECTED).distinct().withColumn("_rejected", F.lit(True))
    return (
        records.select("id")
        .join(sides(PENDING), "id", "left_anti")
        .join(rejected, "id", "left")
        .select("id", F.coalesce("_rejected", F.lit(False)).alias("had_rejected_match"))
    )


def record_completion_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Completion flag of every record after masters are built."""
    records = customer_records(spark, folder)
    covered = crosswalk(golden_masters(spark, folder, records)).select("id").distinct()
    return records.select("id").join(covered.withColumn("_in", F.lit(True)), "id", "left").select(
        "id", F.coalesce("_in", F.lit(False)).alias("mdm_complete")
    )


def _anchor_masters(masters: DataFrame) -> DataFrame:
    return masters.where(F.size("merged_with_rules") > 0)


def golden_attribute_provenance(spark: SparkSession, folder: str) -> DataFrame:
    """For each merged golden record and attribute, the record whose value survived."""
    masters = _anchor_masters(golden_masters(spark, folder))
    cells = F.array(
        *[
            F.struct(
                F.lit(a).alias("attribute"),
                F.col(f"{a}__source").alias("source_id"),
                F.col(a).cast("string").alias("value"),
            )
            for a in SPEC.attribute_names
        ]
    )
    return masters.select("master_id", F.inline(cells))


def survivorship_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Golden records whose merged records disagree on an attribute."""
    records = customer_records(spark, folder)
    masters = _anchor_masters(golden_masters(spark, folder, records))
    members = masters.select("master_id", F.size("merged_ids").alias("n_records"), F.explode("merged_ids").alias("id"))
    cells = F.array(
        *[F.struct(F.lit(a).alias("attribute"), F.col(a).cast("string").alias("value")) for a in SPEC.attribute_names]
    )
    values = records.select("id", F.inline(cells)).where(F.col("value").isNotNull())
    return (
        members.join(values, "id")
        .groupBy("master_id", "attribute")
        .agg(F.count_distinct("value").alias("n_values"), F.first("n_records").alias("n_records"))
        .where(F.col("n_values") >= 2)
    )


def master_overlap_report(spark: SparkSession, folder: str) -> DataFrame:
    """Records that sit in more than one golden record."""
    xwalk = crosswalk(golden_masters(spark, folder))
    return (
        xwalk.groupBy("id")
        .agg(
            F.count(F.lit(1)).alias("n_masters"),
            F.array_sort(F.collect_list("master_id")).alias("master_ids"),
            F.max("master_id").alias("max_master_id"),
        )
        .where(F.col("n_masters") >= 2)
    )


def transitive_customer_groups(spark: SparkSession, folder: str) -> DataFrame:
    """One entity per connected component of pending matches."""
    records = customer_records(spark, folder)
    ledger = reviewed_ledger(spark, folder, records)
    edges = ledger.where(F.col("status") == PENDING).select(
        F.col("matched_id_1").alias("a"), F.col("matched_id_2").alias("b")
    )
    return connected_components(records.select("id"), edges)


def duplicate_rate_by_source(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each source system's records merged into a golden record with others."""
    records = customer_records(spark, folder)
    xwalk = crosswalk(golden_masters(spark, folder, records))
    merged_ids = golden_masters_merged_ids(xwalk)
    return (
        records.select("id", "source_system")
        .join(merged_ids.withColumn("_m", F.lit(1)), "id", "left")
        .groupBy("source_system")
        .agg(F.count(F.lit(1)).alias("n_records"), F.count("_m").alias("n_merged"))
        .withColumn("merged_share", F.col("n_merged") / F.col("n_records"))
    )


def golden_masters_merged_ids(xwalk: DataFrame) -> DataFrame:
    """Record ids that belong to some master holding two or more records."""
    sizes = xwalk.groupBy("master_id").agg(F.count(F.lit(1)).alias("_n"))
    return xwalk.join(sizes.where(F.col("_n") >= 2), "master_id", "left_semi").select("id").distinct()


# -- relinking --------------------------------------------------------------------


def _keys(spark: SparkSession, folder: str) -> DataFrame:
    records = customer_records(spark, folder)
    return key_to_master(records, crosswalk(golden_masters(spark, folder, records)))


def _sales(spark: SparkSession, folder: str) -> DataFrame:
    return loaded_rows(read_staging(spark, folder, SALES), SALES)


def customer_key_to_master(spark: SparkSession, folder: str) -> DataFrame:
    """The one golden record each cleansed customer key's sales are re-pointed to."""
    return _keys(spark, folder)


def relinked_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Cleansed sales re-pointed at golden customers (without writing the table)."""
    return relink_facts(_sales(spark, folder), _keys(spark, folder))


def sales_current_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Every transaction once, in its latest version, on its golden customer."""
    return current_versions(_sales(spark, folder), _keys(spark, folder))


def orphan_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Cleansed sales that reach no golden customer, with the reason."""
    return orphan_facts(_sales(spark, folder), _keys(spark, folder))


def sales_completion_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Completion flag of every cleansed sale after relinking."""
    sales = _sales(spark, folder)
    done = relink_facts(sales, _keys(spark, folder)).select("id").withColumn("_done", F.lit(True))
    return sales.select("id").join(done, "id", "left").select(
        "id", F.coalesce("_done", F.lit(False)).alias("mdm_complete")
    )


def revenue_per_golden_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per golden customer and currency once duplicates are merged."""
    relinked = relinked_sales(spark, folder)
    return relinked.groupBy("customer_master_id", "currency").agg(
        F.count(F.lit(1)).alias("n_sales"),
        F.coalesce(F.sum("total_amount"), F.lit(0)).cast("decimal(20,2)").alias("revenue"),
        F.min("transaction_date").alias("first_date"),
        F.max("transaction_date").alias("last_date"),
    )


def revenue_by_product_category(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue of relinked sales by product category, month and currency."""
    relinked = relinked_sales(spark, folder).where(F.col("transaction_date").isNotNull())
    products = loaded_rows(read_staging(spark, folder, PRODUCT), PRODUCT)
    category = products.groupBy("product_id").agg(F.max_by("category", "id").alias("category"))
    return (
        relinked.join(category, "product_id", "left")
        .withColumn("month", F.trunc("transaction_date", "month"))
        .groupBy("category", "month", "currency")
        .agg(
            F.count(F.lit(1)).alias("n_sales"),
            F.count_distinct("customer_master_id").alias("n_customers"),
            F.coalesce(F.sum("total_amount"), F.lit(0)).cast("decimal(20,2)").alias("revenue"),
        )
    )
