"""Review of proposed matches: the review queue, reviewers' rejections and their outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from goldmeld.operators.ids import number_rows
from goldmeld.operators.survive import PENDING, REJECTED

_QUEUE_ATTRS = (
    "first_name",
    "last_name",
    "email_address",
    "phone_number",
    "address",
    "date_of_birth",
    "account_status",
    "country",
    "source_system",
    "customer_id",
    "created_date",
    "updated_date",
)


def review_queue(ledger: DataFrame, records: DataFrame, attrs=_QUEUE_ATTRS) -> DataFrame:
    """Each anchor with a pending match, followed by its pending members.

    Anchor rows have NULL ``matched_id`` and ``matched_with_rule``; attributes are
    the source record's (the anchor's own on anchor rows).  ``review_rank`` orders
    by anchor, then member id descending with the anchor first, then rule.
    """
    pending = ledger.where(F.col("status") == PENDING)
    anchors = pending.select(F.col("matched_id_1").alias("reference_id")).distinct().select(
        "reference_id",
        F.lit(None).cast("long").alias("matched_id"),
        F.lit(None).cast("int").alias("matched_with_rule"),
        F.col("reference_id").alias("_shown"),
    )
    members = pending.select(
        F.col("matched_id_1").alias("reference_id"),
        F.col("matched_id_2").alias("matched_id"),
        F.col("rule_number").alias("matched_with_rule"),
    ).distinct().withColumn("_shown", F.col("matched_id"))
    shown = records.select(F.col("id").alias("_shown"), *attrs)
    rows = anchors.unionByName(members).join(shown, "_shown").drop("_shown")
    ranked = number_rows(
        rows,
        [F.col("reference_id").asc(), F.col("matched_id").desc_nulls_first(), F.col("matched_with_rule").asc()],
        "review_rank",
    )
    return ranked.select("review_rank", "reference_id", "matched_id", "matched_with_rule", *attrs)


def _decisions(decisions: DataFrame) -> DataFrame:
    return decisions.select(
        F.col("reference_id").alias("_a"),
        F.col("matched_id").alias("_b"),
        F.col("rule_number").alias("_r"),
    ).distinct()


def _renamed_decision(df: DataFrame, prefix: str) -> DataFrame:
    return df.select(*[F.col(c).alias(prefix + c) if c in ("_a", "_b", "_r") else F.col(c) for c in df.columns])


def _same_decision(prefix: str):
    return (
        (F.col("_a") == F.col(prefix + "_a"))
        & (F.col("_b") == F.col(prefix + "_b"))
        & F.col("_r").eqNullSafe(F.col(prefix + "_r"))
    )


def decision_hits(ledger: DataFrame, decisions: DataFrame) -> DataFrame:
    """Ledger rows hit by each distinct decision ``(_a, _b, _r)`` with ``direction``.

    A decision hits rows ``(a, b)`` of its rule (every rule when the rule is NULL);
    only when no such forward row exists, whatever its status, does it hit the
    reversed rows ``(b, a)``.
    """
    d = _decisions(decisions)
    rows = ledger.select("matched_id_1", "matched_id_2", "rule_number")
    rule_ok = F.col("_r").isNull() | (F.col("rule_number") == F.col("_r"))
    forward = d.join(
        rows, (F.col("matched_id_1") == F.col("_a")) & (F.col("matched_id_2") == F.col("_b")) & rule_ok
    ).withColumn("direction", F.lit("forward"))
    found = _renamed_decision(forward.select("_a", "_b", "_r").distinct(), "f")
    unfound = d.join(found, _same_decision("f"), "left_anti")
    reversed_ = unfound.join(
        rows, (F.col("matched_id_1") == F.col("_b")) & (F.col("matched_id_2") == F.col("_a")) & rule_ok
    ).withColumn("direction", F.lit("reversed"))
    return forward.unionByName(reversed_)


def apply_rejections(ledger: DataFrame, decisions: DataFrame) -> DataFrame:
    """The ledger with every pending row hit by a decision marked rejected."""
    hit = (
        decision_hits(ledger, decisions)
        .select("matched_id_1", "matched_id_2", "rule_number")
        .distinct()
        .withColumn("_hit", F.lit(True))
    )
    return (
        ledger.join(hit, ["matched_id_1", "matched_id_2", "rule_number"], "left")
        .withColumn(
            "status",
            F.when(F.col("_hit") & (F.col("status") == PENDING), F.lit(REJECTED)).otherwise(F.col("status")),
        )
        .select(*ledger.columns)
    )


def without_rejected(found: DataFrame, decisions: DataFrame) -> DataFrame:
    """Newly found matches without those that a decision names, in either order of the two
    ids, with their rule or with every rule (NULL)."""
    low, high = F.least("matched_id_1", "matched_id_2"), F.greatest("matched_id_1", "matched_id_2")
    vetoes = decisions.select(
        F.least("reference_id", "matched_id").alias("_low"),
        F.greatest("reference_id", "matched_id").alias("_high"),
        F.col("rule_number").alias("_rule"),
    ).distinct()
    rule = F.col("_rule").isNull() | (F.col("_rule") == F.col("rule_number"))
    return found.join(vetoes, (low == F.col("_low")) & (high == F.col("_high")) & rule, "left_anti")


def decision_outcomes(ledger: DataFrame, decisions: DataFrame) -> DataFrame:
    """Per distinct decision: ``forward``, ``reversed`` or ``not_found``, and the
    number of ledger rows it hit."""
    d = _decisions(decisions)
    counts = (
        decision_hits(ledger, decisions)
        .groupBy("_a", "_b", "_r")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.first("direction").alias("outcome"))
    )
    counts = _renamed_decision(counts, "c")
    return d.join(counts, _same_decision("c"), "left").select(
        F.col("_a").alias("reference_id"),
        F.col("_b").alias("matched_id"),
        F.col("_r").alias("rule_number"),
        F.coalesce(F.col("outcome"), F.lit("not_found")).alias("outcome"),
        F.coalesce(F.col("n_rows"), F.lit(0)).cast("long").alias("n_rows"),
    )
