"""Match rules as joins: equality rules through one keyed self-join, similarity
rules through the trigram join on distinct values.

*Initial* mode compares records with records and emits ``(lower id, higher id,
rule)``.  *Delta* mode compares pending records with the golden values of
existing masters and emits ``(master reference_id, record id, rule)``.

An equality rule with ORs is first expanded into conjunctions (rule 2 has four),
and every record is exploded into one ``(rule, conjunction, key)`` row per
conjunction whose columns are all non-NULL, so one equi-join serves every
conjunction and no OR ever reaches a join condition.  Rows with a NULL component
are dropped before the join because Spark treats NULLs inside array keys as
equal.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from goldmeld.functions.text import KEY_SEPARATOR
from goldmeld.operators.pairs import DEFAULT_BUCKET_ROWS, group_sizes, linked_pairs, self_pairs
from goldmeld.operators.similarity import similar_value_links
from goldmeld.spec import EqualityRule, MatchSpec, SimilarityRule
from goldmeld.sources.store import materialize


def _equality_rules(rules) -> list[EqualityRule]:
    return [r for r in rules if isinstance(r, EqualityRule)]


def _similarity_rules(rules) -> list[SimilarityRule]:
    return [r for r in rules if isinstance(r, SimilarityRule)]


def conjunction_keys(df: DataFrame, rules, id_col: str = "id") -> DataFrame:
    """One row ``(rule, conjunction, key, id)`` per record and conjunction whose
    columns are all non-NULL; ``key`` is ``array<string>`` (dates as yyyy-MM-dd)."""
    cells: list[Column] = []
    for rule in _equality_rules(rules):
        for name, cols in zip(rule.conjunction_names(), rule.conjunctions):
            present = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])
            cells.append(
                F.when(
                    present,
                    F.struct(
                        F.lit(rule.number).alias("rule"),
                        F.lit(name).alias("conjunction"),
                        F.array(*[F.col(c).cast("string") for c in cols]).alias("key"),
                    ),
                )
            )
    present_cells = F.filter(F.array(*cells), lambda c: c.isNotNull())
    return df.select(F.col(id_col).alias("id"), F.inline(present_cells))


def match_key_sizes(records: DataFrame, rules) -> DataFrame:
    """Size of every equality key group of two or more records, and the pairs it
    produces: ``conjunction, key_text, n_records, n_pairs``."""
    keys = conjunction_keys(records, rules)
    return (
        group_sizes(keys, ["conjunction", "key"])
        .where(F.col("n_records") >= 2)
        .select(
            "conjunction",
            F.array_join("key", KEY_SEPARATOR).alias("key_text"),
            "n_records",
            (F.col("n_records") * (F.col("n_records") - 1) / 2).cast("long").alias("n_pairs"),
        )
    )


def equality_pairs(records: DataFrame, rules, bucket_rows: int = DEFAULT_BUCKET_ROWS) -> DataFrame:
    """Initial-mode pairs of the equality rules: ``matched_id_1 < matched_id_2, rule_number``."""
    keys = conjunction_keys(records, rules)
    pairs = self_pairs(keys, ["rule", "conjunction", "key"], bucket_rows=bucket_rows)
    return pairs.select(
        F.col("id_1").alias("matched_id_1"),
        F.col("id_2").alias("matched_id_2"),
        F.col("rule").alias("rule_number"),
    ).distinct()


def _renamed(df: DataFrame, cols, suffix: str, id_col: str | None = None, id_alias: str | None = None):
    out = [F.col(c).alias(f"{c}__{suffix}") for c in cols]
    if id_col:
        out.append(F.col(id_col).alias(id_alias))
    return df.select(*out)


def _key_pairs(
    left_keys: DataFrame, right_keys: DataFrame, values: DataFrame, rule: SimilarityRule, method: str = "exact"
):
    """Pairs of name keys (one column tuple per side) that are similar in every
    column.  The similar-value links of all the rule's columns come from one join
    over values tagged with their column.  Where the sides differ, only values of the left
    one are compared with the others."""
    cols = rule.columns

    def tagged(rows: DataFrame) -> DataFrame:
        return reduce(
            DataFrame.unionByName,
            [rows.select(F.lit(c).alias("c"), F.col(c).cast("string").alias("v")) for c in cols],
        )

    # Materialised once: each column below filters the links, and the filters
    # would otherwise be pushed into separate runs of the whole similarity join.
    sources = None if left_keys is right_keys else tagged(left_keys)
    links = similar_value_links(
        tagged(values), "v", rule.numerator, rule.denominator, method, sources
    ).transform(materialize)
    pairs = _renamed(left_keys, cols, "1")
    for c in cols:
        pairs = pairs.join(
            links.where(F.col("c") == c).select(
                F.col("x").alias(f"{c}__1"),
                F.col("y").alias(f"{c}__2"),
                F.col("shared").alias(f"{c}__shared"),
                F.col("union").alias(f"{c}__union"),
            ),
            f"{c}__1",
        )
    return pairs.join(_renamed(right_keys, cols, "2"), [f"{c}__2" for c in cols], "left_semi")


def _name_keys(df: DataFrame, cols) -> DataFrame:
    present = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])
    return df.where(present).select(*cols).distinct()


def _has_word(c: str) -> Column:
    return F.col(c).rlike(r"[\p{L}\p{N}]")


def similarity_pairs(
    records: DataFrame,
    rule: SimilarityRule,
    bucket_rows: int = DEFAULT_BUCKET_ROWS,
    method: str = "exact",
    include_same_key: bool = True,
) -> DataFrame:
    """Initial-mode pairs of one similarity rule: ``matched_id_1 < matched_id_2`` and,
    per column ``c``, ``c__shared`` and ``c__union`` trigram counts.

    Records are reduced to distinct name keys first.  Records under two different
    similar keys are joined through the key pair, large groups in buckets; records under the same key
    (similarity 1 in every column, when each value has a word) pair through the
    salted self-join, unless ``include_same_key`` is off because the caller
    enumerates equal keys itself.
    """
    cols = rule.columns
    keys = _name_keys(records, cols)
    key_pairs = _key_pairs(keys, keys, records, rule, method)
    same = reduce(lambda a, b: a & b, [F.col(f"{c}__1") == F.col(f"{c}__2") for c in cols])
    sims = [f"{c}__{k}" for c in cols for k in ("shared", "union")]

    members_1 = _renamed(records, cols, "1", "id", "matched_id_1")
    members_2 = _renamed(records, cols, "2", "id", "matched_id_2")
    cross = (
        linked_pairs(
            members_1, members_2, key_pairs.where(~same), [f"{c}__1" for c in cols], [f"{c}__2" for c in cols],
            "matched_id_1", "matched_id_2", bucket_rows,
        )
        .where(F.col("matched_id_1") < F.col("matched_id_2"))
        .select("matched_id_1", "matched_id_2", *sims)
    )
    if not include_same_key:
        return cross
    same_keys = key_pairs.where(same).select(*[f"{c}__1" for c in cols], *sims)
    grouped = members_1.join(same_keys.select(*[f"{c}__1" for c in cols]), [f"{c}__1" for c in cols], "left_semi")
    within = (
        self_pairs(grouped, [f"{c}__1" for c in cols], "matched_id_1", bucket_rows=bucket_rows)
        .join(same_keys, [f"{c}__1" for c in cols])
        .select(F.col("id_1").alias("matched_id_1"), F.col("id_2").alias("matched_id_2"), *sims)
    )
    return cross.unionByName(within)


def _same_name_keys(records: DataFrame, rule: SimilarityRule) -> DataFrame:
    """Rows ``(rule, conjunction, key, id)`` grouping records with equal values in
    every column of a similarity rule (each value holding a word), so that their
    pairs come from the same salted self-join as the equality rules."""
    cols = rule.columns
    present = reduce(lambda a, b: a & b, [F.col(c).isNotNull() & _has_word(c) for c in cols])
    return records.where(present).select(
        "id",
        F.lit(rule.number).alias("rule"),
        F.lit(f"r{rule.number}=").alias("conjunction"),
        F.array(*[F.col(c).cast("string") for c in cols]).alias("key"),
    )


def initial_matches(records: DataFrame, spec: MatchSpec, bucket_rows: int = DEFAULT_BUCKET_ROWS) -> DataFrame:
    """Every (pair, rule) the entity's rules find among ``records``:
    ``matched_id_1 < matched_id_2, rule_number``; a pair appears once per rule."""
    keyed = [conjunction_keys(records, spec.rules)] if _equality_rules(spec.rules) else []
    keyed += [_same_name_keys(records, rule) for rule in _similarity_rules(spec.rules)]
    pairs = self_pairs(reduce(DataFrame.unionByName, keyed), ["rule", "conjunction", "key"], bucket_rows=bucket_rows)
    parts = [
        pairs.select(
            F.col("id_1").alias("matched_id_1"),
            F.col("id_2").alias("matched_id_2"),
            F.col("rule").alias("rule_number"),
        )
    ]
    for rule in _similarity_rules(spec.rules):
        parts.append(
            similarity_pairs(records, rule, bucket_rows, include_same_key=False).select(
                "matched_id_1", "matched_id_2", F.lit(rule.number).alias("rule_number")
            )
        )
    return reduce(DataFrame.unionByName, parts).distinct()


def delta_matches(
    pending: DataFrame, masters: DataFrame, spec: MatchSpec, bucket_rows: int = DEFAULT_BUCKET_ROWS
) -> DataFrame:
    """Every (master, record, rule) where a pending record meets a rule against a
    master's golden values: ``reference_id, matched_id, rule_number``.  Pending
    records are not compared with each other.

    Most masters meet no new record.  The few that do are found first, by short hashes or
    by name, so that what follows handles about as many rows as are pending.
    """
    parts = []
    if _equality_rules(spec.rules):
        group = ["rule", "conjunction", "key"]
        new_keys = conjunction_keys(pending, spec.rules)
        key_hash = F.xxhash64(*group).alias("_hash")
        hashes = materialize(new_keys.select(key_hash).distinct())
        met = (
            conjunction_keys(masters, spec.rules, "reference_id")
            .select(F.col("id").alias("reference_id"), key_hash)
            .join(hashes, "_hash", "left_semi")
            .select("reference_id")
            .distinct()
            .transform(materialize)
        )
        known = masters.join(met, "reference_id", "left_semi")
        master_keys = materialize(
            conjunction_keys(known, spec.rules, "reference_id").withColumnRenamed("id", "reference_id")
        )
        shared = new_keys.select(*group).distinct().join(master_keys.select(*group), group, "left_semi")
        parts.append(
            linked_pairs(new_keys, master_keys, shared, group, group, "id", "reference_id", bucket_rows)
            .select(
                "reference_id",
                F.col("id").alias("matched_id"),
                F.col("rule").alias("rule_number"),
            )
            .distinct()
        )
    for rule in _similarity_rules(spec.rules):
        cols = rule.columns
        values = pending.select(*cols).unionByName(masters.select(*cols))
        key_pairs = materialize(
            _key_pairs(_name_keys(pending, cols), _name_keys(masters, cols), values, rule).select(
                *[f"{c}__{s}" for c in cols for s in ("1", "2")]
            )
        )
        named = _renamed(masters, cols, "2", "reference_id", "reference_id")
        parts.append(
            linked_pairs(
                _renamed(pending, cols, "1", "id", "matched_id"),
                materialize(named.join(key_pairs, [f"{c}__2" for c in cols], "left_semi")),
                key_pairs,
                [f"{c}__1" for c in cols], [f"{c}__2" for c in cols], "matched_id", "reference_id", bucket_rows,
            ).select("reference_id", "matched_id", F.lit(rule.number).alias("rule_number"))
        )
    return reduce(DataFrame.unionByName, parts)


def single_rule_pairs(records: DataFrame, rule: EqualityRule) -> DataFrame:
    """Pairs ``matched_id_1 < matched_id_2`` meeting one equality rule, each pair once."""
    return equality_pairs(records, (rule,)).select("matched_id_1", "matched_id_2")
