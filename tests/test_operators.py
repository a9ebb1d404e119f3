"""Operators on small tables built here, checked against brute force."""

import datetime as dt
import itertools
import random

from pyspark.sql import functions as F

from goldmeld.functions import trigram_set
from goldmeld.operators.graph import connected_components
from goldmeld.operators.ids import number_rows
from goldmeld.operators.match import delta_matches, equality_pairs, similarity_pairs
from goldmeld.operators.pairs import self_pairs
from goldmeld.operators.relink import key_to_master, orphan_facts, relink_facts, upsert
from goldmeld.operators.review import apply_rejections, decision_outcomes
from goldmeld.operators.similarity import minhash_similar_values, similar_value_links, similar_values
from goldmeld.operators.survive import crosswalk, merge_matches
from goldmeld.plans.products import with_supplier_keys
from goldmeld.presets import CUSTOMER_MATCH, CUSTOMER_RULES
from goldmeld.sources.store import TableStore

AS_OF = dt.datetime(2024, 12, 31, 23, 59, 59)


def test_salted_self_pairs_equal_brute_force(spark):
    rng = random.Random(7)
    rows = [(rng.choice(["hot", "hot", "hot", "a", "b", None]), i) for i in range(300)]
    df = spark.createDataFrame(rows, "k string, id long").where(F.col("k").isNotNull())
    got = {(r.id_1, r.id_2) for r in self_pairs(df, ["k"], bucket_rows=7).collect()}
    want = {(a, b) for (ka, a), (kb, b) in itertools.combinations(rows, 2) if ka is not None and ka == kb and a < b}
    want |= {(b, a) for (ka, a), (kb, b) in itertools.combinations(rows, 2) if ka is not None and ka == kb and b < a}
    assert got == want


CUSTOMER_DDL = (
    "id long, customer_id string, first_name string, last_name string, email_address string, "
    "phone_number string, address string, date_of_birth date, account_status string, country string, "
    "source_system string"
)


def _customers(spark, rows):
    return spark.createDataFrame(rows, CUSTOMER_DDL)


def test_equality_rules_ignore_nulls_and_case(spark):
    d = dt.date(1980, 1, 1)
    rows = [
        (1, "k1", "Ann", "Lee", "a@x.io", None, None, None, None, None, "CRM"),
        (2, "k2", "ANN", "LEE", "a@x.io", None, None, None, None, None, "CRM"),
        (3, "k3", "Ann", "Lee", "a@x.io", None, None, None, None, None, "WEB"),
        (4, "k4", "Bo", None, None, None, None, d, None, None, "WEB"),
        (5, "k5", "Bo", "Ng", None, None, None, d, None, None, "WEB"),
        (6, "k6", "Cy", None, None, None, None, None, None, None, "WEB"),
        (7, "k7", "Cy", "Ox", None, None, None, None, None, None, "WEB"),
    ]
    got = {(r.matched_id_1, r.matched_id_2, r.rule_number) for r in equality_pairs(_customers(spark, rows), CUSTOMER_RULES).collect()}
    assert got == {(1, 3, 1), (1, 3, 2), (4, 5, 2)}


def test_fuzzy_rule_equals_brute_force(spark):
    firsts = ["Michael", "Michael J", "Mike", "Christopher", "Christopher J", "Ann", "ANN", "---", None]
    lasts = ["Smith", "SMITH", "Smithe", "Jones"]
    rng = random.Random(3)
    rows = [(i, f"k{i}", rng.choice(firsts), rng.choice(lasts), None, None, None, None, None, None, "WEB") for i in range(60)]
    df = _customers(spark, rows)
    rule = CUSTOMER_RULES[3]
    got = {(r.matched_id_1, r.matched_id_2) for r in similarity_pairs(df, rule, bucket_rows=3).collect()}
    names = df.select(F.col("first_name").alias("v")).unionByName(df.select(F.col("last_name").alias("v")))
    sets = {r.v: set(r.t) for r in names.where("v is not null").distinct().select("v", trigram_set(F.col("v")).alias("t")).collect()}

    def sim_ok(a, b):
        if a is None or b is None:
            return False
        sa, sb = sets[a], sets[b]
        return len(sa | sb) > 0 and 5 * len(sa & sb) >= 4 * len(sa | sb)

    want = {
        (a[0], b[0])
        for a, b in itertools.combinations(rows, 2)
        if sim_ok(a[2], b[2]) and sim_ok(a[3], b[3])
    }
    assert got == want
    approx = {(r.v1, r.v2) for r in minhash_similar_values(df.select(F.col("first_name").alias("v"))).collect()}
    exact = {(r.v1, r.v2) for r in similar_values(df.select(F.col("first_name").alias("v"))).collect()}
    assert approx <= exact


def test_links_from_some_values_are_those_of_all_values(spark):
    names = ["Christopher", "CHRISTOPHER", "Anna Bella Johannson", "Anna Bella Johannsons", "Bella Anna Johannson", "--", "Lee"]
    values = spark.createDataFrame([(c, n) for c in "ab" for n in names], "c string, v string")
    few = spark.createDataFrame([("a", "Christopher"), ("b", "Anna Bella Johannson"), ("b", "--")], "c string, v string")
    wanted = {tuple(r) for r in similar_value_links(values).collect() if (r.c, r.x) in {tuple(f) for f in few.collect()}}
    got = [tuple(r) for r in similar_value_links(values, sources=few).collect()]
    assert set(got) == wanted and len(got) == len(wanted) and len(wanted) > 3
    approx = similar_value_links(values, method="minhash", sources=few).collect()
    assert {tuple(r) for r in approx} <= wanted


def test_delta_matches_equal_brute_force_with_small_buckets(spark):
    rng = random.Random(11)
    firsts, lasts = ["Christopher", "Christopher", "CHRISTOPHER", "Ann", None], ["Smith", "Smith", "SMITH", "Lee"]
    mails, phones, days = ["a@x.io", "b@x.io", None], ["1", None, None], [dt.date(1980, 1, 1), dt.date(1981, 1, 1), None]

    def row(i):
        return (i, f"k{i}", rng.choice(firsts), rng.choice(lasts), rng.choice(mails), rng.choice(phones), None, rng.choice(days), None, None, "WEB")

    pending, masters = [row(i) for i in range(40)], [row(i) for i in range(100, 140)]
    golden = _customers(spark, masters).withColumnRenamed("id", "reference_id")
    found = delta_matches(_customers(spark, pending), golden, CUSTOMER_MATCH, bucket_rows=3).collect()
    got = [(r.reference_id, r.matched_id, r.rule_number) for r in found]

    def rules(a, b):
        first, last, mail, phone, born = (a[k] is not None and a[k] == b[k] for k in (2, 3, 4, 5, 7))
        alike = None not in (a[2], b[2]) and a[2].lower() == b[2].lower() and a[3].lower() == b[3].lower()
        return [n for n, holds in enumerate((first and last and mail, (first or last) and (mail or born), first and phone, alike), 1) if holds]

    want = {(m[0], p[0], n) for m in masters for p in pending for n in rules(m, p)}
    assert len(got) == len(set(got)) and set(got) == want


def test_products_of_copied_suppliers_match(spark):
    suppliers = spark.createDataFrame(
        [(1, "s1", "Acme", "Jo", None, None, "Main St", None), (2, "s2", "Acme", "Jo", None, None, None, None), (3, "s3", "Bolt", "Jo", None, None, None, None)],
        "id long, supplier_id string, supplier_name string, contact_name string, phone_number string, email_address string, address string, country string",
    )
    for name in ("source_system", "created_date", "updated_date"):
        suppliers = suppliers.withColumn(name, F.lit(None).cast("string" if name == "source_system" else "timestamp"))
    products = spark.createDataFrame(
        [(1, "s1"), (2, "s2"), (3, "s3"), (4, "gone"), (5, None)], "id long, supplier_id string"
    )
    keys = {r.id: r.supplier_key for r in with_supplier_keys(products, suppliers).collect()}
    assert keys[1] == keys[2] != keys[3] and keys[4] == "gone" and keys[5] is None


def _ledger(spark, rows):
    return spark.createDataFrame(rows, "matched_id_1 long, matched_id_2 long, rule_number int, status string")


def test_rejections_forward_reversed_and_missing(spark):
    ledger = _ledger(spark, [(1, 2, 1, "pending"), (1, 2, 3, "pending"), (3, 4, 2, "pending"), (5, 6, 4, "pending")])
    decisions = spark.createDataFrame(
        [(1, 2, 3), (1, 2, 3), (4, 3, None), (9, 9, 1), (6, 5, 1)], "reference_id long, matched_id long, rule_number int"
    )
    out = {(r.matched_id_1, r.matched_id_2, r.rule_number): r.status for r in apply_rejections(ledger, decisions).collect()}
    assert out == {(1, 2, 1): "pending", (1, 2, 3): "rejected", (3, 4, 2): "rejected", (5, 6, 4): "pending"}
    outcomes = {(r.reference_id, r.matched_id, r.rule_number): (r.outcome, r.n_rows) for r in decision_outcomes(ledger, decisions).collect()}
    assert outcomes == {
        (1, 2, 3): ("forward", 1),
        (4, 3, None): ("reversed", 1),
        (9, 9, 1): ("not_found", 0),
        (6, 5, 1): ("not_found", 0),
    }


def test_survivorship_rules(spark):
    rows = [
        (1, "k1", "Ann", "Lee", "bad-mail", "12", "Old St", None, "Active", "UK", "WEB"),
        (2, "k2", "Anne", "Leigh", "ann@x.io", "+14155550100", "New St", dt.date(1990, 1, 2), "Gone", "US", "WEB"),
        (3, "k3", "ANN", "LEE", "crm-mail", "crm-phone", "Third St", None, "Inactive", "FR", "CRM"),
    ]
    records = _customers(spark, rows)
    ledger = _ledger(spark, [(1, 2, 1, "pending"), (1, 3, 2, "pending"), (1, 3, 4, "pending")])
    masters = merge_matches(ledger, records, None, CUSTOMER_MATCH, AS_OF).collect()
    assert len(masters) == 1
    m = masters[0]
    assert (m.first_name, m.last_name, m.account_status, m.country) == ("ANN", "LEE", "Inactive", "FR")
    assert m.email_address == "ann@x.io" and m.phone_number == "+14155550100"
    assert m.address == "New St" and m.date_of_birth == dt.date(1990, 1, 2)
    assert list(m.merged_ids) == [1, 2, 3] and list(m.merged_with_rules) == [1, 2, 4]
    assert m.master_id == 1 and m.source_system == "MDM" and m.first_name__source == 3


def test_chain_gives_overlapping_masters_and_relinks_to_the_highest(spark):
    rows = [(i, f"k{i}", "A", "B", None, None, None, None, None, None, "CRM") for i in (1, 2, 3, 4)]
    records = _customers(spark, rows)
    ledger = _ledger(spark, [(1, 2, 1, "pending"), (2, 3, 1, "pending")])
    masters = merge_matches(ledger, records, None, CUSTOMER_MATCH, AS_OF)
    lineage = {r.master_id: list(r.merged_ids) for r in masters.collect()}
    assert lineage == {1: [1, 2], 2: [2, 3], 3: [4]}
    facts = spark.createDataFrame(
        [(10, "t", "k2", "p", None, None, None, None, None, None, None), (11, "t", None, "p", None, None, None, None, None, None, None), (12, "t", "K2", "p", None, None, None, None, None, None, None), (13, "t", "zz", "p", None, None, None, None, None, None, None)],
        "id long, transaction_id string, customer_id string, product_id string, transaction_date date, quantity int, total_amount decimal(10,2), currency string, payment_method string, created_date timestamp_ntz, updated_date timestamp_ntz",
    )
    keys = key_to_master(records, crosswalk(masters))
    assert {r.id: r.customer_master_id for r in relink_facts(facts, keys).collect()} == {10: 2}
    assert {r.id: r.reason for r in orphan_facts(facts, keys).collect()} == {11: "null_key", 12: "case_mismatch", 13: "unknown_key"}


def test_connected_components_equal_brute_force(spark):
    rng = random.Random(11)
    edges = [(rng.randrange(40), rng.randrange(40)) for _ in range(35)] + [(i, i + 1) for i in range(50, 70)]
    vertices = spark.range(0, 80)
    got = {r.id: (r.group_id, r.group_size) for r in connected_components(vertices, spark.createDataFrame(edges, "a long, b long")).collect()}
    parent = list(range(80))

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        parent[find(a)] = find(b)
    groups = {}
    for v in range(80):
        groups.setdefault(find(v), []).append(v)
    want = {v: (min(g), len(g)) for g in groups.values() for v in g}
    assert got == want


def test_number_rows_is_dense_and_ordered(spark):
    df = spark.range(0, 500).select((F.col("id") * 7 % 500).alias("k"))
    out = number_rows(df, ["k"], "n", start=10, num_partitions=6).collect()
    assert sorted((r.k, r.n) for r in out) == [(k, k + 10) for k in range(500)]


def test_upsert_and_store_replay(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    old = spark.createDataFrame([(1, "a"), (2, "b")], "id long, v string")
    new = spark.createDataFrame([(2, "B"), (3, "c")], "id long, v string")
    store.write("t", old)
    first = {r.id: r.v for r in store.write("t", upsert(store.read("t"), new)).collect()}
    again = {r.id: r.v for r in store.write("t", upsert(store.read("t"), new)).collect()}
    assert first == again == {1: "a", 2: "B", 3: "c"}
    reopened = TableStore(spark, str(tmp_path / "store"))
    assert {r.id: r.v for r in reopened.read("t").collect()} == first


def test_components_of_a_long_chain_with_descending_ids(spark):
    order = [1, *range(251, 1, -1)]
    edges = spark.createDataFrame(list(zip(order, order[1:])), "a long, b long")
    vertices = spark.createDataFrame([(i,) for i in [*order, 900]], "id long")
    groups = {r["id"]: r["group_id"] for r in connected_components(vertices, edges).collect()}
    assert groups == {**{i: 1 for i in order}, 900: 900}
