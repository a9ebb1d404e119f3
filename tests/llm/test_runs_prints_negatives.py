"""Periodic runs, fingerprints and hard negatives against brute force, on small rows made
up for the tests."""

import itertools
import math
import random

import numpy as np
import pytest

from goldmeld.llm.fingerprints import fingerprint_groups, likeness, with_fingerprints
from goldmeld.llm.hard_negatives import hard_negatives, strassen
from goldmeld.llm.periodic_runs import periodic_runs, text_runs


def all_runs(words, least=12):
    """Every run, by comparing the text with itself at every lag."""
    found = {}
    for lag in range(1, len(words) // 2 + 1):
        same = [a == b for a, b in zip(words, words[lag:])]
        at = 0
        for equal, group in itertools.groupby(same):
            end = at + len(list(group))
            if equal and end + lag - at >= max(least, 2 * lag):
                found.setdefault((at, end + lag), lag)
            at = end
    return sorted((start, end - start, lag) for (start, end), lag in found.items())


def nested(rng, depth, letters):
    """Repeats within repeats, each possibly cut short."""
    if depth == 0:
        return rng.choices(letters, k=rng.randint(1, 8))
    words = []
    for _ in range(rng.randint(1, 3)):
        part = nested(rng, depth - 1, letters) * rng.choice([1, 2, 3, rng.randint(1, 40)])
        words += part[: rng.randint(max(1, len(part) - 5), len(part))]
    return words[:700]


def test_all_runs_of_repetitive_texts_are_found():
    rng = random.Random(3)
    texts = [nested(rng, rng.randint(0, 4), [b"a", b"b", b"c", b"d", b"e"][: rng.randint(1, 5)]) for _ in range(60)]
    texts += [[b"a", b"b"] * 80 + [b"a"] + [b"a", b"b"] * 80, [], [b"a"]]
    long_periods = 0
    for words, runs in zip(texts, text_runs(texts)):
        expected = all_runs(words)
        assert [(s, e - s, q) for s, e, q in runs.tolist()] == expected
        long_periods += sum(q >= 64 for _, _, q in expected)
    assert long_periods > 50


def test_periodic_runs_of_odd_rows(spark):
    passage = " ".join(f"w{i}" for i in range(100))
    rows = [(1, f"one {passage}\n{passage} \t{passage} w0 end"), (2, None), (3, ""), (4, " \n "), (4, "a b"), (None, "x " * 12)]
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, runs string")
    got = sorted((r["doc_id"] or 0, [tuple(x) for x in r["runs"]], r["collapsed"]) for r in periodic_runs(docs).collect())
    assert got == [
        (0, [(0, 12, 1)], "x"),
        (1, [(1, 301, 100)], f"one {passage} end"),
        (2, [], ""), (3, [], ""), (4, [], ""), (4, [], "a b"),
    ]
    assert periodic_runs(docs.limit(0)).collect() == []


def test_fingerprints_of_equal_edited_and_other_texts(spark):
    rng = random.Random(5)
    one, other = (" ".join(f"{c}{rng.randint(0, 400)}" for _ in range(300)) for c in "ab")
    rows = [(1, one), (2, one.upper().replace(" ", "\n ")), (3, one[:1200] + other[:400]), (4, other), (5, None), (6, ""), (7, "word")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    prints = with_fingerprints(docs, {"text": "fingerprint"})
    by = {r["doc_id"]: r["fingerprint"] for r in prints.collect()}
    assert by[1] == by[2] and by[5] == by[6] == "0" * 32 and len(by[7]) == 32
    pairs = spark.createDataFrame([(by[a], by[b]) for a, b in ((1, 2), (1, 3), (1, 4))], "a string, b string")
    same, edited, far = (r[0] for r in pairs.select(likeness("a", "b")).collect())
    assert same == 1 and 0.6 < edited < 1 and 0.3 < far < 0.65
    assert with_fingerprints(docs.limit(0), {"text": "fingerprint"}).collect() == []
    with pytest.raises(ValueError):
        with_fingerprints(docs, {"text": "doc_id"})


@pytest.mark.parametrize("rows_at_once", [1 << 14, 20])
def test_groups_hold_every_fingerprint_within_the_radius(spark, monkeypatch, rows_at_once):
    from goldmeld.llm import fingerprints

    monkeypatch.setattr(fingerprints, "_ROWS_AT_ONCE", rows_at_once)
    rng = random.Random(7)
    values = []
    for _ in range(12):
        value = rng.getrandbits(128)
        for _ in range(40):
            values.append(value)
            for bit in rng.sample(range(128), rng.choice([0, 2, 6, 7])):
                value ^= 1 << bit
    rng.shuffle(values)
    rows = [(i, f"{v:032x}") for i, v in enumerate(values)] + [(900, None), (None, f"{values[0]:032x}"), (None, "f" * 32)]
    got = fingerprint_groups(spark.createDataFrame(rows, "doc_id long, fingerprint string"))
    groups = {r["fingerprint"]: r["group_id"] for r in got.collect()}

    expected = {v: min(i for i, w in enumerate(values) if w == v) for v in set(values)}
    changed = True
    while changed:
        changed = False
        for a, b in itertools.combinations(expected, 2):
            if (a ^ b).bit_count() <= 6 and expected[a] != expected[b]:
                expected[a] = expected[b] = min(expected[a], expected[b])
                changed = True
    assert groups == {f"{v:032x}": g for v, g in expected.items()} | {"f" * 32: None}


def test_strassen_is_exact():
    rng = np.random.default_rng(1)
    for rows, inner, columns, size in ((65, 70, 129, 2**28), (33, 64, 40, 2**20), (200, 67, 91, 100), (1, 1, 1, 9), (40, 0, 40, 9)):
        a, b = rng.integers(-size, size, (rows, inner)), rng.integers(-size, size, (inner, columns))
        assert (strassen(a, b) == a @ b).all()


def test_hard_negatives_against_all_scores(spark):
    rng = random.Random(11)
    # Few different values, so that many scores are ties; one label has most rows.
    rows = [(i, [rng.choice([-0.5, 0.0, 0.25, 0.5, 1.0]) for _ in range(rng.choice([3, 5, 5, 5]))], rng.choice([1, 1, 1, 2, 3])) for i in range(180)]
    rows += [(500, None, 1), (505, [0.5] * 5, None), (510, [0.5, None], 2), (515, [math.nan], 2), (520, [math.inf], 3), (None, [1.0], 1), (525, [], 1)]
    table = spark.createDataFrame([(*r, 0) for r in rows], "vec_id long, embedding array<double>, label int, rank int")
    got = hard_negatives(table, "vec_id % 5 = 0", tile_rows=50)
    assert got.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]

    whole = {i: ([math.floor(256 * x) for x in v], label) for i, v, label in rows[:180] + rows[-1:]}
    expected = []
    for anchor in (i for i in whole if i % 5 == 0):
        vector, label = whole[anchor]
        scores = sorted((-sum(a * b for a, b in zip(vector, v)), i) for i, (v, _) in whole.items())
        for s, positive in [(s, i) for s, i in scores if whole[i][1] == label and i != anchor][:5]:
            fits = [(t, i) for t, i in scores if whole[i][1] != label and -50 * s <= -100 * t <= -95 * s][:3]
            expected += [(anchor, positive, rank, i, -s, -t) for rank, (t, i) in enumerate(fits, 1)]
    assert sorted(tuple(r) for r in got.collect()) == sorted(expected)
    assert hard_negatives(table.limit(0), "vec_id % 5 = 0").collect() == []
    assert hard_negatives(table, "vec_id < 0").collect() == []
