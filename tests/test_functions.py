"""Column expressions on small literal inputs, including odd values."""

import datetime as dt

from pyspark.sql import functions as F

from goldmeld.functions import (
    cleanse_text,
    email_is_valid,
    parse_bool,
    parse_decimal,
    parse_int,
    parse_short_date,
    phone_is_valid,
    trigram_set,
)


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_cleansing_trims_then_collapses(spark):
    got = one_col(spark, ["  a \n b ", "   ", "\t", "\ta", None, "x\r\n\x0b\fy", "ÄÖ  é"], cleanse_text)
    assert got == ["a b", None, " ", " a", None, "x y", "ÄÖ é"]


def test_short_dates_use_an_explicit_pivot(spark):
    got = one_col(
        spark,
        ["3/12/51", "8/23/00", "12/31/24", "1/1/25", "2/29/00", "2/30/24", "13/45/88", "1985-07-14", "N/A", "01/05/88", "3/2/1995", None],
        lambda c: parse_short_date(c, 2024),
    )
    assert got == [
        dt.date(1951, 3, 12), dt.date(2000, 8, 23), dt.date(2024, 12, 31), dt.date(1925, 1, 1),
        dt.date(2000, 2, 29), None, None, None, None, dt.date(1988, 1, 5), None, None,
    ]


def test_numbers_and_flags(spark):
    assert one_col(spark, ["4", "-1", "2.0", "", "99999999999", None], parse_int) == [4, -1, None, None, None, None]
    got = one_col(spark, ["240", "148.5", "60.40", "1,234.50", "N/A", "-", "TBD", "-3.25", "123456789"], parse_decimal)
    assert [None if g is None else str(g) for g in got] == ["240.00", "148.50", "60.40", None, None, None, None, "-3.25", None]
    assert one_col(spark, ["True", "FALSE", "yes", "", None], parse_bool) == [True, False, None, None, None]


def test_email_pattern(spark):
    # Made-up addresses for the test.
    values = ["a@b.c|m", "a.example.com", "A@B.COM", "a@@b.com", "a@b.c", "a@b.com\n", "x_y%z+1@d-e.org"]
    assert one_col(spark, values, email_is_valid) == [True, False, True, False, False, False, True]


def test_phone_pattern(spark):
    values = ["+14155550100", "0211439077", "415-555-0100", "-1234", "+1", "12", "1234567890123456"]
    assert one_col(spark, values, phone_is_valid) == [True, False, False, False, False, True, False]


def _jaccard(a, b):
    sa, sb = set(a), set(b)
    return len(sa & sb), len(sa | sb)


def test_trigram_cases(spark):
    pairs = [
        ("Mary-Jane", "jane MARY", (10, 10)),
        ("Christopher", "Christopher J", (12, 14)),
        ("Michael", "Michael J", (8, 10)),
        ("Christopher", "Christophe", (10, 13)),
        ("Sara", "Sarah", (4, 7)),
        ("word", "two words", (4, 11)),
        ("---", "---", (0, 0)),
    ]
    sets = dict(
        zip(
            [v for p in pairs for v in p[:2]],
            one_col(spark, [v for p in pairs for v in p[:2]], trigram_set),
        )
    )
    for left, right, expected in pairs:
        assert _jaccard(sets[left], sets[right]) == expected


def test_decomposed_accent_splits_a_word(spark):
    (nfd,) = one_col(spark, ["Nöra"], trigram_set)
    assert set(nfd) == {"  n", " no", "no ", "  r", " ra", "ra "}
