"""Column builders: numbering plan, technology aliases, pricing formulas."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cdrflow.functions import cost, is_valid_number, normalize_technology, plan_prefix, tier_band
from cdrflow.functions.numbers import number_pattern

# Phone numbers made up for the test.
VALID = [
    "212600000001",
    "212799999999",
    "33612345678",
    "34612345678",
    "966512345678",
    "971512345678",
    "12025550123",
    "79161234567",
    "393123456789",
    "447700900123",
    "819012345678",
    "4915112345678",
]
INVALID = [
    "",
    "inconnu",
    "+212600000001",
    "00212600000001",
    "21260000000",
    "2126000000011",
    "212500000000",
    "212600000001\n",
    "2126 0000001",
    "x7Kq2LmP0aZt",
    "3361234567",
    "86123456789",
    "２１２６００００００００",
]


def test_numbering_plan(spark):
    rows = [(v,) for v in VALID + INVALID] + [(None,)]
    df = spark.createDataFrame(rows, "n string").select("n", is_valid_number("n").alias("ok"))
    got = {r.n: r.ok for r in df.collect()}
    assert all(got[v] is True for v in VALID)
    assert all(got[v] is False for v in INVALID)
    assert got[None] is None


def test_pattern_ends_without_dollar():
    assert number_pattern().endswith("\\z")


def test_plan_prefix_longest_first(spark):
    df = spark.createDataFrame([("966512345678",), ("12025550123",), ("4915112345678",)], "n string")
    got = [r.p for r in df.select(plan_prefix("n").alias("p")).collect()]
    assert got == ["966", "1", "49"]


def test_technology_aliases_exact(spark):
    # odd spellings made up for the test: lower case, trailing space, full-width letter, empty
    values = ["LTE", "NR", "UMTS", "lte", "4g ", "4Ｇ", "", "2G", None]
    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = [r.t for r in df.select(normalize_technology(F.col("t")).alias("t")).collect()]
    assert got == ["4G", "5G", "3G", "lte", "4g ", "4Ｇ", "", "2G", None]


# Hand-computed pricing cases: (rate type, units, free, price, threshold, tier price, cost).
CASES = [
    ("flat", 150.0, 150, 0.008, None, None, 0.0),
    ("flat", 151.0, 150, 0.008, None, None, 0.008),
    ("flat", 600.0, 150, 0.008, None, None, 3.6),
    ("flat", 60.0, 0, 0.022, None, None, 1.32),
    ("flat", 60.0, 50, 0.015, None, None, 0.15),
    ("flat", 1.0, 75, 0.045, None, None, 0.0),
    ("flat", 750.9, 750, 0.018, None, None, 0.0162),
    ("flat", 1000.0, 500, 0.020, None, None, 10.0),
    ("tiered", 1200.0, 1200, 0.015, 1536, 0.050, 0.0),
    ("tiered", 1536.0, 1200, 0.015, 1536, 0.050, 5.04),
    ("tiered", 1536.5, 1200, 0.015, 1536, 0.050, 5.065),
    ("tiered", 2000.0, 1200, 0.015, 1536, 0.050, 28.24),
    ("tiered", 3000.0, 1500, 0.012, 2048, 0.045, 49.416),
    ("tiered", 4000.0, 2000, 0.012, 3072, 0.045, 54.624),
    ("tiered", 150.0, 100, 0.08, None, 0.12, None),
    ("tiered", 50.0, 100, 0.08, None, 0.12, 0.0),
    ("per_call", 10.0, 0, 0.1, None, None, None),
    (None, 10.0, 0, 0.1, None, None, None),
    ("flat", 10.0, None, 0.1, None, None, None),
]


def _priced(spark, rows):
    df = spark.createDataFrame(
        rows, "rt string, u double, f int, p double, t int, q double, expected double"
    )
    c = cost(F.col("rt"), F.col("u"), F.col("f"), F.col("p"), F.col("t"), F.col("q"))
    return df.select("*", c.alias("cost"), tier_band(F.col("u"), F.col("f"), F.col("t")).alias("band"))


def test_pricing_cases(spark):
    for r in _priced(spark, CASES).collect():
        if r.expected is None:
            assert r.cost is None, r
        else:
            assert r.cost == pytest.approx(r.expected, abs=1e-9), r


def test_tier_bands(spark):
    got = {(r.u, r.t): r.band for r in _priced(spark, CASES).where("rt = 'tiered'").collect()}
    assert got[(1200.0, 1536)] == "allowance"
    assert got[(1536.0, 1536)] == "first"
    assert got[(2000.0, 1536)] == "upper"
    assert got[(150.0, None)] == "unknown"


@settings(max_examples=25, deadline=None)
@given(
    f=st.integers(0, 3000),
    extra=st.integers(1, 3000),
    p=st.floats(0.001, 0.1),
    q=st.floats(0.001, 0.2),
    units=st.lists(st.floats(0, 10000, allow_nan=False), min_size=2, max_size=8),
)
def test_tiered_cost_properties(spark, f, extra, p, q, units):
    """Cost is non-negative, never falls as units rise, and is continuous at both boundaries."""
    t = f + extra
    points = sorted(set(units + [float(f), float(t), f + 1e-7, t + 1e-7]))
    rows = [("tiered", u, f, p, t, q, None) for u in points]
    costs = [r.cost for r in _priced(spark, rows).orderBy("u").collect()]
    assert all(c >= 0 for c in costs)
    assert all(b >= a - 1e-9 for a, b in zip(costs, costs[1:]))
    by_u = dict(zip(points, costs))
    assert abs(by_u[f + 1e-7] - by_u[float(f)]) < 1e-4
    assert abs(by_u[t + 1e-7] - by_u[float(t)]) < 1e-4


def test_session_settings_size_the_shuffle():
    from cdrflow.session import PARTITION_BYTES, SCALE_CONF, shuffle_partitions

    assert shuffle_partitions(0) == 8
    assert shuffle_partitions(100 * 1024**4) == (100 * 1024**4) // PARTITION_BYTES
    assert SCALE_CONF["spark.sql.adaptive.skewJoin.enabled"] == "true"
    assert SCALE_CONF["spark.sql.session.timeZone"] == "UTC"


def test_region_key_merges_spelling_variants(spark):
    from cdrflow.functions import region_key

    # made-up region names: composed and decomposed accents, edge white space, case
    values = ["R\u00e9gion Nord", "Re\u0301gion Nord ", "\tR\u00c9GION NORD\n", None, "R\u00e9gion Sud"]
    df = spark.createDataFrame([(v,) for v in values], "r string")
    got = [r.k for r in df.select(region_key(F.col("r")).alias("k")).collect()]
    assert got[:3] == ["r\u00e9gion nord"] * 3
    assert got[3] is None and got[4] == "r\u00e9gion sud"
