"""Exact rounding helpers: ties, signs, and the wide path for huge totals."""

from decimal import Decimal

from pyspark.sql import functions as F

from stationflow.functions.rounding import mean_places, ratio_pct, round_ratio
from stationflow.functions.station import occupancy_rate


def test_round_ratio_ties_and_signs(spark):
    rows = [(3, 2), (-3, 2), (5, 2), (1, 3), (2, 3), (-2, 3), (7, 0), (2 ** 62, 2 ** 61 + 1), (0, 5)]
    df = spark.createDataFrame(rows, "n long, d long")
    got = [r[0] for r in df.select(round_ratio(F.col("n"), F.col("d"))).collect()]
    assert got == [2.0, -2.0, 3.0, 0.0, 1.0, -1.0, None, 2.0, 0.0]


def test_mean_places_matches_decimal_arithmetic(spark):
    pairs = [(201, 200), (1, 8), (3, 8), (26, 3), (2 ** 61 + 5, 2 ** 50)]
    df = spark.createDataFrame(pairs, "s long, n long")
    got = [r[0] for r in df.select(mean_places(F.col("s"), F.col("n"), 2, 15)).collect()]
    want = [(Decimal(s) / Decimal(n)).quantize(Decimal("0.01"), rounding="ROUND_HALF_UP") for s, n in pairs]
    assert got == want


def test_ratio_pct(spark):
    df = spark.createDataFrame([(1, 1440), (1, 8), (0, 0)], "a long, b long")
    assert [r[0] for r in df.select(ratio_pct(F.col("a"), F.col("b"))).collect()] == [
        Decimal("0.1"), Decimal("12.5"), None]


def test_occupancy_rate_half_even(spark):
    df = spark.createDataFrame([(1, 32), (3, 32), (12, 10), (0, 0), (5, 7)], "b int, c int")
    got = [r[0] for r in df.select(occupancy_rate(F.col("b"), F.col("c"))).collect()]
    assert got == [Decimal("0.0312"), Decimal("0.0938"), Decimal("1.2000"), None, Decimal("0.7143")]
