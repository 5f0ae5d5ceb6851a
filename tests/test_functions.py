"""Column expressions on small hand-built rows, including odd ones."""

import datetime as dt
from decimal import ROUND_HALF_EVEN, Context, Decimal

from pyspark.sql import functions as F

from reclaim.functions.address import last_non_blank, line_state
from reclaim.functions.codes import client_owned, email_bounce, electronic_delivery, normalize_status, strip
from reclaim.functions.time import day_start_minus
from reclaim.plans.holdings import market_value

UTC = dt.timezone.utc


def test_normalize_status(spark):
    df = spark.createDataFrame([(" 05 ",), ("04",), ("4.0",), ("+4",), ("A1",), ("",), (None,), ("05\n",),
                                ("1234567890",), ("\t4",)], "s string")
    got = [r[0] for r in df.select(normalize_status("s")).collect()]
    assert got == [5, 4, None, None, None, None, None, None, None, None]


def test_strip_only_spaces(spark):
    df = spark.createDataFrame([(" a\t ",), ("  ",), (None,)], "s string")
    assert [r[0] for r in df.select(strip("s")).collect()] == ["a\t", "", None]


def test_email_bounce(spark):
    rows = [("R", 4), (" U ", 9), ("X", 3), ("r", 5), ("A", 10), (None, 5), ("R", None)]
    df = spark.createDataFrame(rows, "s string, n int")
    assert [r[0] for r in df.select(email_bounce("s", "n")).collect()] == ["Y", "Y", "N", "N", "N", "N", "N"]


def test_electronic_delivery(spark):
    rows = [("YE", 1), (" YE", 239), ("AN", 208), ("AN", 239), ("ye", 1), (None, 208), ("NO", 208)]
    df = spark.createDataFrame(rows, "m string, f int")
    got = [r[0] for r in df.select(electronic_delivery("m", "f")).collect()]
    assert got == [True, True, True, False, False, False, False]


def test_client_owned_bounds(spark):
    rows = [("TA", None), ("VBA", "09999999"), ("VBA", "10000000"), ("VBS", "89999999"), ("VBA", "90000000"),
            ("VBA", "1234ABCD"), ("VBA", None), ("VBS", "")]
    df = spark.createDataFrame(rows, "t string, b string")
    got = [r[0] for r in df.select(client_owned("t", "b")).collect()]
    assert got == ["Y", "N", "Y", "Y", "N", "N", "N", "N"]


def test_market_value_rounds_half_even(spark):
    df = spark.createDataFrame(
        [(Decimal("1.00000000"), Decimal("1.34500000"), Decimal("1.00000000")),
         (Decimal("1.00000000"), Decimal("1.35500000"), Decimal("1.00000000")),
         (Decimal("2.00000000"), None, Decimal("1.00000000"))],
        "b decimal(20,8), i decimal(20,8), p decimal(20,8)")
    got = [r[0] for r in df.select(market_value(F.col("b"), F.col("i"), F.col("p"))).collect()]
    assert got == [Decimal("2.34"), Decimal("2.36"), None]


def test_market_value_is_rounded_once(spark):
    # Exact products just above, at and just below half a cent, odd and even cents, and large ones.
    rows = [("1.00000001", "0", "499999.00000001"), ("1", "0", "0.00500000"), ("1", "0", "0.01500000"), ("0.50000001", "0", "0.01000000"),
            ("0.49999999", "0", "0.01000000"), ("-1", "0", "0.01500000"), ("123456789.12345678", "1", "98765.43210987")]
    df = spark.createDataFrame([tuple(map(Decimal, r)) for r in rows], "b decimal(20,8), i decimal(20,8), p decimal(20,8)")
    got = [r[0] for r in df.select(market_value(F.col("b"), F.col("i"), F.col("p"))).collect()]
    exact = Context(prec=60)
    assert got == [exact.multiply(Decimal(b) + Decimal(i), Decimal(p)).quantize(Decimal("0.01"), ROUND_HALF_EVEN, exact) for b, i, p in rows]
    assert got[0] == Decimal("499999.01")


def test_window_start_is_utc_midnight(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 3, 1, 23, 30, tzinfo=UTC),), (None,)], "t timestamp")
    got = [r[0] for r in df.select(day_start_minus(F.col("t"), 30)).collect()]
    assert got == [dt.datetime(2024, 1, 31, 0, 0), None]


def test_last_line_state(spark):
    # Names and places are made up for the test.
    rows = [("TESSA QUILL", "UPPER FERNWICK OH 10203-4050", None),
            ("GLIMMERTON, NV 00112", "\t ", ""),
            ("GLIMMERTON NV 00112", "UNIT 7 B", None),
            ("D'ARLOW TX 54321 ", "   ", None),
            ("Mossbeck vt 20406", None, None),
            ("MOSSBECK VT 20406\nZ", None, None)]
    df = spark.createDataFrame(rows, "a string, b string, c string")
    line = last_non_blank([F.col("a"), F.col("b"), F.col("c")])
    got = [r[0] for r in df.select(line_state(line)).collect()]
    assert got == ["OH", "NV", None, "TX", None, None]
