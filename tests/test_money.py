"""Money texts, checked against Python's exact decimals."""

from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Decimal

from tallyspark.functions.money import cents_of_text, percent_tenths_text


def test_cents_round_from_all_digits(spark):
    texts = [
        "0.0149999999999999999999", "0.015", "0.025", "0.0250000000000000000000001", "-0.015", "-0.005", "1e-2", "5e-3",
        "5.0000001e-3", "5e-4", "1.005E2", "+7", ".5", "12.", "123456789012345.675", "1e15", "00012.345", "0e99", "1e-400",
    ]
    got = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "t string").select(cents_of_text("t")).collect()]
    assert got == [Decimal(t).quantize(Decimal("0.01"), ROUND_HALF_EVEN) for t in texts]
    large = spark.createDataFrame([("1e17",), ("1e999999999999",), (None,)], "t string")
    assert [r[0] for r in large.select(cents_of_text("t")).collect()] == [None] * 3


def test_shares_of_negative_amounts(spark):
    pairs = [("-1.50", "100.00"), ("1.50", "-100.00"), ("-0.01", "100.00"), ("5.55", "100.00"), ("-5.55", "-100.00"), ("-250.00", "100.00")]
    rows = [(Decimal(p), Decimal(t)) for p, t in pairs] + [(Decimal("1.00"), Decimal("0.00"))]
    got = [r[0] for r in spark.createDataFrame(rows, "p decimal(18,2), t decimal(18,2)").select(percent_tenths_text("p", "t")).collect()]
    assert got[:-1] == [f"{(100 * p / t).quantize(Decimal('0.1'), ROUND_HALF_UP) + 0}%" for p, t in rows[:-1]]
    assert got[-1] is None
