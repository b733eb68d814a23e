"""The lenient parser against a plain-Python reading of the same rules."""

from __future__ import annotations

import re
from decimal import ROUND_DOWN, ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerline.functions import coerce

NUMBER = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")


def expected(text):
    if text is None:
        return 0, Decimal("0.00")
    stripped = text.strip(" ")
    if not NUMBER.fullmatch(stripped):
        return 0, Decimal("0.00")
    value = Decimal(stripped)
    return int(value.to_integral_value(rounding=ROUND_DOWN)), value.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


def _in_range(text):
    if text is None or not NUMBER.fullmatch(text.strip(" ")):
        return True
    value = Decimal(text.strip(" "))
    return abs(value) < Decimal("2147483647") and abs(value) < Decimal("1e15")


digits = st.text(alphabet="0123456789", min_size=1, max_size=6)
numbers = st.builds(
    lambda sign, whole, frac, exp, pad_l, pad_r: f"{pad_l}{sign}{whole}{frac}{exp}{pad_r}",
    st.sampled_from(["", "+", "-"]),
    digits,
    st.one_of(st.just(""), st.just("."), st.builds(lambda d: "." + d, digits)),
    st.one_of(st.just(""), st.builds(lambda e, s, d: f"{e}{s}{d}", st.sampled_from("eE"), st.sampled_from(["", "+", "-"]), st.sampled_from(["0", "1", "2", "3"]))),
    st.sampled_from(["", " ", "  "]),
    st.sampled_from(["", " "]),
)
junk = st.one_of(
    st.none(),
    st.sampled_from(["", " ", "abc", "NaN", "inf", "-inf", "1,000", "n/a", "1d", "\t7", "7\t", "1e", ".", "+", "--1", "0x10"]),
    st.text(alphabet="0123456789.,eE+- abc", max_size=8),
)


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.one_of(numbers, junk), min_size=200, max_size=400))
def test_parser_matches_python_reading(spark, texts):
    # numbers too large for int or decimal(18,2) fail the job; they are tested elsewhere
    texts = [t for t in texts if _in_range(t)]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = df.select("i", coerce.parse_int(F.col("t")).alias("n"), coerce.parse_money(F.col("t")).alias("m")).collect()
    for row in got:
        want_int, want_money = expected(texts[row["i"]])
        assert (row["n"], row["m"]) == (want_int, want_money), texts[row["i"]]
