"""Properties: parsers match the stated rule, and results do not depend on partitioning."""

import os
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from headway.functions.parse import parse_float, parse_int
from headway.plans import jobs
from tests.agreement import spark_rows

# Java's \s: space, tab, newline, vertical tab, form feed, carriage return.
WHITE = " \t\n\x0b\x0c\r"
INT_RULE = re.compile(r"[+-]?[0-9]+")
FLOAT_RULE = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)")


def expected_int(text):
    if text is None:
        return None
    core = text.strip(WHITE)
    if not INT_RULE.fullmatch(core):
        return None
    value = int(core)
    return value if -(2**31) <= value < 2**31 else None


def expected_float_ok(text):
    return text is not None and FLOAT_RULE.fullmatch(text.strip(WHITE)) is not None


texts = st.lists(
    st.one_of(
        st.none(),
        st.text(alphabet="0123456789+-. \tex", max_size=12),
        st.integers(min_value=-(2**33), max_value=2**33).map(str),
    ),
    min_size=1,
    max_size=60,
)


@settings(max_examples=25, deadline=None)
@given(texts)
def test_parse_int_follows_the_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(parse_int("v")).collect()]
    assert got == [expected_int(v) for v in values]


@settings(max_examples=25, deadline=None)
@given(texts)
def test_parse_float_accepts_exactly_decimal_numbers(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(parse_float("v")).collect()]
    assert [g is not None for g in got] == [expected_float_ok(v) for v in values]


def test_results_do_not_depend_on_partitioning(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    names = ["latest_updates", "next_arrivals_board", "surrogate_ids", "shape_runs", "answer_requests", "poll_gaps"]
    default = {n: spark_rows(getattr(jobs, n)(spark, base)) for n in names}
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for n in names:
            assert spark_rows(getattr(jobs, n)(spark, base)) == default[n], n
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        spark.conf.set("spark.sql.adaptive.enabled", "true")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
