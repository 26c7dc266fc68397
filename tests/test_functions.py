import math
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from bandledger.functions import grid, labels, numbers, periods, ping
from bandledger.functions.periods import Quarter
from tests.building import frame


def evaluate(spark, data_type, values, expression):
    df = frame(spark, f"v {data_type}", [(value,) for value in values])
    return [result for (result,) in df.select(expression).collect()]


def test_round_half_even_matches_numpy(spark):
    values = [thousandths / 1000 for thousandths in range(-3000, 3000)]
    assert evaluate(spark, "double", values, numbers.round_half_even("v", 2)) == list(
        np.round(values, 2)
    )


def test_rounding_normalizes_negative_zero(spark):
    (zero,) = evaluate(spark, "double", [-0.01], numbers.round_half_even("v", 1))
    assert math.copysign(1, zero) == 1


def test_percent_change_from_zero_or_null_is_null(spark):
    change = numbers.percent_change(F.lit(150.0), "v")
    assert evaluate(spark, "double", [100.0, 0.0, None], change) == [50.0, None, None]


def test_non_finite_values_become_null(spark):
    values = [1.5, math.inf, -math.inf, math.nan, None]
    assert evaluate(spark, "double", values, numbers.finite_or_null("v")) == [
        1.5,
        None,
        None,
        None,
        None,
    ]


def test_parses_only_plain_decimals(spark):
    valid_cases = {" 12.50 ": 12.5, "+3": 3.0, "-0.1": -0.1}
    invalid_inputs = [
        "",
        ".",
        "?",
        "1e5",
        "1,000",
        "5.",
        ".5",
        "NaN",
        "7d",
        "1\n",
        "٣",
        None,
    ]
    cases = valid_cases | dict.fromkeys(invalid_inputs)
    assert evaluate(spark, "string", cases, numbers.parse_plain_decimal("v")) == list(
        cases.values()
    )


def test_dollar_sums_do_not_depend_on_order(spark):
    df = frame(spark, "v double", [(1e15,), (0.01,), (-1e15,), (None,)])
    assert df.agg(numbers.sum_dollars("v")).first()[0] == 0.01
    assert df.filter("v IS NULL").agg(numbers.sum_dollars("v")).first()[0] == 0.0


def test_unknown_codes_fall_back_to_default(spark):
    actual = evaluate(spark, "int", [61, 99, None], labels.technology_label("v"))
    assert actual == ["LEO Satellite", "Other", "Other"]
    label_or_code = labels.decode("v", {"S": "School"}, F.col("v"))
    assert evaluate(spark, "string", ["S", "s"], label_or_code) == ["School", "s"]


def test_deny_list_keeps_nulls(spark):
    actual = evaluate(spark, "string", ["GU", "TX", None], labels.not_in("v", ["GU"]))
    assert actual == [False, True, True]


def test_case_helpers(spark):
    assert evaluate(
        spark, "string", ["fIXED wifi", ""], labels.capitalize_first("v")
    ) == [
        "Fixed wifi",
        "",
    ]
    assert evaluate(spark, "string", ["ÇABLE Co"], labels.ascii_lower("v")) == [
        "Çable co"
    ]


def test_quarter_arithmetic_crosses_year_boundaries():
    assert Quarter.of(date(2027, 3, 31)).trailing(3) == [
        (2026, 3),
        (2026, 4),
        (2027, 1),
    ]
    assert str(Quarter.parse("2026-Q4").shifted(1)) == "2027-Q1"
    with pytest.raises(ValueError, match="2026-Q3"):
        Quarter.parse("2026-Q5")


def test_epoch_seconds_convert_to_utc_dates(spark):
    dates = evaluate(spark, "double", [86399.9, 86400.0, -0.5], periods.utc_date("v"))
    assert dates == [date(1970, 1, 1), date(1970, 1, 2), date(1969, 12, 31)]


def test_quadkey_decodes_to_column_and_row(spark):
    position = F.array(grid.quadkey_column("v"), grid.quadkey_row("v"))
    assert evaluate(spark, "string", ["213", "3" * 16], position) == [
        [3, 5],
        [65535, 65535],
    ]


# These ping transcripts are synthetic.
@pytest.mark.parametrize(
    ("transcript", "expected"),
    [
        (
            "time=10 ms\ntime=20.0 ms\ntime=30ms\n3 sent, 12.5% packet loss",
            [20.0, 10.0, 12.5],
        ),
        ("time<1ms\r\nLost = 3 (75% loss)", [1.0, 0.0, 75.0]),
        ("5% packet loss and later (50%loss)", [None, None, 50.0]),
        (
            "time=1.2.3 ms time=4 ms Time=9 ms time=8 s 1.2.3% packet loss",
            [4.0, 0.0, None],
        ),
        (
            "Svör frå fe80::1%en0: time=3 ms\n% packet loss\né7% packet loss",
            [3.0, 0.0, 7.0],
        ),
        ("Request timed out.", [None, None, None]),
        (None, [None, None, None]),
    ],
)
def test_extracts_metrics_from_ping_transcripts(spark, transcript, expected):
    reply_times = ping.extract_reply_times("v")
    mean_latency = ping.mean_latency(reply_times)
    packet_loss = ping.extract_packet_loss(ping.trim_before_first_percentage("v"))
    metrics = F.array(mean_latency, ping.jitter(reply_times, mean_latency), packet_loss)
    assert evaluate(spark, "string", [transcript], metrics) == [expected]
