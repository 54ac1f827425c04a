"""Hand-worked verdicts: multipliers, strict fences, asymmetric deviation, rounded CTR fences."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from feedpulse.functions.columns import round_half_even
from feedpulse.operators import anomaly

RAMP = [100, 102, 104, 106, 108, 110, 112, 114]
RATIO = [0.20, 0.20, 0.21, 0.21, 0.21, 0.22, 0.22, 0.23]
SCHEMA = "metric string, ts timestamp_ntz, date date, hm string, value double"


def series(spark, metric, history, current):
    day0 = dt.date(2025, 1, 1)
    rows = []
    for i, v in enumerate(history):
        d = day0 + dt.timedelta(days=i)
        rows.append((metric, dt.datetime(d.year, d.month, d.day, 10, 0), d, "10:00", v))
    d = day0 + dt.timedelta(days=len(history))
    rows.append((metric, dt.datetime(d.year, d.month, d.day, 10, 0), d, "10:00", current))
    # an other-slot bucket on the current day must not enter the history
    rows.append((metric, dt.datetime(d.year, d.month, d.day, 9, 45), d, "09:45", 1.0e6))
    return spark.createDataFrame(rows, SCHEMA)


def judge(spark, metric, history, current):
    s = series(spark, metric, history, current)
    out = anomaly.judge_latest(s, anomaly.default_rules(spark)).collect()
    assert len(out) == 1
    return out[0]


@pytest.mark.parametrize(
    "metric, history, value, lower, upper, direction, deviation",
    [
        ("feed_users", RAMP, 85.0, 82.5, 131.5, "ok", None),
        ("views", RAMP, 85.0, 86.0, 131.5, "low", 0.21),
        ("views", RAMP, 86.0, 86.0, 131.5, "ok", None),
        ("feed_users", RAMP, 214.0, 82.5, 131.5, "high", 0.5),
        ("messages", [5.0] * 8, 6.0, 5.0, 5.0, "high", 0.17),
        ("messages", [], 6.0, None, None, "ok", None),
        ("ctr", RATIO, 0.26, 0.17, 0.26, "ok", None),
        ("ctr", RATIO, None, 0.17, 0.26, "ok", None),
    ],
)
def test_verdicts(spark, metric, history, value, lower, upper, direction, deviation):
    v = judge(spark, metric, [float(x) for x in history], value)
    assert v.lower == pytest.approx(lower) if lower is not None else v.lower is None
    assert v.upper == pytest.approx(upper) if upper is not None else v.upper is None
    assert v.direction == direction
    assert v.is_anomaly == (direction != "ok")
    assert v.deviation == deviation
    assert v.n_history == len(history)


def test_ramp_quartiles(spark):
    v = judge(spark, "feed_users", [float(x) for x in RAMP], 85.0)
    assert (v.q1, v.median, v.q3) == (103.5, 107.0, 110.5)


def test_ratio_quartiles(spark):
    v = judge(spark, "ctr", RATIO, 0.26)
    assert v.q1 == pytest.approx(0.2075) and v.median == pytest.approx(0.21) and v.q3 == pytest.approx(0.22)


def test_min_history_silences_short_histories(spark):
    s = series(spark, "messages", [5.0] * 2, 60.0)
    loud = anomaly.judge_latest(s, anomaly.default_rules(spark)).first()
    quiet = anomaly.judge_latest(s, anomaly.default_rules(spark), min_history=3).first()
    assert loud.direction == "high"
    assert quiet.direction == "ok" and quiet.lower is None and quiet.q1 == 5.0 and quiet.deviation is None


def test_every_bucket_uses_calendar_days(spark):
    # history on days 1..8 at 10:00, then a gap of ten days: the later bucket has no history
    rows = [("messages", dt.datetime(2025, 1, d, 10), dt.date(2025, 1, d), "10:00", 5.0) for d in range(1, 9)]
    rows.append(("messages", dt.datetime(2025, 1, 19, 10), dt.date(2025, 1, 19), "10:00", 50.0))
    rows.append(("messages", dt.datetime(2025, 1, 9, 10), dt.date(2025, 1, 9), "10:00", 6.0))
    out = {r.ts.day: r for r in anomaly.judge_every_bucket(spark.createDataFrame(rows, SCHEMA), anomaly.default_rules(spark)).collect()}
    assert out[9].direction == "high" and out[9].n_history == 8 and out[9].deviation == 0.17
    assert out[19].n_history == 0 and out[19].direction == "ok"
    assert out[1].n_history == 0


@pytest.mark.parametrize("x, expected", [(0.125, 0.12), (0.545, 0.55), (0.575, 0.57), (-0.001, 0.0), (2.675, 2.68), (0.135, 0.14)])
def test_round_half_even_ties(spark, x, expected):
    got = spark.range(1).select(round_half_even(F.lit(x), 2).alias("r")).first().r
    assert got == expected
    assert str(got) != "-0.0"
