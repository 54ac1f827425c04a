"""The interquartile anomaly detector.

A bucket's value is judged against the values of the same metric at the same time of
day (``hm``) on earlier days:

* quartiles ``q1, median, q3``: linear interpolation at position ``p * (n - 1)`` of the
  sorted history (Spark's exact ``percentile``), NULL when the history is empty;
* fences ``lower = q1 - k_low * (q3 - q1)`` and ``upper = q3 + k_high * (q3 - q1)``,
  not clamped at 0. With ``fence_digits`` set, history values are snapped to that
  decimal grid, the fences are computed in those units (where the arithmetic on
  quartiles is exact), rounded half to even and divided last;
* ``direction`` is ``low`` when ``value < lower``, ``high`` when ``value > upper``
  (both strict), else ``ok`` (NULL value or fences included);
* ``deviation`` is ``|value / median - 1|`` when low and ``|median / value - 1|`` when
  high, rounded to 2 places; NULL otherwise.

Rules (multipliers, rounding, labels, links) are rows of a small rule table, joined by
broadcast; its size is the number of monitored metrics.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedpulse.sources.schemas import VERDICT_COLUMNS

QUARTILES = (0.25, 0.5, 0.75)
HISTORY_DAYS = 8

# Multipliers of the six monitored metrics (k_low, k_high) and the decimal places the
# CTR fences are rounded to; views and likes use a lower multiplier of 2.5.
DEFAULT_RULES = (
    ("feed_users", "Feed active users", "feed", 3.0, 3.0, None),
    ("message_users", "Messenger active users", "message", 3.0, 3.0, None),
    ("views", "Feed views", "feed", 2.5, 3.0, None),
    ("likes", "Feed likes", "feed", 2.5, 3.0, None),
    ("ctr", "Feed like-to-view ratio", "feed", 3.0, 3.0, 2),
    ("messages", "Messages sent", "message", 3.0, 3.0, None),
)
RULE_FIELDS = "metric string, label string, source_log string, k_low double, k_high double, fence_digits int"


def default_rules(spark, metrics=None) -> DataFrame:
    """The built-in rule rows, optionally restricted to ``metrics``."""
    rows = [r for r in DEFAULT_RULES if metrics is None or r[0] in metrics]
    return spark.createDataFrame(rows, RULE_FIELDS)


def history_stats(value: str) -> dict[str, Column]:
    """Aggregates of a history given as a SQL expression: count, raw quartiles, and
    quartiles on the ``10^fence_digits`` grid (values on the grid snapped to it).

    Plain aggregate functions, usable in ``groupBy().agg`` and over a window frame.
    """
    qs = "array(" + ", ".join(str(q) for q in QUARTILES) + ")"
    scaled = f"({value}) * pow(10.0, CAST(coalesce(fence_digits, 0) AS DOUBLE))"
    snapped = f"CASE WHEN abs({scaled} - rint({scaled})) < 1e-6 THEN rint({scaled}) ELSE {scaled} END"
    return {
        "n_history": F.expr(f"count({value})"),
        "qs": F.expr(f"percentile({value}, {qs})"),
        "qs_scaled": F.expr(f"percentile({snapped}, {qs})"),
    }


def verdict(df: DataFrame, *, min_history: int = 1) -> DataFrame:
    """Turn ``metric, ts, value, n_history, qs, qs_scaled, k_low, k_high, fence_digits``
    (plus any extra columns) into verdict columns.

    ``qs`` holds the raw quartiles and ``qs_scaled`` those of the history on the
    ``10^fence_digits`` grid; written as SQL expressions, three projections in all.
    """
    scale = "pow(10.0, CAST(fence_digits AS DOUBLE))"
    lower = (
        f"CASE WHEN n_history < {int(min_history)} THEN NULL "
        "WHEN fence_digits IS NULL THEN qs[0] - k_low * (qs[2] - qs[0]) "
        f"ELSE rint(qs_scaled[0] - k_low * (qs_scaled[2] - qs_scaled[0])) / {scale} + 0.0 END"
    )
    upper = (
        f"CASE WHEN n_history < {int(min_history)} THEN NULL "
        "WHEN fence_digits IS NULL THEN qs[2] + k_high * (qs[2] - qs[0]) "
        f"ELSE rint(qs_scaled[2] + k_high * (qs_scaled[2] - qs_scaled[0])) / {scale} + 0.0 END"
    )
    fenced = df.selectExpr("*", "qs[0] AS q1", "qs[1] AS median", "qs[2] AS q3", f"{lower} AS lower", f"{upper} AS upper")
    flagged = fenced.selectExpr(
        "*", "CASE WHEN value < lower THEN 'low' WHEN value > upper THEN 'high' ELSE 'ok' END AS direction"
    )
    return flagged.selectExpr(
        "*",
        "direction <> 'ok' AS is_anomaly",
        "CASE direction"
        " WHEN 'low' THEN rint(abs(try_divide(value, median) - 1.0) * 100.0) / 100.0 + 0.0"
        " WHEN 'high' THEN rint(abs(try_divide(median, value) - 1.0) * 100.0) / 100.0 + 0.0"
        " END AS deviation",
    )


def _with_rules(series: DataFrame, rules: DataFrame) -> DataFrame:
    r = rules.select("metric", "k_low", "k_high", "fence_digits")
    return series.join(F.broadcast(r), "metric")


def judge_current(
    current: DataFrame,
    series: DataFrame,
    rules: DataFrame,
    keys: tuple[str, ...] = ("metric",),
    *,
    min_history: int = 1,
) -> DataFrame:
    """Verdicts for given current buckets against earlier same-slot buckets of ``series``.

    ``current`` has ``keys`` (which include ``metric``), ``cur_ts``, ``cur_hm`` and
    ``value``, and optionally ``frame_start``: history rows must then be at or after
    it. History rows are the non-NULL values of the same metric and slot before
    ``cur_ts``. Output: verdict columns plus the extra ``keys``.
    """
    current = _with_rules(current, rules)
    probe = [*keys, "cur_ts", "cur_hm", "fence_digits"] + (["frame_start"] if "frame_start" in current.columns else [])
    cond = (F.col("hm") == F.col("cur_hm")) & (F.col("ts") < F.col("cur_ts")) & F.col("value").isNotNull()
    if "frame_start" in current.columns:
        cond = cond & (F.col("ts") >= F.col("frame_start"))
    history = series.select("metric", "ts", "hm", "value").join(current.select(*probe), "metric").where(cond)
    aggs = history_stats("value")
    stats = history.groupBy(*keys).agg(*[f.alias(name) for name, f in aggs.items()])
    joined = current.join(stats, list(keys), "left").withColumn(
        "n_history", F.coalesce("n_history", F.lit(0)).cast("long")
    )
    extra = [k for k in keys if k not in VERDICT_COLUMNS]
    return verdict(joined.withColumnRenamed("cur_ts", "ts"), min_history=min_history).select(*VERDICT_COLUMNS, *extra)


def judge_latest(series: DataFrame, rules: DataFrame, *, keys: tuple[str, ...] = ("metric",), min_history: int = 1) -> DataFrame:
    """Verdict on each metric's latest bucket against its earlier same-slot buckets.

    ``series`` is long ``(metric, ts, date, hm, value)`` already cut to the lookback.
    The latest bucket is the series' own last row, even when older than the last
    closed bucket; a metric whose series is empty yields no row.

    One pass over the series: a window per metric (its lookback buckets, at most
    ``days * 96`` rows) marks the latest bucket, and an aggregate on the same
    partitioning takes the current value and the quartiles of the marked history.

    With further ``keys`` (besides ``metric``) the series holds several runs, each judged on
    its own rows; the extra keys follow the verdict columns.
    """
    framed = _with_rules(series, rules).selectExpr(
        "*", "max_by(named_struct('ts', ts, 'hm', hm, 'value', value), ts)"
        f" OVER (PARTITION BY {', '.join(keys)}) AS cur",
    )
    aggs = history_stats("CASE WHEN hm = cur.hm AND ts < cur.ts THEN value END")
    extra = [k for k in keys if k != "metric"]
    judged = framed.groupBy(*keys).agg(
        F.expr("first(cur) AS cur"),
        F.expr("first(k_low) AS k_low"),
        F.expr("first(k_high) AS k_high"),
        F.expr("first(fence_digits) AS fence_digits"),
        *[f.alias(name) for name, f in aggs.items()],
    )
    judged = judged.selectExpr(
        "metric", "cur.ts AS ts", "cur.value AS value", "k_low", "k_high", "fence_digits",
        "CAST(n_history AS BIGINT) AS n_history", "qs", "qs_scaled", *extra,
    )
    return verdict(judged, min_history=min_history).select(*VERDICT_COLUMNS, *extra)


def every_bucket_history(series: DataFrame, rules: DataFrame, *, days: int = HISTORY_DAYS) -> DataFrame:
    """Each bucket with its rule and the statistics of the same slot on the ``days``
    preceding dates (``n_history``, ``qs``, ``qs_scaled``).

    A range frame over the calendar date (not a row frame) so gaps never reach further
    back. Each window partition is one metric and slot: about one row per day.
    """
    w = Window.partitionBy("metric", "hm").orderBy(F.unix_date("date")).rangeBetween(-days, -1)
    framed = _with_rules(series, rules)
    aggs = history_stats("value")
    return framed.select("*", *[f.over(w).alias(name) for name, f in aggs.items()])


def judge_every_bucket(series: DataFrame, rules: DataFrame, *, days: int = HISTORY_DAYS, min_history: int = 1) -> DataFrame:
    """Verdict on every bucket against the same slot on the ``days`` preceding dates."""
    with_history = every_bucket_history(series, rules, days=days)
    return verdict(with_history, min_history=min_history).select(*VERDICT_COLUMNS)


# Candidate IQR multipliers tried by the sweep (the same value for both fences).
SWEEP_MULTIPLIERS = (1.5, 2.0, 2.5, 3.0, 3.5, 4.0)


def multiplier_sweep(series: DataFrame, rules: DataFrame, multipliers=SWEEP_MULTIPLIERS) -> DataFrame:
    """Per metric and candidate multiplier ``k``: how many buckets the rule would flag.

    The history statistics are computed once; each bucket is then judged once per
    candidate (``k_low = k_high = k``, the rule's fence rounding kept).
    """
    ks = ", ".join(repr(float(k)) for k in multipliers)
    stats = every_bucket_history(series, rules).selectExpr("*", f"explode(array({ks})) AS k")
    judged = verdict(stats.withColumns({"k_low": F.col("k"), "k_high": F.col("k")}))
    return judged.groupBy("metric", "k").agg(
        F.expr("count(*) AS n_buckets"),
        F.expr("count_if(n_history > 0 AND value IS NOT NULL) AS n_judged"),
        F.expr("count_if(direction = 'low') AS n_low"),
        F.expr("count_if(direction = 'high') AS n_high"),
    ).selectExpr("*", "round(try_divide(n_low + n_high, n_judged), 4) AS flagged_share")


def slot_labels(minutes: int = 15) -> Column:
    """All ``HH:mm`` slot labels of a day, as an array column."""
    n = 24 * 60 // minutes
    return F.transform(
        F.sequence(F.lit(0), F.lit(n - 1)),
        lambda i: F.format_string("%02d:%02d", F.floor(i * minutes / 60).cast("int"), ((i * minutes) % 60).cast("int")),
    )


def thresholds(history: DataFrame, rules: DataFrame, minutes: int = 15) -> DataFrame:
    """Fences of every rule's metric for each slot, from the ``history`` series rows.

    The slot grid comes from exploding the rule rows (metrics x slots), so it is as
    large as the rule table times the slots per day.
    """
    r = rules.select("metric", "k_low", "k_high", "fence_digits")
    slots = r.select("*", F.explode(slot_labels(minutes)).alias("hm"))
    aggs = history_stats("value")
    stats = (
        history.join(F.broadcast(r.select("metric", "fence_digits")), "metric")
        .groupBy("metric", "hm")
        .agg(*[f.alias(name) for name, f in aggs.items()])
    )
    joined = slots.join(stats, ["metric", "hm"], "left").withColumns(
        {"n_history": F.coalesce("n_history", F.lit(0)).cast("long"), "value": F.lit(None).cast("double")}
    )
    return verdict(joined).select("metric", "hm", "n_history", "q1", "median", "q3", "lower", "upper")
