"""Dimension slices of the user-day table: the load half of the daily ETL.

Each user-day row is expanded once per dimension (age, gender, OS) and the six
measures are summed per ``(dimension, metric, event_day)``: the same one-scan
``Expand`` plus one small exchange that grouping sets compile to. NULL dimension
values are left out per dimension only, and a sum over only NULLs is 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedpulse.functions.columns import GENDER_LABELS, iso_midnight_text
from feedpulse.sources.schemas import MEASURES

DIMENSIONS = ("age", "gender", "os")


def dimension_value(dimension: str, gender_labels: dict[int, str] | None = None) -> str:
    """SQL for the text a dimension's value is stored under in ``metric``."""
    if dimension != "gender":
        return f"CAST(`{dimension}` AS STRING)"
    labels = GENDER_LABELS if gender_labels is None else gender_labels
    cases = " ".join(f"WHEN {int(code)} THEN '{label}'" for code, label in labels.items())
    return f"CASE gender {cases} ELSE CAST(gender AS STRING) END" if cases else "CAST(gender AS STRING)"


def slices(
    activity: DataFrame,
    dimensions: tuple[str, ...] = DIMENSIONS,
    *,
    gender_labels: dict[int, str] | None = None,
) -> DataFrame:
    """``dimension, metric, event_day`` and the six summed measures, one row per value."""
    values = ", ".join(
        f"named_struct('dimension', '{d}', 'metric', {dimension_value(d, gender_labels)})" for d in dimensions
    )
    expanded = activity.selectExpr("event_day", *MEASURES, f"explode(array({values})) AS d").where(
        "d.metric IS NOT NULL"
    )
    return expanded.groupBy(F.col("d.dimension").alias("dimension"), F.col("d.metric").alias("metric"), "event_day").agg(
        *[F.expr(f"CAST(coalesce(sum({m}), 0) AS BIGINT) AS {m}") for m in MEASURES]
    )


def slice_by(activity: DataFrame, dimension: str, *, gender_labels: dict[int, str] | None = None) -> DataFrame:
    """One dimension's slice: ``metric, event_day`` and the six measures."""
    return slices(activity, (dimension,), gender_labels=gender_labels).drop("dimension")


def as_stored(sliced: DataFrame) -> DataFrame:
    """The slice table as the daily ETL stores it: no dimension, day as a midnight timestamp.

    Rows are sorted by day within each partition, so written files are ordered by day.
    """
    return sliced.select(
        "metric", F.col("event_day").cast("timestamp_ntz").alias("event_day"), *MEASURES
    ).sortWithinPartitions("event_day")


def as_iso_text(sliced: DataFrame) -> DataFrame:
    """The slice rows with ``event_day`` as ISO text ``YYYY-MM-DDT00:00:00``."""
    return sliced.select("metric", iso_midnight_text("event_day").alias("event_day"), *MEASURES)


def totals_check(activity: DataFrame, day, dimensions: tuple[str, ...] = DIMENSIONS) -> DataFrame:
    """Per dimension: measure totals over rows with a value, rows left out, and equality.

    One global aggregate over the user-day table, so it always yields one row per
    dimension, with zeros on an empty day.
    """
    aggs = []
    for d in dimensions:
        aggs += [f"CAST(coalesce(sum(CASE WHEN {d} IS NOT NULL THEN {m} END), 0) AS BIGINT) AS {d}__{m}" for m in MEASURES]
        aggs.append(f"count_if({d} IS NULL) AS {d}__dropped_rows")
    totals = activity.agg(*[F.expr(a) for a in aggs])
    equal = " AND ".join(f"{dimensions[0]}__{m} = {d}__{m}" for m in MEASURES for d in dimensions[1:]) or "true"
    rows = ", ".join(
        "named_struct('dimension', '{d}', {fields}, 'dropped_rows', {d}__dropped_rows)".format(
            d=d, fields=", ".join(f"'{m}', {d}__{m}" for m in MEASURES)
        )
        for d in dimensions
    )
    out = totals.selectExpr(f"explode(array({rows})) AS r", f"{equal} AS all_equal")
    return out.selectExpr(
        "r.dimension AS dimension",
        f"DATE '{day.isoformat()}' AS event_day",
        *[f"r.{m} AS {m}" for m in MEASURES],
        "r.dropped_rows AS dropped_rows",
        "all_equal",
    )
