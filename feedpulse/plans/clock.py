"""Which ``as_of`` a run uses when the caller gives none.

Order: the explicit argument, then the session setting ``feedpulse.as_of``, then
:data:`DEFAULT_AS_OF`, a fixed clock inside the month the sample logs cover (a run on
the real wall clock of a replayed log would select no rows).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from feedpulse.functions.timeframe import parse_as_of

DEFAULT_AS_OF = "2025-03-28 11:37:00"
DEFAULT_REPLAY_DAY = "2025-03-27"
AS_OF_SETTING = "feedpulse.as_of"


def resolve_as_of(spark: SparkSession, as_of=None) -> dt.datetime:
    if as_of is None:
        as_of = spark.conf.get(AS_OF_SETTING, None) or DEFAULT_AS_OF
    return parse_as_of(as_of)
