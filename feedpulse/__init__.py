"""feedpulse: product analytics for a social app's feed and messenger logs, on Spark.

The package turns two raw event logs (``feed_actions`` and ``message_actions``) and a
rule table (``alert_rules``) into daily KPIs, per-user activity, dimension slices and
15-minute anomaly verdicts. Every operator is a DataFrame transformation built from
Spark's own functions; only :mod:`feedpulse.sources` and the jobs in
:mod:`feedpulse.plans` and :mod:`feedpulse.streaming` do I/O.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
