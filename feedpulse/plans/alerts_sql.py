"""DuckDB statements of what the series and alert queries return (used to check them).

``$frame`` is a boolean condition on the raw ``time`` column. The detector fragments
state the verdict rule once: quartiles by linear interpolation, fences from the rule's
multipliers (computed on the rounding grid when ``fence_digits`` is set), strict
comparisons and the asymmetric deviation.
"""

from string import Template

LOOKBACK = "time >= TIMESTAMP '$lookback_start' AND time < TIMESTAMP '$open_bucket'"
WHOLE_LOGS = "TRUE"

_BUCKETS = """
fb AS (
  SELECT time_bucket(INTERVAL 15 MINUTE, time) AS ts,
         count(DISTINCT user_id) AS users,
         count(*) FILTER (WHERE action = 'view') AS view_rows,
         count(user_id) FILTER (WHERE action = 'view') AS views,
         count(*) FILTER (WHERE action = 'like') AS like_rows,
         count(user_id) FILTER (WHERE action = 'like') AS likes
  FROM feed_actions WHERE $frame GROUP BY 1
), mb AS (
  SELECT time_bucket(INTERVAL 15 MINUTE, time) AS ts, count(DISTINCT user_id) AS users, count(user_id) AS messages
  FROM message_actions WHERE $frame GROUP BY 1
), long AS (
  SELECT 'feed_users' AS metric, ts, CAST(users AS DOUBLE) AS value FROM fb
  UNION ALL SELECT 'views', ts, CAST(views AS DOUBLE) FROM fb WHERE view_rows > 0
  UNION ALL SELECT 'likes', ts, CAST(likes AS DOUBLE) FROM fb WHERE like_rows > 0
  UNION ALL SELECT 'ctr', ts, round_even(CAST(likes AS DOUBLE) * 100.0 / nullif(views, 0), 0) / 100.0 + 0.0 FROM fb
  UNION ALL SELECT 'message_users', ts, CAST(users AS DOUBLE) FROM mb
  UNION ALL SELECT 'messages', ts, CAST(messages AS DOUBLE) FROM mb
), series AS (
  SELECT metric, ts, CAST(ts AS DATE) AS date, strftime(ts, '%H:%M') AS hm, value FROM long
)
"""

_RULES = """
rules AS (SELECT metric, label, k_low, k_high, fence_digits, chart_urls, dashboard_url, channel FROM alert_rules)
"""

_SCALED = (
    "CASE WHEN abs(h.value * pow(10, coalesce(r.fence_digits, 0)) - round_even(h.value * pow(10, coalesce(r.fence_digits, 0)), 0)) < 1e-6"
    " THEN round_even(h.value * pow(10, coalesce(r.fence_digits, 0)), 0) ELSE h.value * pow(10, coalesce(r.fence_digits, 0)) END"
)

# Given rows ``c`` (keys, metric, ts, hm, value, k_low, k_high, fence_digits, plus
# history aggregates n, q1, q2, q3, s1, s3), the verdict columns.
_VERDICT = """
SELECT $keys metric, ts, value, n_history, q1, median, q3, lower, upper, direction,
       direction <> 'ok' AS is_anomaly,
       CASE direction
         WHEN 'low' THEN round_even(abs(value / nullif(median, 0) - 1.0) * 100.0, 0) / 100.0 + 0.0
         WHEN 'high' THEN round_even(abs(median / nullif(value, 0) - 1.0) * 100.0, 0) / 100.0 + 0.0
       END AS deviation
FROM (
  SELECT *, CASE WHEN value < lower THEN 'low' WHEN value > upper THEN 'high' ELSE 'ok' END AS direction
  FROM (
    SELECT $keys metric, ts, value, CAST(coalesce(n, 0) AS BIGINT) AS n_history, q1, q2 AS median, q3,
           CASE WHEN coalesce(n, 0) < $min_history THEN NULL
                WHEN fence_digits IS NULL THEN q1 - k_low * (q3 - q1)
                ELSE round_even(s1 - k_low * (s3 - s1), 0) / pow(10, fence_digits) + 0.0 END AS lower,
           CASE WHEN coalesce(n, 0) < $min_history THEN NULL
                WHEN fence_digits IS NULL THEN q3 + k_high * (q3 - q1)
                ELSE round_even(s3 + k_high * (s3 - s1), 0) / pow(10, fence_digits) + 0.0 END AS upper
    FROM c
  )
)
"""

_HISTORY_AGGS = (
    "count(h.value) AS n, quantile_cont(h.value, 0.25) AS q1, quantile_cont(h.value, 0.5) AS q2,"
    " quantile_cont(h.value, 0.75) AS q3, quantile_cont(" + _SCALED + ", 0.25) AS s1,"
    " quantile_cont(" + _SCALED + ", 0.75) AS s3"
)

# Latest bucket of each metric judged against earlier same-slot buckets of the series.
_LATEST = """
, cur AS (
  SELECT s.* FROM series s
  WHERE s.ts = (SELECT max(ts) FROM series x WHERE x.metric = s.metric)
), c AS (
  SELECT cur.metric, cur.ts, cur.hm, cur.value, r.k_low, r.k_high, r.fence_digits,
         (SELECT """ + _HISTORY_AGGS + """ FROM series h
          WHERE h.metric = cur.metric AND h.hm = cur.hm AND h.ts < cur.ts AND h.value IS NOT NULL) AS agg
  FROM cur JOIN rules r USING (metric)
), c2 AS (SELECT metric, ts, hm, value, k_low, k_high, fence_digits, agg.* FROM c)
"""

# DuckDB returns a struct from a scalar subquery with several columns; unpack it.
_LATEST = _LATEST.replace(
    "(SELECT " + _HISTORY_AGGS + " FROM series h",
    "(SELECT struct_pack(n := n, q1 := q1, q2 := q2, q3 := q3, s1 := s1, s3 := s3) FROM (SELECT "
    + _HISTORY_AGGS
    + " FROM series h",
).replace("h.value IS NOT NULL) AS agg", "h.value IS NOT NULL)) AS agg")


def _sql(body: str, frame: str = LOOKBACK, keys: str = "", min_history: str = "1", rules: str = _RULES) -> str:
    text = "WITH " + _BUCKETS + ", " + rules + body
    return Template(text).safe_substitute(frame=frame, keys=keys, min_history=min_history)


def _series_sql(metric: str, value: str = "CAST(value AS BIGINT)") -> str:
    return _sql(f"SELECT ts, date, hm, {value} AS value FROM series WHERE metric = '{metric}'")


SERIES_FEED_USERS_SQL = _series_sql("feed_users")
SERIES_MESSAGE_USERS_SQL = _series_sql("message_users")
SERIES_VIEWS_SQL = _series_sql("views")
SERIES_LIKES_SQL = _series_sql("likes")
SERIES_CTR_SQL = _series_sql("ctr", "value")
SERIES_MESSAGES_SQL = _series_sql("messages")
METRIC_SERIES_LONG_SQL = _sql("SELECT metric, ts, date, hm, value FROM series")

_FILLED = """
, grid AS (
  SELECT m.metric, g.ts FROM (VALUES ('feed_users'), ('message_users'), ('views'), ('likes'), ('ctr'), ('messages')) m(metric)
  CROSS JOIN (SELECT unnest(generate_series(TIMESTAMP '$lookback_start', TIMESTAMP '$last_bucket', INTERVAL 15 MINUTE)) AS ts) g
), filled AS (
  SELECT g.metric, g.ts, CAST(g.ts AS DATE) AS date, strftime(g.ts, '%H:%M') AS hm,
         CASE WHEN g.metric = 'ctr' THEN s.value ELSE coalesce(s.value, 0.0) END AS value
  FROM grid g LEFT JOIN series s ON s.metric = g.metric AND s.ts = g.ts
)
"""
METRIC_SERIES_FILLED_SQL = _sql(_FILLED + "SELECT * FROM filled")

_VERDICT_C2 = _VERDICT.replace("FROM c\n", "FROM c2\n")
_DETECT_LATEST = _LATEST + _VERDICT_C2

ALERT_SCAN_SQL = _sql(_DETECT_LATEST)
ALERT_SCAN_MIN_HISTORY_SQL = _sql(_DETECT_LATEST, min_history="3")
ALERT_SCAN_FILL_GAPS_SQL = _sql(
    _FILLED + _DETECT_LATEST.replace("FROM series", "FROM filled")
)

# The six built-in rules for the one-metric checks (multipliers and CTR fence rounding).
_BUILTIN_RULES = """
rules AS (SELECT * FROM (VALUES ('feed_users', 3.0, 3.0, NULL), ('message_users', 3.0, 3.0, NULL),
  ('views', 2.5, 3.0, NULL), ('likes', 2.5, 3.0, NULL), ('ctr', 3.0, 3.0, 2), ('messages', 3.0, 3.0, NULL))
  r(metric, k_low, k_high, fence_digits))
"""


def _single(metric: str) -> str:
    return _sql(_DETECT_LATEST + f" WHERE metric = '{metric}'", rules=_BUILTIN_RULES)


ALERT_FEED_USERS_SQL = _single("feed_users")
ALERT_MESSAGE_USERS_SQL = _single("message_users")
ALERT_VIEWS_SQL = _single("views")
ALERT_LIKES_SQL = _single("likes")
ALERT_CTR_SQL = _single("ctr")
ALERT_MESSAGES_SQL = _single("messages")

_TEXTS = """
SELECT r.channel, v.metric, v.ts, 1 AS seq,
       'Metric ' || r.label || ':' || chr(10) || 'current value = ' ||
       CASE WHEN v.value IS NULL THEN 'n/a' WHEN v.value = floor(v.value) THEN printf('%d', CAST(v.value AS BIGINT))
            ELSE printf('%.2f', v.value) END ||
       chr(10) || 'deviation from the median = ' || coalesce(printf('%.2f', v.deviation), 'n/a') AS text $extra
FROM verdicts v JOIN rules r USING (metric) WHERE v.is_anomaly
UNION ALL
SELECT r.channel, v.metric, v.ts, CAST(u.pos + 1 AS INTEGER) AS seq,
       'Chart: ' || u.url || chr(10) || 'Dashboard: ' || r.dashboard_url AS text $extra
FROM verdicts v JOIN rules r USING (metric)
CROSS JOIN LATERAL (SELECT unnest(r.chart_urls) AS url, generate_subscripts(r.chart_urls, 1) AS pos) u
WHERE v.is_anomaly
"""

ALERT_OUTBOX_SQL = _sql(
    _LATEST + ", verdicts AS (" + _VERDICT_C2 + ")" + Template(_TEXTS).safe_substitute(extra="")
)
ALERT_CHECK_JOB_SQL = ALERT_SCAN_SQL

# Every bucket of the whole logs against the same slot on the 8 preceding dates.
_EVERY_BUCKET = """
, c AS (
  SELECT b.metric, b.ts, b.hm, b.value, r.k_low, r.k_high, r.fence_digits,
         """ + _HISTORY_AGGS.replace("count(h.value) AS n", "count(h.value) AS n") + """
  FROM series b JOIN rules r USING (metric)
  LEFT JOIN series h ON h.metric = b.metric AND h.hm = b.hm AND h.value IS NOT NULL
   AND h.date >= b.date - INTERVAL 8 DAY AND h.date <= b.date - INTERVAL 1 DAY
  GROUP BY b.metric, b.ts, b.hm, b.value, r.k_low, r.k_high, r.fence_digits
)
"""
ALERT_BACKTEST_SQL = _sql(_EVERY_BUCKET + _VERDICT, frame=WHOLE_LOGS)
ALERT_BACKTEST_SUMMARY_SQL = _sql(
    _EVERY_BUCKET + ", bt AS (" + _VERDICT + """)
SELECT metric, CAST(ts AS DATE) AS event_day, CAST(count(*) AS BIGINT) AS n_buckets,
       CAST(count(*) FILTER (WHERE n_history > 0 AND value IS NOT NULL) AS BIGINT) AS n_judged,
       CAST(count(*) FILTER (WHERE direction = 'low') AS BIGINT) AS n_low, CAST(count(*) FILTER (WHERE direction = 'high') AS BIGINT) AS n_high,
       max(deviation) AS max_deviation
FROM bt GROUP BY 1, 2""",
    frame=WHOLE_LOGS,
)

ALERT_THRESHOLDS_SQL = _sql(
    """
, slots AS (
  SELECT r.metric, r.k_low, r.k_high, r.fence_digits, strftime(TIMESTAMP '2000-01-01' + i * INTERVAL 15 MINUTE, '%H:%M') AS hm
  FROM rules r CROSS JOIN range(96) t(i)
), c AS (
  SELECT b.metric, NULL::TIMESTAMP AS ts, b.hm, NULL::DOUBLE AS value, b.k_low, b.k_high, b.fence_digits,
         """ + _HISTORY_AGGS + """
  FROM slots b JOIN rules r USING (metric)
  LEFT JOIN series h ON h.metric = b.metric AND h.hm = b.hm AND h.value IS NOT NULL
   AND h.date >= DATE '$history_start' AND h.date < DATE '$today'
  GROUP BY ALL
), v AS (""" + _VERDICT.replace("SELECT $keys metric, ts,", "SELECT $keys metric, hm, ts,", 2) + """)
SELECT metric, hm, n_history, q1, median, q3, lower, upper FROM v""",
    frame="time >= TIMESTAMP '$history_start' AND time < TIMESTAMP '$today'",
)

# The 96 checks of a day, each over its own lookback frame; every key once, first text.
_REPLAY = """
, runs AS (
  SELECT t AS run_ts, CAST(CAST(t AS DATE) - INTERVAL 8 DAY AS TIMESTAMP) AS frame_start
  FROM (SELECT unnest(generate_series(TIMESTAMP '$replay_day 00:15:00', TIMESTAMP '$replay_next 00:00:00', INTERVAL 15 MINUTE)) AS t)
), cur AS (
  SELECT r.run_ts, r.frame_start, s.metric, max(s.ts) AS ts
  FROM runs r JOIN series s ON s.ts >= r.frame_start AND s.ts < r.run_ts
  GROUP BY ALL
), c AS (
  SELECT cur.run_ts, cur.metric, cur.ts, s.hm, s.value, ru.k_low, ru.k_high, ru.fence_digits,
         """ + _HISTORY_AGGS + """
  FROM cur JOIN series s ON s.metric = cur.metric AND s.ts = cur.ts
  JOIN rules ru ON ru.metric = cur.metric
  JOIN rules r ON r.metric = cur.metric
  LEFT JOIN series h ON h.metric = cur.metric AND h.hm = s.hm AND h.ts < cur.ts AND h.ts >= cur.frame_start
   AND h.value IS NOT NULL
  GROUP BY ALL
), verdicts AS (""" + Template(_VERDICT).safe_substitute(keys="run_ts,") + """)
, texts AS (""" + Template(_TEXTS).safe_substitute(extra=", v.run_ts") + """)
SELECT channel, metric, ts, seq, arg_min(text, run_ts) AS text FROM texts GROUP BY ALL
"""
ALERT_REPLAY_DAY_SQL = _sql(
    _REPLAY,
    frame="time >= CAST(DATE '$replay_day' - INTERVAL 8 DAY AS TIMESTAMP) AND time < TIMESTAMP '$replay_next 00:00:00'",
)

ALERT_MULTIPLIER_SWEEP_SQL = _sql(
    _EVERY_BUCKET
    + """, c2 AS (
  SELECT c.* EXCLUDE (k_low, k_high), t.k AS k, t.k AS k_low, t.k AS k_high
  FROM c CROSS JOIN (VALUES (1.5), (2.0), (2.5), (3.0), (3.5), (4.0)) t(k)
), v AS ("""
    + _VERDICT.replace("FROM c\n", "FROM c2\n")
    + """)
SELECT metric, k, count(*) AS n_buckets, count(*) FILTER (WHERE n_history > 0 AND value IS NOT NULL) AS n_judged,
       count(*) FILTER (WHERE direction = 'low') AS n_low, count(*) FILTER (WHERE direction = 'high') AS n_high,
       round(CAST(count(*) FILTER (WHERE direction <> 'ok') AS DOUBLE)
             / nullif(count(*) FILTER (WHERE n_history > 0 AND value IS NOT NULL), 0), 4) AS flagged_share
FROM v GROUP BY metric, k""",
    frame=WHOLE_LOGS,
    keys="k,",
)
