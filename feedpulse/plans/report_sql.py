"""DuckDB statements of what the report queries return (used to check them)."""

# Half-to-even rounding to 2 places, in the same operation order as the Spark side.
DAILY_KPIS_SQL = """
WITH y AS (
  SELECT user_id, action FROM feed_actions
  WHERE CAST(time AS DATE) = DATE '$yesterday'
), t AS (
  SELECT CAST(count(DISTINCT user_id) AS BIGINT) AS dau,
         CAST(count(*) FILTER (WHERE action = 'view') AS BIGINT) AS views,
         CAST(count(*) FILTER (WHERE action = 'like') AS BIGINT) AS likes
  FROM y
)
SELECT DATE '$yesterday' AS event_day, dau, views, likes,
       round_even(CAST(likes AS DOUBLE) * 10000.0 / nullif(views, 0), 0) / 100.0 + 0.0 AS ctr_pct
FROM t
"""

DAILY_REPORT_MESSAGE_SQL = """
WITH k AS (""" + DAILY_KPIS_SQL + """)
SELECT event_day,
       'DAU: ' || dau || chr(10) || 'Views: ' || views || chr(10) || 'Likes: ' || likes || chr(10) ||
       'CTR: ' || coalesce(printf('%.2f', ctr_pct), 'n/a') AS text
FROM k
"""

WEEKLY_COUNTS_SQL = """
SELECT CAST(time AS DATE) AS event_day,
       CAST(count(DISTINCT user_id) AS BIGINT) AS dau,
       CAST(count(*) FILTER (WHERE action = 'view') AS BIGINT) AS view_rows,
       CAST(count(user_id) FILTER (WHERE action = 'view') AS BIGINT) AS views,
       CAST(count(*) FILTER (WHERE action = 'like') AS BIGINT) AS like_rows,
       CAST(count(user_id) FILTER (WHERE action = 'like') AS BIGINT) AS likes
FROM feed_actions
WHERE CAST(time AS DATE) >= DATE '$week_start' AND CAST(time AS DATE) < DATE '$today'
GROUP BY 1
"""

WEEKLY_DAU_SQL = "SELECT event_day, dau FROM (" + WEEKLY_COUNTS_SQL + ")"
WEEKLY_VIEWS_SQL = "SELECT event_day, views FROM (" + WEEKLY_COUNTS_SQL + ") WHERE view_rows > 0"
WEEKLY_LIKES_SQL = "SELECT event_day, likes FROM (" + WEEKLY_COUNTS_SQL + ") WHERE like_rows > 0"
WEEKLY_CTR_SQL = (
    "SELECT event_day, likes, views, CAST(likes AS DOUBLE) / nullif(views, 0) AS ctr FROM ("
    + WEEKLY_COUNTS_SQL
    + ") WHERE view_rows > 0 AND like_rows > 0"
)
WEEKLY_CHART_SERIES_SQL = (
    "SELECT 'dau' AS series, event_day, CAST(dau AS DOUBLE) AS value FROM (" + WEEKLY_DAU_SQL + ")"
    " UNION ALL SELECT 'views', event_day, CAST(views AS DOUBLE) FROM (" + WEEKLY_VIEWS_SQL + ")"
    " UNION ALL SELECT 'likes', event_day, CAST(likes AS DOUBLE) FROM (" + WEEKLY_LIKES_SQL + ")"
    " UNION ALL SELECT 'ctr', event_day, ctr FROM (" + WEEKLY_CTR_SQL + ") WHERE ctr IS NOT NULL"
)

DAILY_KPIS_BY_DAY_SQL = """
WITH t AS (
  SELECT CAST(time AS DATE) AS event_day,
         CAST(count(DISTINCT user_id) AS BIGINT) AS dau,
         CAST(count(*) FILTER (WHERE action = 'view') AS BIGINT) AS views,
         CAST(count(*) FILTER (WHERE action = 'like') AS BIGINT) AS likes
  FROM feed_actions GROUP BY 1
)
SELECT event_day, dau, views, likes,
       round_even(CAST(likes AS DOUBLE) * 10000.0 / nullif(views, 0), 0) / 100.0 + 0.0 AS ctr_pct
FROM t
"""

WEEKLY_ACTIVE_USERS_SQL = """
WITH w AS (
  SELECT user_id, CAST(time AS DATE) AS d FROM feed_actions
  WHERE CAST(time AS DATE) >= DATE '$week_start' AND CAST(time AS DATE) < DATE '$today' AND user_id IS NOT NULL
), t AS (
  SELECT CAST(count(DISTINCT user_id) AS BIGINT) AS wau, (SELECT count(*) FROM (SELECT DISTINCT user_id, d FROM w)) AS user_days
  FROM w
)
SELECT DATE '$week_start' AS week_start, CAST(DATE '$today' - INTERVAL 1 DAY AS DATE) AS week_end, wau,
       user_days / 7.0 AS avg_dau,
       round_even(CAST(user_days AS DOUBLE) * 10000.0 / nullif(7 * wau, 0), 0) / 10000.0 + 0.0 AS stickiness
FROM t
"""

MESSENGER_DAILY_KPIS_SQL = """
WITH y AS (SELECT user_id, reciever_id FROM message_actions WHERE CAST(time AS DATE) = DATE '$yesterday'),
t AS (
  SELECT CAST(count(DISTINCT user_id) AS BIGINT) AS senders, CAST(count(DISTINCT reciever_id) AS BIGINT) AS receivers,
         CAST(count(*) AS BIGINT) AS messages, CAST(count(user_id) AS BIGINT) AS sent_by_users
  FROM y
)
SELECT DATE '$yesterday' AS event_day, senders, receivers, messages,
       round_even(CAST(sent_by_users AS DOUBLE) * 100.0 / nullif(senders, 0), 0) / 100.0 + 0.0 AS messages_per_sender
FROM t
"""
