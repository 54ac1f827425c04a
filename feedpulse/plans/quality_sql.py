"""DuckDB statements of what the data-quality queries return (used to check them)."""

USER_ATTRIBUTE_CONFLICTS_SQL = """
WITH sets AS (
  SELECT 'feed' AS log, user_id, CAST(time AS DATE) AS event_day, gender, age, os, count(*) AS n
  FROM feed_actions WHERE user_id IS NOT NULL GROUP BY ALL
  UNION ALL
  SELECT 'message', user_id, CAST(time AS DATE), gender, age, os, count(*)
  FROM message_actions WHERE user_id IS NOT NULL GROUP BY ALL
)
SELECT log, user_id, event_day, CAST(count(*) AS BIGINT) AS n_sets, CAST(sum(n) AS BIGINT) AS n_rows
FROM sets GROUP BY log, user_id, event_day HAVING count(*) > 1
"""

LOG_QUALITY_DAILY_SQL = """
WITH f AS (SELECT *, count(*) AS n FROM feed_actions GROUP BY ALL),
m AS (SELECT *, count(*) AS n FROM message_actions GROUP BY ALL)
SELECT 'feed' AS log, CAST(time AS DATE) AS event_day,
       CAST(sum(n) AS BIGINT) AS n_rows, CAST(sum(n) - count(*) AS BIGINT) AS repeated_rows,
       CAST(coalesce(sum(n) FILTER (WHERE user_id IS NULL), 0) AS BIGINT) AS null_user,
       CAST(coalesce(sum(n) FILTER (WHERE action IS NULL OR action NOT IN ('view', 'like')), 0) AS BIGINT) AS invalid_rows,
       CAST(coalesce(sum(n) FILTER (WHERE received_at > time + INTERVAL 15 MINUTE), 0) AS BIGINT) AS late_rows
FROM f GROUP BY 2
UNION ALL
SELECT 'message', CAST(time AS DATE),
       CAST(sum(n) AS BIGINT), CAST(sum(n) - count(*) AS BIGINT),
       CAST(coalesce(sum(n) FILTER (WHERE user_id IS NULL), 0) AS BIGINT),
       CAST(coalesce(sum(n) FILTER (WHERE reciever_id IS NULL), 0) AS BIGINT),
       CAST(coalesce(sum(n) FILTER (WHERE received_at > time + INTERVAL 15 MINUTE), 0) AS BIGINT)
FROM m GROUP BY 2
"""
