"""DuckDB statement of what the event store holds after all arrivals (used to check it)."""

EVENT_STORE_SQL = """
WITH e AS (
  SELECT 'feed' AS log, user_id, post_id, CAST(NULL AS BIGINT) AS receiver_id, action, time, gender, age, os, city, received_at
  FROM feed_actions
  UNION ALL
  SELECT 'message', user_id, NULL, reciever_id, NULL, time, gender, age, os, city, received_at FROM message_actions
)
SELECT log, user_id, post_id, receiver_id, action, time, gender, age, os, city, min(received_at) AS received_at,
       CAST(time AS DATE) AS event_day
FROM e GROUP BY ALL
"""
