"""DuckDB statements of what the load runs return (used to check them)."""

LOAD_FEED_ACTIONS_SQL = """
SELECT user_id, post_id, action, time, gender, age, os, city, received_at FROM feed_actions
"""

LOAD_MESSAGE_ACTIONS_SQL = """
SELECT user_id, reciever_id AS receiver_id, time, gender, age, os, city, received_at FROM message_actions
"""
