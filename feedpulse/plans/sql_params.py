"""Fill the ``$name`` parameters of the DuckDB check queries from a run clock.

The check queries read the raw tables registered as views ``feed_actions``,
``message_actions`` (receiver spelled ``reciever_id``) and ``alert_rules``.
"""

from __future__ import annotations

import datetime as dt
from string import Template

from feedpulse.functions.timeframe import (
    floor_bucket,
    lookback_frame,
    parse_as_of,
    run_date,
    sql_ts,
    yesterday,
)


def params(as_of, replay_day=None) -> dict[str, str]:
    as_of = parse_as_of(as_of)
    today = run_date(as_of)
    start, open_bucket = lookback_frame(as_of)
    out = {
        "as_of": sql_ts(as_of),
        "today": today.isoformat(),
        "yesterday": yesterday(as_of).isoformat(),
        "week_start": (today - dt.timedelta(days=7)).isoformat(),
        "lookback_start": sql_ts(start),
        "open_bucket": sql_ts(open_bucket),
        "last_bucket": sql_ts(open_bucket - dt.timedelta(minutes=15)),
        "history_start": (today - dt.timedelta(days=8)).isoformat(),
        "as_of_floor": sql_ts(floor_bucket(as_of)),
    }
    if replay_day is not None:
        d = parse_as_of(replay_day).date()
        out["replay_day"] = d.isoformat()
        out["replay_next"] = (d + dt.timedelta(days=1)).isoformat()
    return out


def render(sql: str, as_of, replay_day=None, **extra) -> str:
    return Template(sql).substitute({**params(as_of, replay_day), **extra})
