"""Structured Streaming versions of the 15-minute series, the daily KPIs, alerts and slices."""
