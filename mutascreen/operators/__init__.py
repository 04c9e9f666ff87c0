"""Reusable DataFrame operators: joins, roll-ups, statistics and reshaping."""
