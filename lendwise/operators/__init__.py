"""Reusable DataFrame operators: aggregates, rankings, sets, versions,
positions, neighbours, models, metrics and sketches."""
