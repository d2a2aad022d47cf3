"""Reusable DataFrame operators: projections, joins, keys, merges."""
