"""Reusable DataFrame operators: ranking, joins, splits, candidate pairs."""
