"""Reusable DataFrame operators: current rows, windows, reshaping, joins, columns."""
