"""Reusable DataFrame operators: size-checked joins, weighted rows,
latest-per-key, distributed numbering, heavy hitters."""
