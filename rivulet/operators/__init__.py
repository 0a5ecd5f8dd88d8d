"""Relational building blocks: running aggregates, windows, ranking, lateness."""
