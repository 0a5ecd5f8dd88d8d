"""Readers: stored tables, broker topics, line feeds and seeded generators."""
