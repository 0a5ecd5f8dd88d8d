"""Structured Streaming jobs: topics or line feeds in, checkpointed results out."""
