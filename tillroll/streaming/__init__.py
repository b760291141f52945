"""Structured Streaming jobs: landing-folder loaders into bronze, and stateful silver, history and
report maintenance through `foreachBatch` with state kept in tables."""
