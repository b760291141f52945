"""Operators the stock Parquet data source lacks: keyed dedup, quality rules, merges, SCD type 2."""
