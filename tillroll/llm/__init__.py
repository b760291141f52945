"""Preparation of web text for language-model training: extraction, filters, deduplication, scoring."""
