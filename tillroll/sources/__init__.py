"""Readers: the raw landing tables, customer JSON bodies, landed files, schema store, rescue."""
