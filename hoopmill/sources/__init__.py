"""Readers and writers for input tables, file directories, CSV datasets and upsertable tables."""
