"""Readers and writers: Parquet tables, board pages, tick exports, reports, models."""
