"""Readers for the paginated API, raw JSON files and the lake's Parquet tables."""
