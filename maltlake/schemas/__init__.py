"""Infer the schema of bronze records, track schema drift and conform records to one schema."""
