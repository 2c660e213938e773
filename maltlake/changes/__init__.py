"""Incrementally update the lake layers from the change feed or from snapshots."""
