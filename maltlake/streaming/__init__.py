"""Structured Streaming jobs for the lake's layers, with exactly-once semantics across restarts.

Each job processes all available data and then returns, so it can be run as often as needed. Its
progress is tracked in the given ``checkpoint`` directory.
"""
