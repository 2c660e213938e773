"""Monitoring reports on the source and the daily job, for dashboards and alerts."""
