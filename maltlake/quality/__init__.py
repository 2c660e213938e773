"""Data profiling, validation rules and partition checks for detecting data quality issues early."""
