"""Generic DataFrame operators, parameterized by columns, defaults and thresholds."""
