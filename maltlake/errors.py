"""Failures that a job raises on purpose, so that callers can tell them from engine errors."""


class DataError(ValueError):
    """The input is unfit for the job. Nothing has been published."""


class EmptyTableError(DataError):
    """A table that must have rows has none."""


class MissingColumnsError(DataError):
    """A table lacks required columns."""


class UnreadableJsonError(DataError):
    """A JSON file is cut off, malformed or at odds with the schema given for it."""


class SchemaConflictError(DataError):
    """The files of one table give a column different types."""


class PartitionKeyError(DataError):
    """A table cannot be stored in one folder per value of the chosen column."""


class TotalsError(DataError):
    """A layer's totals are implausible, or differ from those of the layer before it."""


class ScanFailedError(RuntimeError):
    """No pass over the paged source reached its last page."""
