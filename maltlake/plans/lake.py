"""Storage paths and dimension columns for a lake's layers."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession

from maltlake.functions.text import UNKNOWN_KEY
from maltlake.session import new_scratch_path


@dataclass(frozen=True)
class Lake:
    """Table paths under a common root, which may be on any file system that Spark can write to."""

    root: str

    @classmethod
    def scratch(cls, spark: SparkSession) -> Lake:
        """Return a new, empty lake in the session's shared scratch directory."""
        return cls(new_scratch_path(spark, "lake"))

    @property
    def bronze(self) -> str:
        return f"{self.root}/bronze/listings"

    @property
    def silver(self) -> str:
        return f"{self.root}/silver/listings"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/silver/quarantine"

    @property
    def gold(self) -> str:
        return f"{self.root}/gold/counts"

    @property
    def runs(self) -> str:
        return f"{self.root}/runs"


@dataclass(frozen=True)
class Dimensions:
    """The columns used to partition silver and aggregate gold.

    Attributes:
        location: Column normalized into silver's partition key.
        category: Column that gold groups by alongside location, without normalization.
        measure: Name of gold's count column.
        unknown_location: Label for a null, blank or missing location.
        unknown_category: Label for a null category.
    """

    location: str = "state"
    category: str = "brewery_type"
    measure: str = "brewery_count"
    unknown_location: str = UNKNOWN_KEY
    unknown_category: str = "unknown"

    @property
    def keys(self) -> list[str]:
        return [self.category, self.location]

    @property
    def null_labels(self) -> dict[str, str]:
        return {
            self.category: self.unknown_category,
            self.location: self.unknown_location,
        }

    @property
    def gold_schema(self) -> str:
        return f"`{self.category}` string, `{self.location}` string, `{self.measure}` bigint"


BREWERIES = Dimensions()
