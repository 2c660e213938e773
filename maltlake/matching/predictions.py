"""Predict a type or state for every listing, training on the listings with a valid label."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from maltlake.operators.classifier import Predictions, classify, holdout_condition
from maltlake.operators.reuse import broadcast_if_small

log = logging.getLogger(__name__)

_WORD = r"[\p{L}\p{N}]+"
_POSTAL_AREA = r"\A\s*(\d{3})"


def predict_types(listings: DataFrame, types: DataFrame) -> Predictions:
    """Predict the brewery type from name tokens and tags."""
    words = F.regexp_extract_all(F.lower("name"), F.lit(_WORD), 0)
    tags = F.transform(
        "tags", lambda tag: F.concat(F.lit("tag:"), F.lower(F.trim(tag)))
    )
    tokens = F.concat(F.coalesce(words, F.array()), F.coalesce(tags, F.array()))
    return _predict(
        listings,
        "brewery_type",
        types.select("brewery_type"),
        F.array_remove(F.array_compact(tokens), "tag:"),
        keep=["name"],
        smoothing=1.0,
    )


def predict_states(listings: DataFrame, states: DataFrame) -> Predictions:
    """Predict the state from the postal code prefix, city, country and one-degree grid cell.

    Nearly every feature value occurs in only one state, so minimal smoothing is applied.
    """
    lat, lon = F.col("geo.lat"), F.col("geo.lon")
    has_valid_coords = (
        lat.between(-90, 90) & lon.between(-180, 180) & ((lat != 0) | (lon != 0))
    )
    features = {
        "area": F.regexp_extract("postal_code", _POSTAL_AREA, 1),
        "city": F.lower(F.trim("city")),
        "country": F.lower(F.trim("country")),
        "cell": F.when(has_valid_coords, F.concat_ws(",", F.floor(lat), F.floor(lon))),
    }
    tokens = (
        F.concat(F.lit(f"{name}:"), F.nullif(value, F.lit("")))
        for name, value in features.items()
    )
    return _predict(
        listings,
        "state",
        states.select("state_name"),
        F.array_compact(F.array(*tokens)),
        keep=["city", "postal_code"],
        smoothing=0.01,
    )


def _predict(
    listings: DataFrame,
    target_column: str,
    valid_labels: DataFrame,
    tokens: Column,
    keep: list[str],
    smoothing: float,
) -> Predictions:
    labels = broadcast_if_small(valid_labels.toDF("label").distinct())
    derived_columns = {"held_out": holdout_condition(listings), "tokens": tokens}
    features = listings.withColumns(derived_columns).select(
        "id", target_column, *keep, *derived_columns
    )
    labelled = features.join(labels, F.col(target_column) == F.col("label"), "left")
    predictions = classify(
        labelled.select("id", *keep, "label", *derived_columns), smoothing
    )
    log.info(
        "Accuracy of %s on the held-out rows: %s", target_column, predictions.accuracy
    )
    return predictions
