"""Predict labels from tokens with naive Bayes, and evaluate accuracy on held-out ids.

Tokens are hashed into a fixed number of features, so the model's size does not grow with the
data. Training is one aggregation, and prediction needs no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import accumulate

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from maltlake.operators.reuse import Workspace, measure_and_store

HASHED_FEATURES = 2**14

_SPLIT_BUCKETS = 4_096


@dataclass(frozen=True)
class Predictions:
    """Every input row with its prediction, and the accuracy on the holdout set."""

    rows: DataFrame
    accuracy: float | None


def holdout_condition(df: DataFrame, fraction: float = 0.2) -> Column:
    """Return a predicate that selects all rows for approximately ``fraction`` of the ids.

    Ids are hashed into a fixed number of buckets. The cutoff is chosen from the actual bucket
    counts, so the split stays close to the requested fraction even for small tables.
    """
    bucket = F.pmod(F.xxhash64("id"), F.lit(_SPLIT_BUCKETS))
    sizes = sorted(df.select("id").distinct().groupBy(bucket).count().collect())
    if not sizes:
        return F.lit(False)
    cum_counts = list(accumulate(size for _, size in sizes))
    cutoff = min(
        range(len(sizes)), key=lambda i: abs(cum_counts[i] / cum_counts[-1] - fraction)
    )
    return bucket <= sizes[cutoff][0]


def classify(
    df: DataFrame, smoothing: float, features: int = HASHED_FEATURES
) -> Predictions:
    """Predict ``label`` from ``tokens``, training on labelled rows that are not ``held_out``.

    Every row gets a ``predicted`` label and a ``confidence`` in place of its tokens. Both are null
    only if there are no training rows. The model holds one weight per label for each of the
    hashed ``features``; increase their number as the vocabulary grows.

    Rows are tokenised once and scored once, and accuracy is computed while the result is written.
    """
    label = F.col("label")
    held_out = F.col("held_out")
    is_train = label.isNotNull() & ~held_out
    with Workspace(df.sparkSession) as workspace:
        rows, stats = workspace.measure_and_store(
            df, labels=F.collect_set(F.when(is_train, label))
        )
        if stats["labels"]:
            scored = _fit_and_score(
                rows, is_train, sorted(stats["labels"]), smoothing, features
            )
        else:
            null_col = F.lit(None)
            scored = rows.withColumns(
                {
                    "predicted": null_col.cast("string"),
                    "confidence": null_col.cast("double"),
                }
            )
        is_correct = F.when(held_out, (F.col("predicted") == label).cast("int"))
        stored, stats = measure_and_store(
            scored.drop("tokens"), accuracy=F.avg(is_correct)
        )
    return Predictions(stored, stats["accuracy"])


def _fit_and_score(
    df: DataFrame, is_train: Column, labels: list[str], smoothing: float, features: int
) -> DataFrame:
    label_names = F.lit(labels)
    # Binary features keep every sum an integer, so the model does not depend on task order.
    hasher = HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=features, binary=True
    )
    hashed = hasher.transform(df)
    train_df = hashed.where(is_train).withColumn(
        "label_index", F.array_position(label_names, F.col("label")) - 1
    )
    estimator = NaiveBayes(
        labelCol="label_index", smoothing=smoothing, rawPredictionCol=""
    )
    scored = estimator.fit(train_df).transform(hashed)
    return scored.select(
        *df.columns,
        F.get(label_names, F.col("prediction").cast("int")).alias("predicted"),
        F.round(F.array_max(vector_to_array(F.col("probability"))), 6).alias(
            "confidence"
        ),
    )
