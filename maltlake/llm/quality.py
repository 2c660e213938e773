"""Train a text quality classifier on labelled documents and use it to score a corpus."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from maltlake.llm.additive_model import (
    AdditiveModel,
    BoostingConfig,
    fit_additive_model,
)
from maltlake.llm.batches import (
    select_id_and_text,
    to_list_array,
    map_slices,
    sizes_to_offsets,
    offsets_to_parent_indices,
    prepare_workers,
    iter_slices,
    to_utf8_buffers,
    text_or_empty,
)
from maltlake.llm.samples import bounded_sample
from maltlake.llm.words import distinct_in_runs, hash_words, mix64, split_words

MIN_SCORE = 0.3
MAX_TRAINING_ROWS = 50_000

# Character classes, identified by the leading UTF-8 byte.
_CHARACTER_CLASSES = {
    "upper": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "space": string.whitespace.encode(),
    "stop": b".?",
    "pause": b",;:",
    "exclamation": b"!",
    "symbol": b"#$%&*+/<=>@[\\]^_`{|}~",
    "non_ascii": bytes(range(0xC0, 0x100)),
}
_BYTE_TO_CLASS = np.zeros(256, np.uint8)
for _number, _members in enumerate(_CHARACTER_CLASSES.values(), start=1):
    _BYTE_TO_CLASS[list(_members)] = _number

FEATURES = (
    *(f"{char_class}_share" for char_class in _CHARACTER_CLASSES),
    "log_words",
    "chars_per_word",
    "words_per_line",
    "short_word_share",
    "distinct_word_share",
    "distinct_word_pair_share",
    "doubled_word_share",
    "distinct_line_share",
)


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    boosting: BoostingConfig = BoostingConfig(),
) -> AdditiveModel:
    """Fit a model on the documents whose ``quality`` in ``labels`` is 0 or 1.

    Training uses a hash-based sample of at most ``max_rows`` labelled rows. This bounds both the
    broadcast and the data collected to the driver, which receives ``FEATURES`` rather than text.
    Features depend only on the text. Labels with a null id or quality are ignored, and duplicate
    rows each count as an example. With no labels, the model scores every document 0.5.
    """
    valid_labels = (
        labels.select("doc_id", "quality").dropna().where(F.col("quality").isin(0, 1))
    )
    sample = bounded_sample(valid_labels, max_rows)

    def featurize(ids: pa.Array, texts: pa.Array, quality: pa.Array) -> tuple:
        rows = extract_text_features(texts)
        return (
            ids,
            quality,
            to_list_array(np.arange(len(rows) + 1) * len(FEATURES), rows.ravel()),
        )

    labelled = select_id_and_text(docs).join(F.broadcast(sample), "doc_id")
    examples = map_slices(
        labelled, featurize, "doc_id long, quality int, features array<double>"
    )
    # Duplicate document ids can fan out the join, so apply the limit again.
    table = (
        examples.orderBy(F.xxhash64("doc_id"), "quality", "features")
        .limit(max_rows)
        .toArrow()
    )
    features = pc.list_flatten(table["features"]).to_numpy().reshape(-1, len(FEATURES))
    return fit_additive_model(features, table["quality"].to_numpy(), boosting)


def score_documents(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """Add or replace ``score``, the probability that the full text is high quality.

    The score depends only on the row's text and needs no shuffle. Null text is scored as empty.
    """
    prepare_workers(docs.sparkSession)
    return docs.withColumn("score", _score(model))


def drop_low_quality(
    docs: DataFrame, model: AdditiveModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Filter to rows that score at least ``min_score``, leaving all columns unchanged."""
    prepare_workers(docs.sparkSession)
    return docs.where(_score(model) >= min_score)


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one row of ``FEATURES`` per text. Shares with a zero denominator are 0."""
    data, byte_offsets = to_utf8_buffers(texts)
    n_chars = pc.utf8_length(texts).to_numpy()
    n_classes = len(_CHARACTER_CLASSES) + 1
    bin_ids = offsets_to_parent_indices(byte_offsets) * n_classes + _BYTE_TO_CLASS[data]
    class_counts = np.bincount(bin_ids, minlength=len(texts) * n_classes).reshape(
        -1, n_classes
    )

    words, word_offsets = split_words(pc.ascii_lower(texts))
    hashes = hash_words(words)
    n_words = np.diff(word_offsets)
    prev_hashes = np.roll(hashes, 1)
    prev_hashes[word_offsets[:-1][n_words > 0]] = 0
    lines = pc.split_pattern(texts, "\n")
    line_offsets = sizes_to_offsets(pc.list_value_length(lines).to_numpy())

    def word_ratio(mask: np.ndarray) -> np.ndarray:
        return _safe_ratio(np.diff(sizes_to_offsets(mask)[word_offsets]), n_words)

    def distinct_ratio(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return _safe_ratio(
            np.diff(distinct_in_runs(values, offsets)[1]), np.diff(offsets)
        )

    return np.column_stack(
        [
            *(_safe_ratio(count, n_chars) for count in class_counts.T[1:]),
            np.log1p(n_words),
            _safe_ratio(n_chars, n_words),
            _safe_ratio(n_words, np.diff(line_offsets)),
            word_ratio(pc.binary_length(words).to_numpy() <= 3),
            distinct_ratio(hashes, word_offsets),
            distinct_ratio(mix64(prev_hashes) + hashes, word_offsets),
            word_ratio(hashes == prev_hashes),
            distinct_ratio(hash_words(lines.flatten()), line_offsets),
        ]
    )


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


def _score(model: AdditiveModel) -> Column:
    @F.arrow_udf("double")
    def quality_score(texts: pa.Array) -> pa.Array:
        scores = [
            model.probabilities(extract_text_features(batch))
            for (batch,) in iter_slices([texts])
        ]
        return pa.array(np.concatenate([[], *scores]))

    return quality_score(text_or_empty())
