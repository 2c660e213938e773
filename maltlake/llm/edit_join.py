"""An exact edit-distance self-join of strings, using segment partitioning.

``k`` edits cannot affect all ``k + 1`` disjoint segments of a string, so any string within ``k``
edits contains one of them unchanged, at nearly the same position. Strings are indexed by their
segments, probe that index with their substrings, and are verified only against candidates in the
same bucket.
See Li, Deng, Wang and Feng, "Pass-Join: a partition-based method for similarity joins", VLDB 2012.

An oversized bucket is never compared pairwise. Its strings share a segment, so matches remain
within ``k`` edits once it is removed, and the remainders are partitioned again. No pairs are lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from maltlake.llm.edit_distance import (
    bounded_edit_distance,
    common_affix_lengths,
    strip_affixes,
)
from maltlake.operators.reuse import Workspace, store, with_column_once

BUCKET_ROWS = 128

# Lengths that agree in this many leading bits share a segment width, and so share their probes.
_WIDTH_BITS = 4
_MAX_BROADCAST_BUCKETS = 1_000_000


def find_similar_strings(
    strings: DataFrame, max_edits: int, bucket_rows: int = BUCKET_ROWS
) -> DataFrame:
    """Return ``(id, earlier_id, edits)`` for each pair of ``(id, text)`` rows within ``max_edits``.

    Ids must be unique and can be of any orderable type; rows with a null id or text match nothing.
    Deduplicate the texts first, or every pair of exact duplicates is returned.
    """
    return _similarity_join(strings, max_edits, bucket_rows, all_pairs=True)


def find_near_duplicate_ids(
    strings: DataFrame, max_edits: int, bucket_rows: int = BUCKET_ROWS
) -> DataFrame:
    """Return each distinct ``id`` that :func:`find_similar_strings` pairs with an earlier one.

    The search stops at a string's first match, so it never enumerates all the pairs in a clique.
    """
    return _similarity_join(strings, max_edits, bucket_rows, all_pairs=False)


def with_probes(df: DataFrame, text: Column, max_edits: int, seed: Column) -> DataFrame:
    """Add the index ``buckets`` to search for a text's matches, and a parallel ``probes`` array.

    A probe has the substring's ``start`` and ``width``, and an ``indexed`` flag that marks the
    text's own segments. A text probes for matches of equal or shorter length. Half of the segments
    are anchored to each end, and the ``n``-th from an end can shift by at most ``n`` positions.
    """
    length, own_width, shorter_width = map(F.col, ("_length", "_own", "_shorter"))

    def generate_probes(width: Column) -> Iterator[tuple[Column, Column]]:
        for segment in range(max_edits + 1):
            depth = min(segment, max_edits - segment)
            for shift in range(-depth, depth + 1):
                offset = width * depth + shift
                start = offset if depth == segment else length - offset - width
                indexed = F.lit(width is own_width and not shift).alias("indexed")
                yield (
                    F.xxhash64(
                        seed, F.lit(segment), F.substring(text, start + 1, width)
                    ),
                    F.struct(start.alias("start"), width.alias("width"), indexed),
                )

    def build_array(field_index: int) -> Column:
        def build_for_width(width: Column) -> Column:
            # Texts too short to be segmented all share a single bucket.
            values = [probe[field_index] for probe in generate_probes(width)]
            return F.when(width > 0, F.array(*values)).otherwise(F.array(values[0]))

        extra = F.when(
            shorter_width < own_width, build_for_width(shorter_width)
        ).otherwise(F.array())
        return F.concat(build_for_width(own_width), extra)

    widths = F.struct(
        _segment_width(length, max_edits).alias("_own"),
        _segment_width(length - max_edits, max_edits).alias("_shorter"),
    )
    with_widths = with_column_once(df, "_length", F.length(text)).select(
        "*", F.inline(F.array(widths))
    )
    return with_widths.select(
        *df.columns, build_array(0).alias("buckets"), build_array(1).alias("probes")
    )


def _segment_width(length: Column, max_edits: int) -> Column:
    width = F.floor(F.greatest(length, F.lit(0)) / (max_edits + 1)).cast("int")
    low_bits = F.greatest(
        F.floor(F.log2(width + 0.5)).cast("int") + 1 - _WIDTH_BITS, F.lit(0)
    )
    return width - width % F.call_function("shiftleft", F.lit(1), low_bits)


def _similarity_join(
    strings: DataFrame, max_edits: int, bucket_rows: int, all_pairs: bool
) -> DataFrame:
    """Compare strings within small buckets, and split oversized buckets until none remain."""
    initial_columns = {
        "parent": F.lit(0).cast("bigint"),
        "rest": F.col("text"),
        "in_index": F.lit(True),
    }
    with_parity = (
        strings.select("id", "text")
        .dropna()
        .withColumn("parity", _bigram_parity(F.col("text")))
    )
    is_oversized = (F.count("*") > bucket_rows) & (F.min("width") > 0)
    matches = []
    with Workspace(strings.sparkSession) as workspace:
        pending = workspace.store(with_parity).withColumns(initial_columns)
        while True:
            entries = with_probes(
                pending, F.col("rest"), max_edits, seed=F.col("parent")
            )
            exploded_probes = F.inline(F.arrays_zip("buckets", "probes")).alias(
                "bucket", "probe"
            )
            entries = entries.select(*pending.columns, exploded_probes).select(
                "*", "probe.*"
            )
            entries = entries.withColumn(
                "in_index", F.col("in_index") & F.col("indexed")
            )
            can_match = (F.count("*") > 1) & F.bool_or("in_index")
            buckets = entries.groupBy("bucket").agg(
                is_oversized.alias("crowded"), can_match.alias("can_match")
            )
            buckets, metrics = workspace.measure_and_store(
                buckets.where("can_match").drop("can_match"),
                crowded=F.count_if("crowded"),
            )
            if metrics["rows"] <= _MAX_BROADCAST_BUCKETS:
                buckets = F.broadcast(buckets)
            # Materialize this join before the comparison so it can split a skewed bucket over tasks.
            small = workspace.store(
                entries.join(buckets.where("NOT crowded"), "bucket", "left_semi")
            )
            matches.append(_compare_within_buckets(small, max_edits, all_pairs))
            if not metrics["crowded"]:
                return store(reduce(DataFrame.unionByName, matches).distinct())
            oversized = entries.join(buckets.where("crowded"), "bucket", "left_semi")
            pending = workspace.store(
                _strip_bucket_affixes(
                    workspace.store(_remove_segment(oversized)), workspace
                )
            )


def _bigram_parity(text: Column) -> Column:
    """Compute a 64-bit parity signature by flipping one bit for each character bigram.

    A substitution flips at most four bits and any other edit at most three, so most candidate
    pairs in a bucket are pruned without comparing their texts.
    """

    def flip_bit(bits: Column, bigram: Column) -> Column:
        return bits.bitwiseXOR(
            F.call_function("shiftleft", F.lit(1).cast("bigint"), F.hash(bigram))
        )

    bigrams = F.regexp_extract_all(text, F.lit("(?s)(?=(..))."))
    return F.aggregate(bigrams, F.lit(0).cast("bigint"), flip_bit)


def _compare_within_buckets(
    entries: DataFrame, max_edits: int, all_pairs: bool
) -> DataFrame:
    later = entries.select("bucket", "id", "text", "in_index", "parity")
    later = later.withColumn("length", F.length("text"))
    earlier = later.toDF(*(f"earlier_{name}" for name in later.columns))
    length_diff = F.abs(F.col("length") - F.col("earlier_length"))
    hamming_distance = F.bit_count(F.col("parity").bitwiseXOR(F.col("earlier_parity")))
    edits = bounded_edit_distance(F.col("text"), F.col("earlier_text"), max_edits)
    is_match = (
        (F.col("bucket") == F.col("earlier_bucket"))
        & (length_diff <= max_edits)
        & (hamming_distance <= 4 * max_edits - length_diff)
        & (F.col("in_index") | F.col("earlier_in_index"))
        & (F.col("earlier_id") < F.col("id"))
        & (edits <= max_edits)
    )
    if all_pairs:
        return later.join(earlier, is_match).select(
            "id", "earlier_id", edits.alias("edits")
        )
    return later.join(earlier, is_match, "left_semi").select("id")


def _remove_segment(entries: DataFrame) -> DataFrame:
    rest = F.overlay("rest", F.lit(""), F.col("start") + 1, F.col("width")).alias(
        "rest"
    )
    return entries.select(
        "id", "text", "parity", "in_index", F.col("bucket").alias("parent"), rest
    )


def _strip_bucket_affixes(entries: DataFrame, workspace: Workspace) -> DataFrame:
    """Strip the prefix and suffix common to all strings in a bucket.

    This reduces templated strings to their variable part in one step. Any prefix shared by the
    lexicographic minimum and maximum is also shared by every string between them.
    """
    reversed_rest = F.reverse("rest")
    bounds = entries.groupBy("parent").agg(
        F.min("rest").alias("head_a"),
        F.max("rest").alias("head_b"),
        F.reverse(F.min(reversed_rest)).alias("tail_a"),
        F.reverse(F.max(reversed_rest)).alias("tail_b"),
        F.min(F.length("rest")).alias("shortest"),
    )
    affix_lengths = common_affix_lengths(*map(F.col, bounds.columns[1:]))
    joined = entries.join(
        workspace.store(bounds.select("parent", affix_lengths.alias("ends"))), "parent"
    )
    return joined.withColumn("rest", strip_affixes(F.col("rest"), F.col("ends"))).drop(
        "ends"
    )
