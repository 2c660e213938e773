"""Deduplicate lines across a corpus by exact match or edit distance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from maltlake.functions.arrays import let
from maltlake.llm.edit_join import BUCKET_ROWS, find_near_duplicate_ids, with_probes
from maltlake.operators.reuse import Workspace, store

MAX_EDITS = 2
MIN_NEAR_CHARS = 24

_NON_WHITESPACE_PATTERN = r"(?U)\S"
# A line's position. The version is a hash of the text that distinguishes rows with the same id.
_POSITION_COLUMNS = ("doc_id", "version", "line_no")
# A line's content digest. Uses two independent hashes, as 64 bits collide across billions of lines.
_DIGEST_COLUMNS = ["hash", "checksum"]


def find_duplicate_lines(
    docs: DataFrame,
    max_edits: int = MAX_EDITS,
    min_near_chars: int = MIN_NEAR_CHARS,
    bucket_rows: int = BUCKET_ROWS,
) -> DataFrame:
    """Return ``(doc_id, version, line_no, exact)`` for each line that duplicates an earlier one.

    Lines are split on ``\\n``, numbered from 0, and ordered by id and then line number. A line is a
    duplicate if it equals an earlier line, or if both have at least ``min_near_chars`` characters
    and are within ``max_edits`` edits. Shorter lines must match exactly, since a few edits can
    change their meaning. The earlier line may itself be a duplicate. Blank lines are never
    duplicates, and null text has no lines.

    Null ids sort first. Rows with the same id and text are treated as one document, not as
    duplicates of each other. Other columns are ignored.
    """
    with Workspace(docs.sparkSession) as workspace:
        line_hashes = workspace.store(_hash_lines(docs, max_edits, min_near_chars))
        exact_duplicates = workspace.store(
            _find_exact_duplicates(line_hashes, workspace)
        )
        candidates = _null_safe_join(
            _find_near_duplicate_candidates(line_hashes, workspace),
            exact_duplicates,
            _POSITION_COLUMNS,
            "left_anti",
        )
        near_duplicates = find_near_duplicate_ids(
            _get_line_texts(docs, candidates), max_edits, bucket_rows
        ).select("id.*")
        is_exact = F.lit(True).alias("exact")
        return store(
            exact_duplicates.select("*", is_exact).union(
                near_duplicates.select("*", ~is_exact)
            )
        )


def dedupe_lines(docs: DataFrame, **options: int) -> DataFrame:
    """Return each row's ``doc_id`` and ``text`` with duplicate lines removed.

    ``n_lines`` is the original line count; ``n_exact`` and ``n_near`` count the exact and near
    duplicates removed. Null text stays null. See :func:`find_duplicate_lines` for the matching
    rules and options.
    """
    annotated = _with_duplicate_lines(docs.select("doc_id", "text"), options)
    n_exact = F.size(F.filter("repeats", lambda duplicate: duplicate["exact"]))
    n_newlines = F.octet_length("row.text") - F.octet_length(
        F.replace("row.text", F.lit("\n"))
    )
    return annotated.select(
        "row.doc_id",
        _text_without_duplicates().alias("text"),
        F.zeroifnull(n_newlines + 1).cast("bigint").alias("n_lines"),
        n_exact.cast("bigint").alias("n_exact"),
        (F.size("repeats") - n_exact).cast("bigint").alias("n_near"),
    )


def drop_duplicate_lines(docs: DataFrame, **options: int) -> DataFrame:
    """Remove duplicate lines, preserving all columns and updating ``n_chars`` if present.

    Documents left blank by deduplication are dropped. Those already null or blank are kept.
    """
    annotated = _with_duplicate_lines(docs, options)
    is_unchanged = F.size("repeats") == 0
    # Use explode so that the filter below does not rebuild the text a second time.
    annotated = annotated.select(
        "*", F.explode(F.array(_text_without_duplicates())).alias("text")
    )
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        n_chars = F.length("text").cast(docs.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars", F.when(is_unchanged, F.col("row.n_chars")).otherwise(n_chars)
        )
    filtered = annotated.where(
        is_unchanged | F.col("text").rlike(_NON_WHITESPACE_PATTERN)
    )
    return filtered.select(row.alias("row")).select("row.*")


def _with_version_keys(docs: DataFrame) -> DataFrame:
    """Key rows by id and version, nesting their columns in ``row`` to avoid name collisions."""
    return docs.select(
        "doc_id", F.xxhash64("text").alias("version"), F.struct("*").alias("row")
    )


def _hash_lines(docs: DataFrame, max_edits: int, min_near_chars: int) -> DataFrame:
    """Return the position, digest and probe buckets of each non-blank line."""
    line = F.col("line")
    exploded_lines = F.posexplode(F.split("row.text", "\n")).alias("line_no", "line")
    starts_with_visible_ascii = F.ascii(line).between(ord("!"), ord("~"))
    lines = (
        _with_version_keys(docs)
        .select(*_POSITION_COLUMNS[:2], exploded_lines)
        .where(starts_with_visible_ascii | line.rlike(_NON_WHITESPACE_PATTERN))
    )
    has_min_length = F.length(F.left(line, F.lit(min_near_chars))) == min_near_chars
    return with_probes(lines, line, max_edits, seed=F.lit(0)).select(
        *_POSITION_COLUMNS,
        F.xxhash64(line).alias("hash"),
        F.crc32(line).alias("checksum"),
        F.when(has_min_length, F.col("buckets")).alias("buckets"),
    )


def _find_exact_duplicates(line_hashes: DataFrame, workspace: Workspace) -> DataFrame:
    """Return the positions of identical lines, excluding each first occurrence.

    The aggregation combines map-side, so it shuffles a hot key only once per task.
    """
    position = F.struct(*_POSITION_COLUMNS)
    first_occurrences = line_hashes.groupBy(_DIGEST_COLUMNS).agg(
        F.min(position).alias("first"), F.count("*").alias("uses")
    )
    first_occurrences = workspace.store(first_occurrences.where(F.col("uses") > 1))
    return (
        line_hashes.join(first_occurrences, _DIGEST_COLUMNS)
        .where(position > F.col("first"))
        .select(*_POSITION_COLUMNS)
        .distinct()
    )


def _find_near_duplicate_candidates(
    line_hashes: DataFrame, workspace: Workspace
) -> DataFrame:
    """Return the positions of lines that share a segment index bucket with a different line.

    This step uses only hashes, so text is fetched and verified for just the few candidates.
    """
    probes = line_hashes.withColumn("bucket", F.explode("buckets"))
    buckets = probes.groupBy("bucket").agg(
        (F.min("hash") < F.max("hash")).alias("shared")
    )
    shared_buckets = workspace.broadcast_if_small(
        buckets.where("shared").select("bucket")
    )
    return (
        probes.join(shared_buckets, "bucket", "left_semi")
        .select(*_POSITION_COLUMNS)
        .distinct()
    )


def _get_line_texts(docs: DataFrame, positions: DataFrame) -> DataFrame:
    """Return ``(id, text)`` for the lines at the given positions."""
    line_numbers = positions.groupBy(*_POSITION_COLUMNS[:2]).agg(
        F.collect_set("line_no").alias("numbers")
    )
    texts = _null_safe_join(
        _with_version_keys(docs.select("doc_id", "text")),
        line_numbers,
        _POSITION_COLUMNS[:2],
        "inner",
    )

    def select_lines(lines: Column) -> Column:
        def build_line_struct(line_no: Column) -> Column:
            position = F.struct("doc_id", "version", line_no.alias("line_no"))
            return F.struct(position.alias("id"), lines[line_no].alias("text"))

        return F.transform("numbers", build_line_struct)

    return texts.select(
        F.inline(let(F.split("row.text", "\n"), select_lines))
    ).distinct()


def _with_duplicate_lines(docs: DataFrame, options: dict[str, int]) -> DataFrame:
    """Return each ``row`` with a sorted array of its duplicate lines in ``repeats``."""
    duplicates_by_doc = find_duplicate_lines(
        docs.select("doc_id", "text"), **options
    ).groupBy(*_POSITION_COLUMNS[:2])
    sorted_duplicates = F.sort_array(
        F.collect_list(F.struct("line_no", "exact"))
    ).alias("repeats")
    joined = _null_safe_join(
        _with_version_keys(docs),
        duplicates_by_doc.agg(sorted_duplicates),
        _POSITION_COLUMNS[:2],
        "left",
    )
    return joined.select("row", F.coalesce("repeats", F.array()).alias("repeats"))


def _text_without_duplicates() -> Column:
    """Rebuild the text in linear time by concatenating the slices between duplicate lines."""
    line_numbers = F.col("repeats.line_no")

    def remove_duplicates(lines: Column) -> Column:
        lower_bounds = F.array_prepend(line_numbers, -1)
        upper_bounds = F.array_append(line_numbers, F.size(lines))
        return F.flatten(
            F.zip_with(
                lower_bounds,
                upper_bounds,
                lambda lo, hi: F.slice(lines, lo + 2, hi - lo - 1),
            )
        )

    deduped_text = F.array_join(let(F.split("row.text", "\n"), remove_duplicates), "\n")
    return F.when(F.size("repeats") == 0, F.col("row.text")).otherwise(deduped_text)


def _null_safe_join(
    left: DataFrame, right: DataFrame, keys: tuple[str, ...], how: str
) -> DataFrame:
    """Join on ``keys`` using null-safe equality."""
    right = right.withColumnsRenamed({key: f"other_{key}" for key in keys})
    joined = left.join(
        right, [F.col(key).eqNullSafe(F.col(f"other_{key}")) for key in keys], how
    )
    return joined.drop(*(f"other_{key}" for key in keys))
