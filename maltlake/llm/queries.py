"""Training-data jobs over the ``documents``, ``labels``, ``benchmark`` and ``pages`` tables."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from maltlake.llm.additive_model import AdditiveModel
from maltlake.llm.decontamination import find_contamination
from maltlake.llm.extraction import extract_articles, train_extractor
from maltlake.llm.jaccard import SimilarityConfig, find_near_duplicate_groups
from maltlake.llm.line_dedup import dedupe_lines
from maltlake.llm.packing import split_into_pieces, pack_pieces
from maltlake.llm.quality import MIN_SCORE, score_documents, train_quality_model
from maltlake.llm.secret_scan import BASE_RULES, find_secrets
from maltlake.llm.sharding import shard_names, write_shards
from maltlake.session import new_scratch_path
from maltlake.sources.tables import read_table

SHARDS = 128
_FOLDS = 5
_LOWERED_SQL = (
    f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
)


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of the base-rule matches."""
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(parts, ",")

    return find_secrets(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize benchmark contamination per document: overlapping words and matched items."""
    tables = (read_table(spark, sf_dir, name) for name in ("documents", "benchmark"))
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return find_contamination(*tables).select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("bigint").alias("n_hit"),
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


BENCHMARK_OVERLAP_SQL = rf"""
WITH texts AS (
    SELECT doc_id, item_id,
           regexp_extract_all({_LOWERED_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (FROM documents UNION ALL BY NAME FROM benchmark)
), spans AS (
    SELECT doc_id, item_id, size, len(words) AS n_words,
           unnest(range(1, len(words) - size + 2)) AS place,
           unnest([words[p:p + size - 1] FOR p IN range(1, len(words) - size + 2)]) AS span
    FROM texts, (SELECT DISTINCT least(len(words), 13) AS size FROM texts WHERE doc_id IS NULL)
    WHERE size > 0
), hits AS (
    SELECT d.doc_id, i.item_id::VARCHAR AS item, unnest(range(d.place, d.place + d.size)) AS word
    FROM spans d JOIN spans i USING (span)
    WHERE d.doc_id IS NOT NULL AND i.doc_id IS NULL AND i.size = least(i.n_words, 13)
)
SELECT doc_id, len(words) AS n_words, count(DISTINCT word) AS n_hit,
       count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM texts LEFT JOIN hits USING (doc_id) WHERE doc_id IS NOT NULL GROUP BY doc_id, n_words"""


def page_articles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = read_table(spark, sf_dir, "pages")
    return extract_articles(pages, train_extractor(pages))


def packing_plan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document piece's position in a training sequence and its token id checksum."""
    pieces = split_into_pieces(read_table(spark, sf_dir, "documents"))
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def sharded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the documents partitioned by shard and read them back with ``slot`` and ``shard``."""
    documents = read_table(spark, sf_dir, "documents")
    return write_shards(
        documents, new_scratch_path(spark, "shards"), shard_names(SHARDS)
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    documents = read_table(spark, sf_dir, "documents")
    model = train_with_holdout(documents, read_table(spark, sf_dir, "labels"))
    return score_documents(documents, model).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= MIN_SCORE).cast("int").alias("predicted"),
    )


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove lines that duplicate an earlier line, exactly or within an edit distance of two."""
    return dedupe_lines(read_table(spark, sf_dir, "documents"))


def near_duplicate_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group documents connected by at least 90% Jaccard similarity on three-word shingles."""
    documents = read_table(spark, sf_dir, "documents")
    return find_near_duplicate_groups(documents, SimilarityConfig(words=3, percent=90))


SHINGLE_COMPONENTS_SQL = rf"""
WITH RECURSIVE sets AS (
    SELECT doc_id, list_distinct(
        [words[p:p + 2] FOR p IN range(1, len(words) + 1) IF p = 1 OR p + 2 <= len(words)]
    ) AS shingles
    FROM (SELECT doc_id, regexp_extract_all({_LOWERED_SQL}, '[^\x20\x09-\x0D]+') AS words
          FROM documents)
), entries AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS (
    SELECT x.doc_id AS a, y.doc_id AS b FROM entries x JOIN entries y USING (shingle)
    GROUP BY a, b, x.size, y.size HAVING 100 * count(*) >= 90 * (x.size + y.size - count(*))
), reached AS (
    SELECT doc_id, doc_id AS other FROM sets
    UNION SELECT doc_id, b FROM reached JOIN links ON other = a
)
SELECT doc_id, len(shingles) AS n_shingles, min(other) AS component_id
FROM sets JOIN reached USING (doc_id) GROUP BY ALL"""


def train_with_holdout(docs: DataFrame, labels: DataFrame) -> AdditiveModel:
    """Train the quality model on about 80% of the labels, holding out the rest for evaluation."""
    return train_quality_model(docs, labels.where(~_is_held_out()))


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % _FOLDS == 0
