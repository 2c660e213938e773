"""Turn raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the
``documents``, ``labels`` and ``benchmark`` tables. Every stage except the last preserves its input
columns, regardless of their names. All stages accept nulls, duplicate rows and empty tables; see
the underlying operators for how these are handled.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from maltlake.llm.decontamination import drop_contaminated
from maltlake.llm.jaccard import drop_near_duplicates
from maltlake.llm.line_dedup import drop_duplicate_lines
from maltlake.llm.packing import build_sequences, split_into_pieces, pack_pieces
from maltlake.llm.quality import drop_low_quality
from maltlake.llm.queries import train_with_holdout
from maltlake.operators.reuse import Workspace, store
from maltlake.session import releasing_scratch, start_session
from maltlake.sinks.tables import publish_table
from maltlake.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. Null text is treated as empty."""
    return drop_low_quality(
        docs, train_with_holdout(docs, read_table(spark, sf_dir, "labels"))
    )


def keep_first_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines and drop documents emptied as a result. Null and blank texts are kept."""
    return drop_duplicate_lines(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id among near-duplicates. Null ids and texts without words are kept."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap with the benchmark. Texts without words are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each chunk's token ids and position. Null or empty text yields only the EOS token."""
    return pack_pieces(split_into_pieces(docs))


PIPELINE_STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", keep_first_lines),
    ("ngram_jaccard_join", keep_one_of_each_group),
    ("benchmark_decontamination", keep_uncontaminated),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all pipeline stages on the ``documents`` table.

    Each stage's output is materialized as Parquet in shared storage, so losing an executor only
    recomputes work from one stage. Intermediate outputs are deleted at the end.
    """
    *filter_stages, (_, final_stage) = PIPELINE_STAGES
    docs = read_table(spark, sf_dir, "documents")
    with Workspace(spark) as workspace:
        for _, stage in filter_stages:
            with releasing_scratch(spark):
                docs = workspace.store(stage(spark, docs, sf_dir))
        return store(final_stage(spark, docs, sf_dir))


def main() -> None:
    """Run the pipeline on a folder of tables, and publish one row per training sequence."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("tables", help="folder that holds the tables as NAME.parquet")
    parser.add_argument("output", help="path or URI of the sequences")
    args = parser.parse_args()
    spark = start_session("corpus pipeline")
    with releasing_scratch(spark):
        publish_table(build_sequences(run(spark, args.tables)), args.output)


if __name__ == "__main__":
    main()
