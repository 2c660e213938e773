"""Test the pipeline on a small corpus with one synthetic case per stage."""

from __future__ import annotations

from pathlib import Path
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from maltlake.llm.__main__ import main
from maltlake.operators.reuse import store
from maltlake.session import get_shared_dir
from maltlake.sources.tables import read_table
from tests.llm.corpus import documents, generate_text, with_conflicting_columns
from tests.support import to_multiset
from tests.test_lost_executors import losing_shuffles

RANDOM = Random(19)
CLEAN_DOCS = {
    n: f"{generate_text(RANDOM, 70)}.\n{generate_text(RANDOM, 70)}." for n in range(60)
}
# Deliberately corrupted prose.
LOW_QUALITY_DOCS = {
    n: generate_text(RANDOM, 140).upper().replace(" ", "!! ") for n in range(100, 130)
}
ITEM = generate_text(RANDOM, 30)
NEW_LINE = f"{generate_text(RANDOM, 70)}."
CASES = {
    200: f"{CLEAN_DOCS[0].splitlines()[0]}?\n{NEW_LINE}",
    201: CLEAN_DOCS[1],
    202: CLEAN_DOCS[2].replace(".", " onetion."),
    203: f"{generate_text(RANDOM, 70)}.\n{generate_text(RANDOM, 40)} {ITEM}.",
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("corpus")
    docs = documents(spark, (CLEAN_DOCS | LOW_QUALITY_DOCS | CASES).items())
    labels = [*((n, 1) for n in range(50)), *((n, 0) for n in range(100, 125))]
    tables = {
        "documents": docs.withColumn("n_chars", F.length("text").cast("bigint")),
        "labels": spark.createDataFrame(labels, "doc_id bigint, quality int"),
        "benchmark": spark.createDataFrame([(1, ITEM)], "item_id bigint, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(str(path / f"{name}.parquet"))
    return str(path)


def test_pipeline_applies_all_stages_despite_shuffle_loss(spark, folder, encode):
    with losing_shuffles(spark):
        packed = corpus_pipeline.run(spark, folder)
    retained = CLEAN_DOCS | {200: NEW_LINE}
    expected = [
        (n, np.array([*encode(text), 0], "<u4").tobytes())
        for n, text in retained.items()
    ]
    assert to_multiset(packed.select("doc_id", "ids")) == to_multiset(expected)
    assert not list(Path(get_shared_dir(spark), "maltlake").glob("_staging-*"))


@pytest.mark.parametrize("name", dict(corpus_pipeline.PIPELINE_STAGES))
def test_stage_handles_edge_cases_and_empty_input(spark, folder, name):
    edge_cases = [
        (None, None),
        (None, CLEAN_DOCS[3][::-1]),
        (300, ""),
        (301, None),
        (5, CLEAN_DOCS[5]),
    ]
    edge_cases += [(302, generate_text(Random(20), 100_000))]
    docs = read_table(spark, folder, "documents").unionByName(
        documents(spark, edge_cases), True
    )
    docs = store(with_conflicting_columns(docs))
    stage = dict(corpus_pipeline.PIPELINE_STAGES)[name]

    result = store(stage(spark, docs, folder))
    assert to_multiset(result.where("doc_id < 60").select("doc_id")) == to_multiset(
        [(n,) for n in [*CLEAN_DOCS, 5]]
    )
    assert (
        name == corpus_pipeline.PIPELINE_STAGES[-1][0] or result.dtypes == docs.dtypes
    )
    assert stage(spark, docs.limit(0), folder).count() == 0


def test_cli_runs_query(spark, folder, tmp_path):
    main(["benchmark_overlap", folder, str(tmp_path / "report")])
    report = spark.read.parquet(str(tmp_path / "report"))
    assert to_multiset(
        report.where("contaminated").select("doc_id", "n_hit")
    ) == to_multiset([(203, 30)])
