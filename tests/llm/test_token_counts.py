"""Test incremental token counts against re-encoding the full text after edits."""

from __future__ import annotations

import os
from itertools import pairwise
from pathlib import Path
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from maltlake.llm import tokens
from maltlake.llm.token_counts import apply_edits, build_token_trees
from maltlake.llm.tokens import DEFAULT_TOKENIZER, Encoder, broadcast_tokenizer
from tests.llm.corpus import documents, generate_text, with_conflicting_columns
from tests.support import to_multiset

# Fragments that exercise boundary cases in the tokenizer's splitting rules.
TEXT_FRAGMENTS = [*" \n\t\r\x1c\x85\xa0  　'.1éà😀", "  ", "'s", "ll", "word", " the"]
TEXT_FRAGMENTS += ["<|endoftext|>", "!", ",", "×", "ß", "\xad"]
EDITS_SCHEMA = "doc_id bigint, edits array<struct<start: bigint, end: bigint, replacement: string>>"


@pytest.fixture(scope="module")
def encoder():
    return Encoder(
        Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER).read_text("utf-8")
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join) | st.text(), max_size=4
    )
)
def test_chunked_encoding_matches_full_text_encoding(encoder, encode, texts):
    token_ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    assert [token_ids[start:end].tolist() for start, end in pairwise(offsets)] == list(
        map(encode, texts)
    )


def test_encoding_matches_reference_for_code_points_through_u3000_and_bom(
    encoder, encode
):
    text = "".join(
        f"a{c}  {c} {c}\n b{c}. x'{c}" for c in map(chr, [*range(0x3001), 0xFEFF])
    )
    assert encoder.encode(pa.array([text]))[0].tolist() == encode(text)


def test_cache_eviction_does_not_change_token_ids(encoder, encode, monkeypatch):
    monkeypatch.setattr(tokens, "_MAX_KNOWN_BYTES", 500)
    for text in (generate_text(Random(seed), 300) for seed in range(3)):
        assert encoder.encode(pa.array([text]))[0].tolist() == encode(text)


def test_token_counts_stay_exact_across_edit_batches(spark, encode):
    rng = Random(15)

    def random_text(max_fragments: int) -> str:
        return "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, max_fragments)))

    texts = {doc_id: random_text(80) for doc_id in range(300)}
    trees_df = build_token_trees(documents(spark, texts.items()), leaf_chars=6)
    for _ in range(3):
        previous_texts, edit_rows = dict(texts), []
        for doc_id, text in previous_texts.items():
            offsets = sorted(rng.choices(range(len(text) + 1), k=2 * rng.randint(0, 4)))
            edits = [
                (
                    start,
                    min(end, start + rng.choice([0, 1, 99])),
                    random_text(max_fragments),
                )
                for start, end, max_fragments in zip(
                    offsets[::2], offsets[1::2], rng.choices([1, 40], k=4)
                )
            ]
            for start, end, replacement in reversed(edits):
                texts[doc_id] = (
                    texts[doc_id][:start] + replacement + texts[doc_id][end:]
                )
            edit_rows.append((doc_id, edits))
        joined_df = trees_df.join(
            spark.createDataFrame(edit_rows, EDITS_SCHEMA), "doc_id"
        )
        trees_df = spark.createDataFrame(
            apply_edits(joined_df, F.col("edits"), leaf_chars=6).toArrow()
        )
        expected = [
            (
                doc_id,
                texts[doc_id],
                len(encode(texts[doc_id])),
                len(encode(previous_texts[doc_id])),
            )
            for doc_id in texts
        ]
        assert to_multiset(
            trees_df.select("doc_id", "text", "n_tokens", "n_tokens_before")
        ) == to_multiset(expected)


def test_small_edit_to_long_text_reencodes_few_characters(spark, encode):
    text = generate_text(Random(16), 100_000)
    edit = F.array(F.struct(F.lit(300_000), F.lit(300_004), F.lit("new")))
    row = apply_edits(build_token_trees(documents(spark, [(1, text)])), edit).first()
    assert row.n_tokens == len(encode(text[:300_000] + "new" + text[300_004:]))
    assert 0 < row.reencoded_chars < 400


def test_handles_edge_case_edits(spark, encode):
    cases = [
        (None, "one two"),
        ([None, (None, 3, "x")], "one two"),
        ([(3, None, "!"), (3, 1, "?"), (4, 99, None)], "one!? "),
        ([(99, 100, "."), (-5, 2, "A")], "Ae two."),
        ([(0, 5, "x"), (2, 6, "y"), (3, 4, "z")], "xyzo"),
        ([(0, 7, "")], ""),
    ]
    edits_df = spark.createDataFrame(
        [(doc_id, case[0]) for doc_id, case in enumerate(cases)], EDITS_SCHEMA
    )
    trees_df = build_token_trees(edits_df.withColumn("text", F.lit("one two"))).join(
        edits_df, "doc_id"
    )
    edited_df = apply_edits(with_conflicting_columns(trees_df), F.col("edits"))
    expected = [
        (doc_id, text, len(encode(text))) for doc_id, (_, text) in enumerate(cases)
    ]
    assert to_multiset(edited_df.select("doc_id", "text", "n_tokens")) == to_multiset(
        expected
    )


def test_handles_edge_case_rows(spark):
    docs = with_conflicting_columns(
        documents(spark, [(1, None), (None, ""), (2, "a b"), (2, "a b")])
    )
    insert_edit = F.array(F.struct(F.lit(0), F.lit(0), F.lit("c ")))
    edited_df = apply_edits(build_token_trees(docs), insert_edit)
    edited_df = edited_df.select("doc_id", "n_tokens_before", "text")
    assert to_multiset(edited_df) == to_multiset(
        [(1, 0, "c "), (None, 0, "c "), *[(2, 2, "c a b")] * 2]
    )
    assert apply_edits(build_token_trees(docs.limit(0)), insert_edit).count() == 0


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        broadcast_tokenizer(
            spark, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )
