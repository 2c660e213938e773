"""Scan documents for credentials, using a trigram index to prefilter candidates for each regex."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from maltlake.functions.arrays import let, running_sums
from maltlake.llm.batches import select_id_and_text
from maltlake.llm.trigrams import (
    posting_bitmask,
    posting_block,
    search,
    build_trigram_index,
    build_trigram_query,
    trigrams_in,
)
from maltlake.operators.reuse import broadcast_if_small


@dataclass(frozen=True)
class Rule:
    """A secret detection rule. ``group`` captures the secret and must end where the match ends.

    Matches whose secret is shorter than ``min_chars`` are dropped but still consume their text.
    A span covers only the secret, or the entire match if ``whole_match`` is set.
    """

    kind: str
    pattern: str
    group: int = 0
    min_chars: int = 1
    whole_match: bool = False


# Assignments to common credential names, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_chars=8,
        whole_match=True,
    ),
    Rule("access", r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", r"[0-9a-f]{32,}"),
)
# Standard credential formats with recognizable markers: PEM, JWT, HTTP bearer and URL user info.
FORMAT_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]{0,16}PRIVATE KEY-----[A-Za-z0-9+/=\r\n]*"),
    Rule(
        "web_token",
        r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+",
    ),
    Rule("bearer", r"Bearer ([A-Za-z0-9._~+/-]{20,}=*)", group=1),
    Rule("url_password", r"://[^ \t\r\n/:@]+:([^ \t\r\n/@]+)(?=@)", group=1),
)
DEFAULT_RULES = BASE_RULES + FORMAT_RULES


def find_secrets(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    index: DataFrame | None = None,
) -> DataFrame:
    """Return ``doc_id`` and ``spans``, an array of ``(kind, start, end)``, for every row.

    Each rule yields its leftmost non-overlapping matches. Offsets are zero-based code point
    positions with an exclusive end, and spans are sorted by start, then by rule order. A rule with
    required trigrams runs only on the candidate documents from ``index``, which is built on demand
    if not provided. Other rules scan every document.

    Null or empty text has no spans. Rows with a null id are not indexed, so every rule scans them.
    Duplicate rows produce duplicate results, and other columns are ignored.
    """
    queries = {
        rule: query for rule in rules if (query := build_trigram_query(rule.pattern))
    }
    texts = select_id_and_text(docs)
    is_candidate = dict.fromkeys(rules, F.lit(True))
    if queries:
        if index is None:
            index = build_trigram_index(
                docs, only=set().union(*map(trigrams_in, queries.values()))
            )
        candidates = broadcast_if_small(search(index, list(queries.values())))
        texts = texts.join(
            candidates, posting_block(F.col("doc_id")) == F.col("block"), "left"
        )
        for query_idx, rule in enumerate(queries):
            bit = F.col("bitmaps")[query_idx].bitwiseAND(
                posting_bitmask(F.col("doc_id"))
            )
            is_candidate[rule] = F.col("doc_id").isNull() | (bit != 0)

    spans_per_rule = (
        F.when(is_candidate[rule], _find_spans(F.col("text"), rule, rank)).otherwise(
            F.array()
        )
        for rank, rule in enumerate(rules)
    )
    spans = F.transform(
        F.sort_array(F.concat(*spans_per_rule)),
        lambda span: F.struct(
            *(span[name].alias(name) for name in ("kind", "start", "end"))
        ),
    )
    return texts.select("doc_id", spans.alias("spans"))


def _find_spans(text: Column, rule: Rule, rank: int) -> Column:
    """Return a rule's spans, deriving offsets from the cumulative lengths of matches and gaps."""
    pattern = F.lit(rule.pattern)

    def build_span(end: Column, hit: Column) -> Column:
        return F.struct(
            (end - F.length(hit["match" if rule.whole_match else "secret"])).alias(
                "start"
            ),
            F.lit(rank).alias("rank"),
            end.alias("end"),
            F.lit(rule.kind).alias("kind"),
            F.length(hit["secret"]).alias("secret_chars"),
        )

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        ends = running_sums(
            F.zip_with(gaps, matches, lambda a, b: F.length(a) + F.length(b))
        )
        secrets = F.regexp_extract_all(text, pattern, rule.group)
        hits = F.arrays_zip(matches.alias("match"), secrets.alias("secret"))
        spans = F.zip_with(ends, hits, build_span)
        valid_spans = F.filter(spans, lambda s: s["secret_chars"] >= rule.min_chars)
        return F.when(F.size(matches) > 0, valid_spans).otherwise(F.array())

    return let(F.regexp_extract_all(text, pattern, 0), locate_matches)
