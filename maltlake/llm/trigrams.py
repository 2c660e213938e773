"""A trigram inverted index, and the Boolean queries that narrow a regex down to few documents.

See Cox, "Regular Expression Matching with a Trigram Index", 2012. Trigrams are in lower case, so
one index serves patterns that ignore case and those that do not.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Collection, Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from re import _constants as node
from re import _parser as regex_parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from maltlake.llm.batches import select_id_and_text

# A posting row is a bitmap of the 64 consecutive ids that agree in all but their last six bits.
_BLOCK_BITS = 6
# A part of a pattern with more spellings than this counts as "any text".
_MAX_EXPANSIONS = 8


@dataclass(frozen=True)
class BooleanQuery:
    """All (``operator.and_``) or any (``operator.or_``) of some trigram queries."""

    join: Callable
    parts: tuple[Query, ...]


# A trigram, a combination, or None where any text could match.
Query = str | BooleanQuery | None


def build_trigram_query(pattern: str) -> Query:
    """Return a condition on trigrams that holds for every text in which the regex matches.

    It is None if the pattern has no mandatory trigram. The pattern must mean the same in Java,
    which runs it, and in Python, which takes it apart here.
    """
    return _as_query(*_analyze_sequence(regex_parser.parse(pattern)))


def trigrams_in(query: Query) -> set[str]:
    """Return the trigrams whose postings a query reads."""
    if isinstance(query, BooleanQuery):
        return set().union(*map(trigrams_in, query.parts))
    return set() if query is None else {query}


def build_trigram_index(
    docs: DataFrame, only: Collection[str] | None = None
) -> DataFrame:
    """Return the postings ``(trigram, block, bitmap)`` of all documents with an id.

    Bit ``i`` of a bitmap stands for the id ``64 * block + i``, so a trigram that occurs everywhere
    is spread over many small rows. Store the whole index to try new patterns without reading the
    texts; for a single scan, index ``only`` the trigrams that it asks for.
    """
    texts = select_id_and_text(docs).where(F.col("doc_id").isNotNull())
    # The generator keeps the text from being lowered again for every trigram.
    lowered = texts.select("doc_id", F.explode(F.array(F.lower("text"))).alias("text"))
    if only is None:
        present = F.array_distinct(
            F.regexp_extract_all("text", F.lit("(?s)(?=(...))."))
        )
    else:
        wanted = (
            F.when(F.col("text").contains(trigram), trigram) for trigram in sorted(only)
        )
        present = F.array(*wanted).cast("array<string>")
    postings = lowered.select("doc_id", F.explode(present).alias("trigram")).dropna()
    blocks = postings.groupBy("trigram", posting_block(F.col("doc_id")).alias("block"))
    return blocks.agg(F.bit_or(posting_bitmask(F.col("doc_id"))).alias("bitmap"))


def search(index: DataFrame, queries: Sequence[str | BooleanQuery]) -> DataFrame:
    """Intersect and unite postings; return ``(block, bitmaps)`` with one bitmap per query.

    Blocks in which no document satisfies any query are left out.
    """
    wanted = sorted(set().union(*map(trigrams_in, queries)))
    postings = index.where(F.col("trigram").isin(wanted))

    def evaluate(query: str | BooleanQuery) -> Column:
        if isinstance(query, str):
            return F.bit_or(
                F.when(F.col("trigram") == query, F.col("bitmap")).otherwise(0)
            )
        join = Column.bitwiseAND if query.join is operator.and_ else Column.bitwiseOR
        return reduce(join, map(evaluate, query.parts))

    blocks = postings.groupBy("block").agg(
        F.array(*map(evaluate, queries)).alias("bitmaps")
    )
    return blocks.where(F.exists("bitmaps", lambda bitmap: bitmap != 0))


def posting_block(doc_id: Column) -> Column:
    """Return the block of postings that holds an id."""
    return F.shiftright(doc_id, _BLOCK_BITS)


def posting_bitmask(doc_id: Column) -> Column:
    """Return the bitmap in which only this id is set."""
    place = doc_id.bitwiseAND(2**_BLOCK_BITS - 1).cast("int")
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), place)


def _analyze_sequence(items: Iterable[tuple]) -> tuple[set[str] | None, Query]:
    """Describe parts in a row by all their spellings or, if there are too many, by a query."""
    run, finished = {""}, []
    for spellings, query in map(_analyze_node, items):
        if spellings and len(run) * len(spellings) <= _MAX_EXPANSIONS:
            run = {head + tail for head in run for tail in spellings}
        else:
            finished += [_as_query(run, None), query]
            run = spellings or {""}
    return (
        (None, _all_of([*finished, _as_query(run, None)])) if finished else (run, None)
    )


def _analyze_node(item: tuple) -> tuple[set[str] | None, Query]:
    match item:
        case (node.LITERAL, code) if code < 128:
            return {chr(code).lower()}, None
        case (node.IN, members):
            return _analyze_alternation([_analyze_node(member) for member in members])
        case (node.BRANCH, (_, branches)):
            return _analyze_alternation(
                [_analyze_sequence(branch) for branch in branches]
            )
        case (node.SUBPATTERN, (*_, inner)):
            return _analyze_sequence(inner)
        case (node.MAX_REPEAT | node.MIN_REPEAT, (0, 1, inner)):
            return _analyze_alternation([({""}, None), _analyze_sequence(inner)])
        case (node.MAX_REPEAT | node.MIN_REPEAT, (least, _, inner)) if least > 0:
            return None, _as_query(*_analyze_sequence([*inner] * min(least, 3)))
        case (node.AT | node.ASSERT | node.ASSERT_NOT, _):
            return {""}, None
    return None, None


def _analyze_alternation(
    options: list[tuple[set[str] | None, Query]],
) -> tuple[set[str] | None, Query]:
    if all(spellings for spellings, _ in options):
        united = set().union(*(spellings for spellings, _ in options))
        if len(united) <= _MAX_EXPANSIONS:
            return united, None
    return None, _any_of([_as_query(*option) for option in options])


def _as_query(spellings: set[str] | None, query: Query) -> Query:
    if spellings is None:
        return query
    cut = (
        [word[at : at + 3] for at in range(len(word) - 2)] for word in sorted(spellings)
    )
    return _any_of([_all_of(trigrams) for trigrams in cut])


def _all_of(parts: Sequence[Query]) -> Query:
    return _combine(operator.and_, [part for part in parts if part is not None])


def _any_of(parts: Sequence[Query]) -> Query:
    return None if None in parts else _combine(operator.or_, parts)


def _combine(join: Callable, parts: Sequence[Query]) -> Query:
    distinct = tuple(dict.fromkeys(parts))
    return (
        BooleanQuery(join, distinct)
        if len(distinct) > 1
        else next(iter(distinct), None)
    )
