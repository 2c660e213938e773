"""Exact Jaccard similarity self-join of documents, using blocked sparse matrix multiplication.

If ``A`` is the document-by-n-gram incidence matrix, ``A`` times its transpose gives the overlap of
every pair. Bounds derived from the set sizes prune almost all of that product:

1. Drop rows with too few shared n-grams to reach the threshold, and deduplicate identical rows.
2. Sort columns by ascending frequency. Matching rows must share a column early in that order, so
   each row keeps only a prefix of its columns, which excludes frequent n-grams (prefix filtering).
3. Multiply the prefixes in tiles of bounded size and accumulate each pair's overlap. Prune a pair
   if its partial overlap plus all its remaining columns is too small (positional filtering).
4. Compute the exact overlap of the remaining candidate pairs.

The bounds come from Bayardo, Ma and Srikant, "Scaling up all pairs similarity search", WWW 2007,
and Xiao, Wang, Lin and Yu, "Efficient similarity joins for near duplicate detection", WWW 2008.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from maltlake.llm.batches import select_id_and_text
from maltlake.llm.incidence import count_private_grams, build_incidence_rows
from maltlake.operators.components import connected_components
from maltlake.operators.groups import with_group_totals
from maltlake.operators.reuse import (
    Workspace,
    broadcast_if_small,
    store,
    with_column_once,
)

TILE_ROWS = 512


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle size in ``words`` and the minimum Jaccard similarity for a match, in ``percent``."""

    words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "A shingle needs a word, and the percentage is from 1 to 100"
            )

    def is_reached(self, overlap: Column, size_a: Column, size_b: Column) -> Column:
        """Check whether two sets with this overlap meet the threshold, using integer arithmetic."""
        return overlap * 100 >= (size_a + size_b - overlap) * self.percent

    def can_link(self, overlap: Column, size: Column) -> Column:
        """Check whether a set could meet the threshold with any other set, given this overlap."""
        return self.is_reached(overlap, size, overlap)


def find_near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id)``, labelling each component by its minimum id.

    Text is split on ASCII whitespace, and only A to Z are lowercased. A text shorter than the
    shingle size yields one shingle. Null or blank text yields none and never matches. Rows with a
    null id are dropped. Duplicate ids produce one result, based on the largest shingle set. Other
    columns are ignored.

    To avoid enumerating all pairs in a large near-duplicate group, each row is first compared with
    its most typical candidate (its anchor). Rows that match the same anchor are not compared.
    """
    with Workspace(docs.sparkSession) as workspace:
        product = _IncidenceProduct(docs, similarity, workspace)
        anchors = workspace.store(
            product.complete(product.likely_anchors()).select("a", "b")
        )
        matches = product.complete(product.multiply(tile_rows, anchors)).select(
            "a", "b"
        )
        components = store(
            connected_components(anchors.union(matches)).select("node", "component")
        )
    grouped = product.members.join(
        components, F.col("class_id") == F.col("node"), "left"
    )
    component_id = F.coalesce("component", "class_id").alias("component_id")
    return grouped.select("doc_id", F.col("size").alias("n_shingles"), component_id)


def find_similar_documents(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    tile_rows: int = TILE_ROWS,
) -> tuple[DataFrame, DataFrame]:
    """Return all matching pairs of distinct shingle sets, and a mapping from documents to sets.

    Matches are ``(a, b, jaccard)`` with ``a < b``, where each set is identified by its minimum id.
    The mapping is ``(doc_id, class_id)``. See :func:`find_near_duplicate_groups` for edge cases.
    """
    with Workspace(docs.sparkSession) as workspace:
        product = _IncidenceProduct(docs, similarity, workspace)
        matches = store(product.complete(product.multiply(tile_rows)))
    return matches, product.members.select("doc_id", "class_id")


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the document with the minimum id in each near-duplicate group, preserving all columns.

    Rows with a null id are kept. Rows with the same id are kept or dropped together.
    """
    groups = find_near_duplicate_groups(docs, similarity)
    duplicate_ids = broadcast_if_small(
        groups.where("doc_id > component_id").select("doc_id")
    )
    return docs.join(
        duplicate_ids, docs["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )


class _IncidenceProduct:
    """The pruned incidence matrix, with methods to generate and verify candidate pairs."""

    def __init__(
        self, docs: DataFrame, similarity: SimilarityConfig, workspace: Workspace
    ) -> None:
        self._similarity = similarity
        self._work = workspace
        texts = select_id_and_text(docs).where(F.col("doc_id").isNotNull())
        self.members, n_entries = self._classes(texts)
        self._rows = workspace.store(self._linkable_rows(texts, n_entries))
        self._prefixes = workspace.store(self._prefix_entries())

    def likely_anchors(self) -> DataFrame:
        """Pair each row ``a`` with the most typical candidate ``b`` that shares a prefix n-gram."""
        row = F.struct("typicality", F.col("doc_id").alias("id"), "size", "left")
        best_by_gram = self._work.store(
            self._prefixes.groupBy("gram").agg(F.max(row).alias("best"))
        )
        can_match = self._similarity.is_reached(
            F.least("left", "best.left"), F.col("size"), F.col("best.size")
        )
        candidates = self._prefixes.join(best_by_gram, "gram").where(can_match)
        anchors = candidates.groupBy(F.col("doc_id").alias("a")).agg(
            F.max("best")["id"].alias("b")
        )
        return anchors.where(F.col("a") != F.col("b"))

    def multiply(self, tile_rows: int, anchors: DataFrame | None = None) -> DataFrame:
        """Self-join the prefixes and return the candidate pairs ``(a, b)`` left after pruning.

        Pairs with the same anchor are skipped because they are already known to be connected.
        """
        entries = self._prefixes.withColumn("anchor", F.col("doc_id"))
        if anchors is not None:
            entries = entries.join(anchors.toDF("doc_id", "found"), "doc_id", "left")
            entries = entries.withColumn("anchor", F.coalesce("found", "anchor")).drop(
                "found"
            )
        x, y = self._tiles(self._work.store(entries), tile_rows)

        n_remaining = F.least("x.left", "y.left")
        joined = x.alias("x").join(y.alias("y"), ["gram", "x_tile", "y_tile"])
        joined = joined.where(
            (F.col("x.anchor") != F.col("y.anchor"))
            & (F.col("y.is_main") | (F.col("x.doc_id") < F.col("y.doc_id")))
            & self._similarity.is_reached(n_remaining, F.col("x.size"), F.col("y.size"))
        )
        pairs = joined.groupBy(
            F.least("x.doc_id", "y.doc_id").alias("a"),
            F.greatest("x.doc_id", "y.doc_id").alias("b"),
            F.least("x.size", "y.size").alias("smaller"),
            F.greatest("x.size", "y.size").alias("larger"),
        ).agg((F.count("*") + F.min(n_remaining) - 1).alias("most"))
        can_match = self._similarity.is_reached(
            *map(F.col, ("most", "smaller", "larger"))
        )
        return pairs.where(can_match).select("a", "b")

    def complete(self, pairs: DataFrame) -> DataFrame:
        """Verify candidate pairs by exact overlap and return the matches as ``(a, b, jaccard)``."""
        for side in ("a", "b"):
            pairs = pairs.join(
                self._rows.toDF(side, f"size_{side}", f"grams_{side}"), side
            )
        overlap, size_a, size_b = map(F.col, ("overlap", "size_a", "size_b"))
        n_shared = F.size(F.array_intersect("grams_a", "grams_b")).cast("bigint")
        matches = with_column_once(pairs, "overlap", n_shared)
        matches = matches.where(self._similarity.is_reached(overlap, size_a, size_b))
        return matches.select(
            "a", "b", (overlap / (size_a + size_b - overlap)).alias("jaccard")
        )

    def _classes(self, texts: DataFrame) -> tuple[DataFrame, int]:
        """Map each id to its shingle set and that set's minimum id, and count matrix entries."""
        rows, metrics = self._work.measure_and_store(
            build_incidence_rows(texts, self._similarity.words, with_grams=False),
            entries=F.sum("size"),
        )
        largest_set = F.max(F.struct("size", "digest")).alias("set")
        sets = rows.groupBy("doc_id").agg(largest_set, F.count("*").alias("n_rows"))
        sets = sets.select("doc_id", "n_rows", "set.*")
        members = with_group_totals(
            sets, "digest", member="doc_id", class_id=F.min("doc_id")
        )
        class_id = F.when(F.col("size") > 0, F.col("class_id")).otherwise(
            F.col("doc_id")
        )
        return store(members.withColumn("class_id", class_id)), metrics["entries"] or 0

    def _linkable_rows(self, texts: DataFrame, n_entries: int) -> DataFrame:
        """Return ``(doc_id, size, grams)`` per distinct set with enough shared n-grams to match."""
        private_counts = self._work.store(
            count_private_grams(texts, self._similarity.words, n_entries)
        )
        representatives = self.members.where("doc_id = class_id AND size > 0")
        representatives = representatives.join(private_counts, "doc_id", "left")
        # The private count of a duplicate id mixes several sets, so it is unsafe for pruning.
        max_overlap = F.col("size") - F.zeroifnull(
            F.when(F.col("n_rows") == 1, F.col("private"))
        )
        candidates = representatives.where(
            self._similarity.can_link(max_overlap, F.col("size"))
        )
        candidates = self._work.store(candidates.select("doc_id", "digest"))

        texts = texts.join(candidates, "doc_id", "left_semi")
        rows = build_incidence_rows(texts, self._similarity.words, with_grams=True)
        rows = rows.join(candidates, ["doc_id", "digest"], "left_semi")
        return rows.dropDuplicates(["doc_id", "digest"]).select(
            "doc_id", "size", "grams"
        )

    def _prefix_entries(self) -> DataFrame:
        """Return ``(gram, doc_id, size, left, typicality)`` for every prefix entry.

        ``left`` counts the row's remaining n-grams, including this one. ``typicality`` is high when
        most of a row's n-grams are frequent, as in the original text of a near-duplicate group.
        """
        entries = self._rows.select("doc_id", "size", F.explode("grams").alias("gram"))
        gram_counts = (
            entries.groupBy("gram").agg(F.count("*").alias("uses")).where("uses > 1")
        )
        rank_window = Window.partitionBy("doc_id").orderBy(F.desc("uses"), "gram")
        doc_window = rank_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        ranked = entries.join(self._work.store(gram_counts), "gram").select(
            "gram",
            "doc_id",
            "size",
            F.row_number().over(rank_window).cast("bigint").alias("left"),
            (F.sum(F.log("uses")).over(doc_window) / F.col("size")).alias("typicality"),
        )
        return ranked.where(self._similarity.can_link(F.col("left"), F.col("size")))

    def _tiles(self, entries: DataFrame, tile_rows: int) -> tuple[DataFrame, DataFrame]:
        """Split each n-gram's self-join into tiles of about ``tile_rows`` rows per side.

        Rows sharing the n-gram's most frequent anchor are not compared with each other, so they
        appear on only one side of the join.
        """
        anchor_counts = entries.groupBy("gram", "anchor").agg(
            F.count("*").alias("rows")
        )
        tile_counts = anchor_counts.groupBy("gram").agg(
            F.max_by("anchor", "rows").alias("main"),
            F.ceil((F.sum("rows") - F.max("rows")) / tile_rows).alias("x_tiles"),
            F.ceil(F.sum("rows") / tile_rows).alias("y_tiles"),
        )
        entries = entries.join(
            self._work.store(tile_counts.where("x_tiles > 0")), "gram"
        )
        entries = self._work.store(
            entries.withColumn("is_main", F.col("anchor") == F.col("main"))
        )

        def assign_tiles(df: DataFrame, axis: str, other_axis: str) -> DataFrame:
            other_tiles = F.explode(
                F.sequence(F.lit(0), F.col(f"{other_axis}_tiles") - 1)
            )
            df = df.withColumn(
                f"{axis}_tile", F.pmod(F.xxhash64("doc_id"), f"{axis}_tiles")
            )
            return df.withColumn(f"{other_axis}_tile", other_tiles)

        return assign_tiles(entries.where(~F.col("is_main")), "x", "y"), assign_tiles(
            entries, "y", "x"
        )
