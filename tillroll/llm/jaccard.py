"""Near-duplicate document clustering using a grouped prefix join on sets of word shingles.

With shingles globally ordered from rarest to most frequent, two sets can only reach the threshold if their short
prefixes overlap. Documents with the same size and prefix form a group. Group pairs are filtered by length, position
and prefix overlap before their members are paired and verified (Bouros, Ge and Mamoulis, 2012).

Prefixes are 1.5 times the length needed to guarantee one shared shingle. Similar sets then share a third of their
prefixes, which allows early pruning of documents that overlap with others only by chance.

Documents that are already connected do not need to be compared. Each group is first compared only with a leader.
Later passes generate only cross-cluster pairs, probing with a growing sample of documents until all are covered.
A large cluster of near-duplicates therefore costs about one comparison per document, without missing any edge.
"""

import hashlib
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.bloom import bloom_semi_join, bloom_anti_join
from tillroll.llm.components import merge_components, relabel
from tillroll.llm.frames import broadcast_model, compute_histogram, with_text_metrics
from tillroll.llm.texts import (
    NON_SPACE,
    Texts,
    sizes_to_offsets,
    split_into_lists,
    concat_ranges,
    window_hashes,
)
from tillroll.operators.skew import compute_salt_counts, salted_left_join
from tillroll.session import materialize

SHINGLE_SIZE = 5
SIMILARITY_THRESHOLD = 0.8
NUM_COUNTERS = 1 << 22

# The comparison budget per document and prefix shingle grows by this factor on each pass.
_GROWTH = 32
_MIN_SALTED_ROWS = 256


@dataclass(frozen=True)
class _SimilarityCriteria:
    """Shingle size, Jaccard threshold and the derived filter bounds, computed in integer arithmetic."""

    shingle_words: int
    threshold: Fraction

    def shingles(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return all shingle hashes in text order and the shingle count per text."""
        words = texts.lowered().words(NON_SPACE)
        word_hashes = words.spelling.hashes()
        widths = np.minimum(words.counts, self.shingle_words)
        counts = np.where(widths > 0, words.counts - widths + 1, 0)
        window_starts = concat_ranges(sizes_to_offsets(words.counts)[:-1], counts)
        widths = np.repeat(widths, counts)
        hashes = np.zeros(len(window_starts), np.uint64)
        for width in range(1, self.shingle_words + 1):
            mask = widths == width
            hashes[mask] = window_hashes(word_hashes, window_starts[mask], width)
        return hashes.view(np.int64), counts

    def sets(self, texts: Texts) -> list[np.ndarray]:
        """Return each text's distinct shingle hashes in ascending order."""
        hashes, counts = self.shingles(texts)
        sorted_hashes = map(np.sort, np.split(hashes, np.cumsum(counts)[:-1]))
        return [
            np.delete(shingles, np.flatnonzero(shingles[1:] == shingles[:-1]))
            for shingles in sorted_hashes
        ]

    @property
    def suffix_share(self) -> Fraction:
        return max(self.threshold - (1 - self.threshold) / 2, Fraction(0))

    def prefix_length(self, size: int) -> int:
        return (
            size
            - max(size * self.suffix_share.numerator - 1, 0)
            // self.suffix_share.denominator
        )

    def suffix_length(self, size: Column) -> Column:
        numerator, denominator = self.suffix_share.as_integer_ratio()
        return F.call_function(
            "div", F.greatest(size * numerator - 1, F.lit(0)), F.lit(denominator)
        )

    def may_have_partner(self, size: Column, shared_in_prefix: Column) -> Column:
        """Check whether a set shares enough prefix shingles for a match to be possible.

        A matching pair shares at least ``threshold`` of the larger set, and the overlap outside the prefixes
        is at most that set's suffix length.
        """
        numerator, denominator = (self.threshold - self.suffix_share).as_integer_ratio()
        return shared_in_prefix.cast("long") * denominator >= size * numerator

    def largest_partner(self, size: Column, overlap: Column) -> Column:
        """Return the maximum size of a set that matches one of ``size``, given ``overlap`` shared shingles."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return (
            F.call_function(
                "div",
                overlap.cast("long") * (numerator + denominator),
                F.lit(numerator),
            )
            - size
        )


def cluster_near_duplicates(
    docs_df: DataFrame,
    shingle_words: int = SHINGLE_SIZE,
    threshold: float = SIMILARITY_THRESHOLD,
    counters: int = NUM_COUNTERS,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest id in its connected component).

    Two documents share an edge if the Jaccard similarity of their shingle sets is at least ``threshold``. Words are
    split on ASCII whitespace, with A to Z lowercased, and shingles are compared by 64-bit hash. A text shorter
    than one shingle counts as a single shingle; a null or blank text has none and never matches. Rows with the
    same id are one node, and rows with a null id never match. Other columns are ignored.

    Shingle frequencies are estimated across the corpus in ``counters`` hash buckets. This only affects performance:
    increase it if the corpus is so large that boilerplate does not stand out from the average bucket count.
    """
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "threshold must be above 0 and at most 1, and a shingle needs a word"
        )
    similarity = _SimilarityCriteria(
        shingle_words, Fraction(threshold).limit_denominator(1_000_000)
    )
    texts_df = docs_df.select("doc_id", "text")
    signatures_df = _compute_signatures(texts_df, similarity, counters)
    eligible_df = signatures_df.filter("size > 0 AND doc_id IS NOT NULL")

    digest_counts_df = eligible_df.groupBy("digest").agg(
        F.min("doc_id").alias("original"), F.count("*").alias("copies")
    )
    canonical_df = materialize(
        digest_counts_df.filter("copies > 1").drop("copies"), "originals"
    )
    digests_df = eligible_df.select("doc_id", "digest")
    salt_counts = compute_salt_counts(digests_df, "digest", _MIN_SALTED_ROWS)
    exact_edges_df = salted_left_join(
        digests_df, canonical_df, "digest", salt_counts, "doc_id"
    ).filter("original < doc_id")
    exact_edges_df = materialize(
        exact_edges_df.select(F.col("original").alias("a"), F.col("doc_id").alias("b")),
        "copies",
    )

    deduplicated_df = bloom_anti_join(
        eligible_df,
        exact_edges_df.select(F.col("b").alias("doc_id")).distinct(),
        "doc_id",
    )
    labels_df = _GroupedPrefixJoin(texts_df, deduplicated_df, similarity).connect(
        exact_edges_df
    )
    sizes_df = signatures_df.select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.col("doc_id").alias("component_id"),
    )
    return relabel(sizes_df, "component_id", labels_df)


def drop_near_duplicates(
    docs_df: DataFrame,
    shingle_words: int = SHINGLE_SIZE,
    threshold: float = SIMILARITY_THRESHOLD,
) -> DataFrame:
    """Keep the documents with the smallest id in their cluster or a null id, preserving all columns."""
    duplicates_df = cluster_near_duplicates(docs_df, shingle_words, threshold).filter(
        "component_id < doc_id"
    )
    return bloom_anti_join(
        docs_df,
        materialize(duplicates_df.select("doc_id").distinct(), "duplicates"),
        "doc_id",
    )


def _compute_signatures(
    texts_df: DataFrame, similarity: _SimilarityCriteria, counters: int
) -> DataFrame:
    """Compute the ``size``, ``digest`` and ``prefix`` (rarest shingles) of each document's shingle set."""
    counts = compute_histogram(
        texts_df.select("text"),
        lambda batch: similarity.shingles(batch)[0] % counters,
        counters,
    )
    log_counts = [
        (1400 * np.log1p(chunk)).astype(np.uint16)
        for chunk in np.array_split(counts, 64)
    ]
    ranks = broadcast_model(texts_df.sparkSession, np.concatenate(log_counts))

    def compute_batch_signatures(batch: Texts) -> dict:
        sets = similarity.sets(batch)
        orders = (
            np.argsort(ranks.value[shingles % counters], kind="stable")
            for shingles in sets
        )
        prefixes = [
            shingles[order[: similarity.prefix_length(len(order))]]
            for shingles, order in zip(sets, orders)
        ]
        return {
            "size": [len(shingles) for shingles in sets],
            "digest": [hashlib.sha256(shingles).digest()[:16] for shingles in sets],
            "prefix": _to_list_array(prefixes),
        }

    signatures_df = with_text_metrics(
        texts_df,
        compute_batch_signatures,
        "size long, digest binary, prefix array<long>",
        "text",
    )
    return materialize(signatures_df.drop("text"), "signatures")


def _to_list_array(arrays: list[np.ndarray]):
    return split_into_lists(np.concatenate(arrays), [len(array) for array in arrays])


def _suffix_columns(rows: DataFrame, suffix: str, *shared_cols: str) -> DataFrame:
    """Append ``_<suffix>`` to every column name except those in ``shared_cols``."""
    return rows.toDF(
        *(name if name in shared_cols else f"{name}_{suffix}" for name in rows.columns)
    )


# Length and position filters: each set must be small enough to match, given the other's remaining shingles.
_SIZE_FILTER = "size_b <= largest_partner_a AND size_a <= largest_partner_b"


class _GroupedPrefixJoin:
    """Similarity self-join over distinct shingle sets. A group's id is its smallest ``doc_id``."""

    def __init__(
        self,
        texts_df: DataFrame,
        signatures_df: DataFrame,
        similarity: _SimilarityCriteria,
    ):
        self.texts, self.similarity = texts_df, similarity
        # Drop shingles found in only one prefix: they yield no pairs and would split near-duplicates across groups.
        postings_df = signatures_df.select(
            "doc_id", "size", F.posexplode("prefix").alias("position", "shingle")
        )
        shared_shingles_df = materialize(
            postings_df.groupBy("shingle")
            .count()
            .filter("count > 1")
            .select("shingle"),
            "shingles",
        )
        prefix = F.sort_array(F.collect_set(F.struct("position", "shingle"))).alias(
            "prefix"
        )
        prefixes_df = (
            bloom_semi_join(postings_df, shared_shingles_df, "shingle")
            .groupBy("doc_id", "size")
            .agg(prefix)
        )
        prefixes_df = prefixes_df.filter(
            similarity.may_have_partner(F.col("size"), F.size("prefix"))
        )
        group_key = F.unhex(F.sha2(F.to_json(F.struct("size", "prefix")), 256))
        keyed_df = materialize(prefixes_df.withColumn("key", group_key), "keys")
        group_aggs = (F.first(name).alias(name) for name in ("size", "prefix"))
        self.groups = materialize(
            keyed_df.groupBy("key").agg(F.min("doc_id").alias("group"), *group_aggs),
            "groups",
        )
        members_df = keyed_df.select("key", "doc_id").join(
            self.groups.select("key", "group"), "key"
        )
        self.members = materialize(members_df.select("doc_id", "group"), "members")

    def connect(self, known_edges_df: DataFrame) -> DataFrame:
        """Return connected component labels for all similarity edges combined with ``known_edges_df``."""
        compared_df = materialize(self._pairs_with_leaders(), "pairs")
        empty_labels_df = compared_df.limit(0).toDF("node", "component")
        labels_df = merge_components(
            empty_labels_df, known_edges_df.union(self._verified(compared_df))
        )
        comparison_budget = _GROWTH
        postings_df = self._postings()
        while True:
            candidates = _CrossClusterCandidates(self.members, postings_df, labels_df)
            pairs_df = candidates.members_of(
                self._overlapping(candidates.cell_pairs(comparison_budget))
            )
            pairs_df = materialize(
                pairs_df.join(compared_df, ["a", "b"], "anti"), "pairs"
            )
            if not pairs_df.isEmpty():
                compared_df = compared_df.union(pairs_df)
                labels_df = merge_components(labels_df, self._verified(pairs_df))
            pending_shingles_df = candidates.crowding.filter(
                F.col("strangers") > comparison_budget
            ).select("shingle")
            if pending_shingles_df.isEmpty():
                return labels_df
            postings_df = self._postings().join(
                materialize(pending_shingles_df, "shingles"), "shingle"
            )
            comparison_budget *= _GROWTH

    def _postings(self) -> DataFrame:
        """Return a posting for each shingle that could be the first one a group shares with a match."""
        entries_df = self.groups.select("group", "size", F.inline("prefix"))
        remaining = F.col("size") - F.col("position")
        max_match_size = self.similarity.largest_partner(F.col("size"), remaining)
        return entries_df.filter(max_match_size >= remaining).select(
            "shingle", "group", "size", max_match_size.alias("largest_partner")
        )

    def _pairs_with_leaders(self) -> DataFrame:
        """Pair each member with its group's leader, and each group with the most representative group per shingle."""
        postings_df = self._postings()
        size_ratio = (F.col("size") / F.col("largest_partner")).alias("oddness")
        leader = F.min(F.struct(size_ratio, "group", "size", "largest_partner")).alias(
            "leader"
        )
        leaders_df = materialize(
            postings_df.groupBy("shingle").agg(leader).select("shingle", "leader.*"),
            "leaders",
        )
        joined_df = _suffix_columns(leaders_df, "a", "shingle").join(
            _suffix_columns(postings_df, "b", "shingle"), "shingle"
        )
        joined_df = joined_df.filter(f"group_a != group_b AND {_SIZE_FILTER}")
        inter_group_df = joined_df.select(
            "group_a", "group_b", F.col("group_b").alias("doc_id")
        ).distinct()
        intra_group_df = self.members.filter("doc_id != group").select(
            "group", "group", "doc_id"
        )
        return _distinct_pairs(
            self._overlapping(inter_group_df.union(intra_group_df)), "group_a", "doc_id"
        )

    def _overlapping(self, group_pairs_df: DataFrame) -> DataFrame:
        """Filter pairs by prefix overlap. Any further overlap is bounded by the length of the longer suffix."""
        groups_df = self.groups.select(
            "group", "size", F.col("prefix.shingle").alias("prefix")
        )
        joined_df = group_pairs_df.join(
            _suffix_columns(groups_df, "a"), "group_a"
        ).join(_suffix_columns(groups_df, "b"), "group_b")
        suffix_length = self.similarity.suffix_length(F.greatest("size_a", "size_b"))
        max_overlap = F.size(F.array_intersect("prefix_a", "prefix_b")) + suffix_length
        can_match = F.col("size_b") <= self.similarity.largest_partner(
            F.col("size_a"), max_overlap
        )
        return joined_df.filter(can_match).select(group_pairs_df.columns)

    def _verified(self, pairs_df: DataFrame) -> DataFrame:
        """Return the pairs that meet the threshold. Full shingle sets are built only for candidate documents."""
        similarity = self.similarity
        candidate_ids_df = materialize(
            pairs_df.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(),
            "candidates",
        )
        texts_df = bloom_semi_join(self.texts, candidate_ids_df, "doc_id")
        sets_df = with_text_metrics(
            texts_df,
            lambda batch: {"set": _to_list_array(similarity.sets(batch))},
            "set array<long>",
            "text",
        )
        sets_df = materialize(sets_df.drop("text"), "sets")
        # Salt the join: leaders are hot keys, but the rows are still too narrow here for AQE to detect the skew.
        salt_counts = compute_salt_counts(pairs_df, "a", _MIN_SALTED_ROWS)
        joined_df = salted_left_join(
            pairs_df, sets_df.toDF("a", "set_a"), "a", salt_counts, by="b"
        ).join(sets_df.toDF("b", "set_b"), "b")
        max_match_size = similarity.largest_partner(
            F.size("set_a"), F.size(F.array_intersect("set_a", "set_b"))
        )
        return joined_df.filter(F.size("set_b") <= max_match_size).select("a", "b")


def _distinct_pairs(rows: DataFrame, column: str, other: str) -> DataFrame:
    return rows.select(
        F.least(column, other).alias("a"), F.greatest(column, other).alias("b")
    ).distinct()


class _CrossClusterCandidates:
    """Candidate pair generation for prefix shingles whose documents still span multiple clusters.

    A cell is the subset of a group within one cluster. Pairs are probed from the smaller set, so only an entry
    that can match a set of its own size is a probe (counted in ``seekers``). Each document has a fixed hash between
    0 and 1 (``turn``) and starts probing once the shingle's sampling fraction (``reach``) exceeds it.
    """

    def __init__(
        self, members_df: DataFrame, postings_df: DataFrame, labels_df: DataFrame
    ):
        sample_hash = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 52)) / (1 << 52)
        hashed_members_df = members_df.select(
            "doc_id",
            "group",
            F.col("doc_id").alias("component"),
            sample_hash.alias("turn"),
        )
        self.members = materialize(
            relabel(hashed_members_df, "component", labels_df), "members"
        )
        cells_df = self.members.groupBy("group", "component").agg(
            F.count("*").alias("docs"), F.min("turn").alias("turn")
        )
        entries_df = cells_df.join(postings_df, "group")
        shingle_flags_df = entries_df.groupBy("shingle").agg(
            (F.min("component") < F.max("component")).alias("is_open")
        )
        cross_cluster_shingles_df = materialize(
            shingle_flags_df.filter("is_open").select("shingle"), "shingles"
        )
        self.entries = materialize(
            entries_df.join(cross_cluster_shingles_df, "shingle"), "entries"
        )

        is_probe = F.col("size") <= F.col("largest_partner")
        cluster_stats_df = self.entries.groupBy("shingle", "component").agg(
            F.sum("docs").cast("double").alias("docs"),
            F.sum(F.when(is_probe, F.col("docs"))).alias("seekers"),
            F.min(F.when(is_probe, F.col("turn"))).alias("turn"),
            F.min("size").alias("size"),
            F.max("largest_partner").alias("largest_partner"),
        )
        self.classes = materialize(cluster_stats_df, "classes")
        # For each shingle, the average number of probes from other clusters per document.
        avg_probes = F.sum("seekers") - F.sum(F.col("seekers") * F.col("docs")) / F.sum(
            "docs"
        )
        probe_counts_df = self.classes.groupBy("shingle").agg(
            avg_probes.alias("strangers")
        )
        self.crowding = materialize(probe_counts_df.dropna(), "crowding")

    def cell_pairs(self, comparison_budget: int) -> DataFrame:
        """Sample cross-cluster cell pairs, targeting ``comparison_budget`` comparisons per document and shingle."""
        sample_fraction = (
            comparison_budget / F.greatest("strangers", F.lit(1.0))
        ).alias("reach")
        probes_df = self.classes.join(
            self.crowding.select("shingle", sample_fraction), "shingle"
        ).filter("turn < reach")
        pairs_df = _suffix_columns(probes_df, "a", "shingle", "reach").join(
            _suffix_columns(self.classes, "b", "shingle"), "shingle"
        )
        pairs_df = pairs_df.filter(f"component_a != component_b AND {_SIZE_FILTER}")

        def expand_to_cells(
            pairs_df: DataFrame, entries_df: DataFrame, side: str
        ) -> DataFrame:
            cluster_stat_cols = [
                f"{name}_{side}" for name in ("docs", "turn", "size", "largest_partner")
            ]
            return pairs_df.drop(*cluster_stat_cols).join(
                _suffix_columns(entries_df, side, "shingle"),
                ["shingle", f"component_{side}"],
            )

        pairs_df = expand_to_cells(
            pairs_df, self.entries.filter("size <= largest_partner"), "a"
        )
        pairs_df = pairs_df.filter(f"turn_a < reach AND {_SIZE_FILTER}")
        pairs_df = expand_to_cells(pairs_df, self.entries, "b").filter(
            f"size_a <= size_b AND {_SIZE_FILTER}"
        )
        return pairs_df.groupBy("group_a", "component_a", "group_b", "component_b").agg(
            F.max("reach").alias("reach")
        )

    def members_of(self, cell_pairs_df: DataFrame) -> DataFrame:
        probes_df = cell_pairs_df.join(
            _suffix_columns(self.members, "a"), ["group_a", "component_a"]
        ).filter("turn_a < reach")
        pairs_df = probes_df.join(
            _suffix_columns(self.members, "b"), ["group_b", "component_b"]
        )
        return _distinct_pairs(pairs_df, "doc_id_a", "doc_id_b")
