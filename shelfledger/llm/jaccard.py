"""Exact Jaccard similarity self-join on word shingles, using a token-group matrix.

1. Convert documents to weighted token sets (see `shingles`) and merge equal sets into one *node*.
2. Partition similar nodes into groups. Each node is assigned to the most central leader that
   shares one of its MinHash values and is a verified match.
3. Build the matrix, with one row for each token in each group's token union.
4. Prune candidate groups. A node's overlap with a union is an upper bound on its overlap with any
   member. Prefix filtering first skips groups that contain none of the node's rarest tokens. For
   each pair of groups, nodes of the smaller probe the union of the larger, never the reverse.
5. Expand the remaining groups and verify their members exactly. A node with too little overlap
   with a group's *core* (the tokens present in most members) is compared only to members that
   share a non-core token with it. Groups too small to benefit from a bound are expanded directly.

Grouping affects only performance, never the result. Groups are stored as rows rather than held in
one task, so they can be of any size. Each is connected by construction, so computing connected
components skips intra-group comparisons, and a large near-duplicate cluster costs about one
comparison per member. Shingles are identified by 64-bit hashes.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    count,
    explode,
    first,
    get,
    greatest,
    inline,
    least,
    lit,
    log,
    sequence,
    shiftrightunsigned,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from shelfledger.llm.arrays import BLOCK_BYTES
from shelfledger.llm.components import connected_components
from shelfledger.llm.documents import keep_one_per_key, skew_aware_join
from shelfledger.llm.shingles import build_shingle_profiles
from shelfledger.workspace import truncate_lineage

# The probability that a node misses a matching leader is at most 0.2 ** MIN_HASHES.
MIN_HASHES = 8

# Computing a bound takes one row per node token, which costs more than a few exact comparisons.
MIN_MEMBERS_TO_BOUND = 8


@dataclass(frozen=True)
class Similarity:
    """Match threshold: at least ``percent`` Jaccard similarity on sets of ``n_words`` shingles.

    Texts are split on ASCII whitespace, and A to Z are lowercased. A text with fewer than
    ``n_words`` words forms one shingle. Null texts and texts with no words never match.
    """

    n_words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.n_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingles need a word or more, and percent must be from 1 to 100"
            )

    def suffices(self, overlap: Column, size: Column, other_size: Column) -> Column:
        """Check whether sets with the given sizes and overlap meet the similarity threshold."""
        overlap = overlap.cast("bigint")
        return 100 * overlap >= self.percent * (size + other_size - overlap)


class JaccardJoin:
    """Similarity self-join on ``docs``. The token-group matrix is materialized on construction.

    Every row is compared on its full text, including rows with null or duplicate ids. Other
    columns are ignored, and empty input returns empty results.
    """

    def __init__(
        self,
        docs: DataFrame,
        similarity: Similarity = Similarity(),
        block_bytes: int = BLOCK_BYTES,
    ):
        self._suffices = similarity.suffices
        profiles = build_shingle_profiles(docs, similarity.n_words, block_bytes)
        self._documents = truncate_lineage(
            profiles.withColumn("set_id", self._set_id())
        )
        self._nodes = truncate_lineage(
            self._documents.filter(col("set_id").isNotNull())
            .groupBy("set_id")
            .agg(
                F.min("key").alias("node"),
                *(first(c).alias(c) for c in profiles.columns[1:])
            )
        )
        self._members = truncate_lineage(self._partition())
        self._matrix = truncate_lineage(self._unions())

    def components(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``representative_id`` per row.

        ``component_id`` is the lowest id in the row's connected component, including its own.
        ``representative_id`` is the lowest id among rows with the same shingles. Nulls sort last.
        """
        return self._placed().select(
            "key.doc_id",
            col("size").alias("n_shingles"),
            col("root.doc_id").alias("component_id"),
            coalesce("node", "key")["doc_id"].alias("representative_id"),
        )

    def pairs(self) -> DataFrame:
        """Return matching representative pairs: ``doc_id``, the higher ``other_id``, ``jaccard``.

        Unlike `components`, the output is quadratic in the size of a near-duplicate cluster.
        """
        return self._search(open_own_group=True).select(
            least("node", "other")["doc_id"].alias("doc_id"),
            greatest("node", "other")["doc_id"].alias("other_id"),
            "jaccard",
        )

    def first_keys(self) -> DataFrame:
        """Return the lowest ``key`` in each connected component."""
        return self._placed().filter(col("key") == col("root")).select("key").distinct()

    def _placed(self) -> DataFrame:
        group_edges = self._search(open_own_group=False).select("own_group", "group")
        roots = connected_components(
            self._members.select("node", "group").union(group_edges)
        )
        set_roots = self._nodes.select("set_id", "node").join(roots, "node", "left")
        docs = self._documents.select("key", "size", "set_id")
        is_isolated = col("set_id").isNull()
        return (
            docs.filter(~is_isolated)
            .join(set_roots, "set_id")
            .unionByName(docs.filter(is_isolated), allowMissingColumns=True)
            .withColumn("root", coalesce("root", "node", "key"))
        )

    def _set_id(self) -> Column:
        """Return a 128-bit set fingerprint, or null if the set shares too few shingles to match."""
        size = col("size")
        shared_weight = get("remaining", 0)
        discriminator = when(shared_weight < size, col("key"))
        hashes = [xxhash64(lit(seed), discriminator, "tokens") for seed in range(2)]
        return when(self._suffices(shared_weight, size, shared_weight), struct(*hashes))

    def _partition(self) -> DataFrame:
        """Assign each node a ``group`` (its leader's key) and the group size, ``members``."""

        def weighted_min_hash(seed: Column) -> Column:
            """Sample a token with probability proportional to its weight and return its hash."""

            def score_token(token: Column, weight: Column) -> Column:
                uniform = (shiftrightunsigned(xxhash64(seed, token), 11) + 1) / 2.0**53
                return struct(
                    (-log(uniform) / weight).alias("time"), token.alias("token")
                )

            return xxhash64(
                seed, array_min(zip_with("tokens", "weights", score_token))["token"]
            )

        signature = transform(sequence(lit(1), lit(MIN_HASHES)), weighted_min_hash)
        leader_rank = struct(-col("commonness"), "node", "size").alias("standing")
        bucketed = truncate_lineage(
            self._nodes.select(leader_rank, explode(signature).alias("anchor"))
        )
        leaders = bucketed.groupBy("anchor").agg(F.min("standing").alias("leader"))
        sizes = col("standing.size"), col("leader.size")
        candidate_pairs = (
            skew_aware_join(bucketed, leaders, ["anchor"])
            .filter(self._suffices(least(*sizes), *sizes))
            .select("standing.node", col("leader.node").alias("other"), "leader")
            .filter(col("node") != col("other"))
            .distinct()
        )
        assignments = (
            self._linked(candidate_pairs)
            .groupBy("node")
            .agg(F.min("leader")["node"].alias("group"))
        )
        grouped = self._nodes.select("node").join(assignments, "node", "left")
        grouped = truncate_lineage(
            grouped.withColumn("group", coalesce("group", "node"))
        )
        group_sizes = grouped.groupBy("group").agg(count("*").alias("members"))
        return self._nodes.join(
            skew_aware_join(grouped, group_sizes, ["group"]), "node"
        )

    def _entries(self) -> DataFrame:
        """Explode nodes to one row per token, flagging the probe and index prefixes.

        Two nodes overlap only at or after their rarest common token. For them to match, that token
        must leave enough weight to be in the larger node's *probe* prefix and the smaller node's
        *index* prefix.
        """
        size = col("size")
        remaining = col("remaining")
        exploded = inline(arrays_zip("tokens", "weights", "remaining"))
        return self._members.select(
            "node",
            "group",
            "members",
            size,
            exploded.alias("token", "weight", "remaining"),
        ).withColumns(
            {
                "is_probe": self._suffices(remaining, size, remaining),
                "is_indexed": self._suffices(remaining, size, size),
            }
        )

    def _unions(self) -> DataFrame:
        """Build the token-group matrix, with min/max statistics over members with each token."""
        indexed_size = when(col("is_indexed"), col("size"))
        probe_size = when(col("is_probe"), col("size"))
        by_token = self._entries().groupBy("group", "members", "token")
        return by_token.agg(
            F.min(indexed_size).alias("least_indexed"),
            F.min(probe_size).alias("least_probing"),
            F.max(probe_size).alias("most_probing"),
            F.max("remaining").alias("most_remaining"),
            (2 * count("*") > col("members")).alias("is_core"),
        )

    def _search(self, open_own_group: bool) -> DataFrame:
        """Return each matching pair once: ``node`` in ``own_group`` and ``other`` in ``group``."""
        hits = truncate_lineage(self._hits(open_own_group))
        is_large = col("members") >= MIN_MEMBERS_TO_BOUND
        is_prefix_probe = col("extra").isNull()
        bounds = truncate_lineage(self._bounds(hits.filter(is_large)))
        non_core_probes = bounds.filter(~is_prefix_probe).withColumn(
            "token", col("extra")
        )
        probes = (
            hits.join(
                bounds.filter(is_prefix_probe),
                ["node", "own_group", "group", "size"],
                "left",
            )
            .filter(~is_large | col("bound").isNotNull())
            .withColumn("bound", least("bound", "remaining"))
            .select(non_core_probes.columns)
            .distinct()
            .unionByName(non_core_probes)
        )
        member_tokens = self._entries().selectExpr(
            "group", "token", "node AS other", "size AS other_size", "remaining"
        )
        member_bound = when(is_prefix_probe, col("remaining")).otherwise(
            col("other_size")
        )
        candidates = (
            probes.join(member_tokens, ["group", "token"])
            .filter((col("group") != col("own_group")) | (col("other") < col("node")))
            .filter(
                self._suffices(
                    least("bound", member_bound), col("size"), col("other_size")
                )
            )
        )
        return self._linked(
            candidates.select("node", "other", "own_group", "group").distinct()
        )

    def _hits(self, open_own_group: bool) -> DataFrame:
        """Find prefix tokens that could be the rarest shared by a ``node`` and a larger ``group``.

        A matching member has size at least ``least_size``. Group size ties are broken by group key.
        """
        size, entries = col("size"), self._entries()
        queries = entries.withColumnsRenamed(
            {"group": "own_group", "members": "own_members"}
        )
        shorter_hits = (
            queries.filter("is_probe")
            .join(self._matrix, "token")
            .filter(col("least_indexed") <= size)
            .withColumn("least_size", col("least_indexed"))
        )
        longer_hits = (
            queries.filter("is_indexed")
            .join(self._matrix, "token")
            .filter(col("most_probing") >= size)
            .withColumn("least_size", greatest("least_probing", size))
        )
        own_rank = struct("own_members", "own_group")
        rank = struct("members", "group")
        max_overlap = least("remaining", "most_remaining")
        return (
            shorter_hits.unionByName(longer_hits)
            .filter(own_rank <= rank if open_own_group else own_rank < rank)
            .filter(self._suffices(max_overlap, size, col("least_size")))
            .select(
                "node",
                "own_group",
                "size",
                "group",
                "members",
                "token",
                "remaining",
                "least_size",
            )
        )

    def _bounds(self, hits: DataFrame) -> DataFrame:
        """Compute upper bounds on node-to-member overlap, keeping those that allow a match.

        The first ``bound``, with null ``extra``, applies to members that share only core tokens
        with the node. Each later one adds a non-core token, up to the overlap with the full union.
        """
        tokens = self._entries().select("node", "size", "token", "weight", "remaining")
        non_core_token = when(~col("is_core"), col("token")).alias("extra")
        sort_cols = col("extra").isNotNull(), "remaining"
        core_first_window = Window.partitionBy("node", "group").orderBy(*sort_cols)
        return (
            hits.groupBy("node", "own_group", "group")
            .agg(F.min("least_size").alias("least_size"))
            .join(tokens, "node")
            .join(self._matrix.select("group", "token", "is_core"), ["group", "token"])
            .groupBy("node", "own_group", "group", "size", "least_size", non_core_token)
            .agg(F.sum("weight").alias("weight"), F.min("remaining").alias("remaining"))
            .withColumn("bound", F.sum("weight").over(core_first_window))
            .filter(self._suffices(col("bound"), col("size"), col("least_size")))
            .select("node", "own_group", "group", "size", "extra", "bound")
        )

    def _linked(self, pairs: DataFrame) -> DataFrame:
        """Verify candidate (``node``, ``other``) pairs and return matches with exact ``jaccard``."""
        token_sets = self._nodes.select("node", struct("size", "tokens", "weights"))
        overlap = arrow_udf(_weighted_overlaps, "bigint")(
            "a.tokens", "a.weights", "b.tokens"
        )
        union_size = col("a.size") + col("b.size") - col("overlap")
        return (
            pairs.join(token_sets.toDF("other", "b").hint("merge"), "other")
            .join(token_sets.toDF("node", "a").hint("merge"), "node")
            .withColumn("overlap", overlap)
            .filter(self._suffices(col("overlap"), col("a.size"), col("b.size")))
            .select(*pairs.columns, (col("overlap") / union_size).alias("jaccard"))
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep the row with the lowest id in each connected component, preserving all columns.

    Texts with no words are retained, but rows with the same id and text are still deduplicated.
    """
    return keep_one_per_key(docs, JaccardJoin(docs, similarity).first_keys())


def _weighted_overlaps(
    tokens: pa.Array, weights: pa.Array, other_tokens: pa.Array
) -> pa.Array:
    rows = zip(
        *(
            array.to_numpy(zero_copy_only=False)
            for array in (tokens, weights, other_tokens)
        )
    )
    shared_weights = (
        w[np.isin(left, right, assume_unique=True, kind="sort")]
        for left, w, right in rows
    )
    return pa.array([row_weights.sum() for row_weights in shared_weights], pa.int64())
