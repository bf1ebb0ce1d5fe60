"""Build a distributed suffix array and find the longest previous match at each position.

The input has one row per ``position`` of a concatenated text, with the ``symbol`` at that position.
A missing position acts as a separator that no suffix crosses. ``sequence`` identifies a part of the
text that is delimited this way and fits in one task, such as a span of a document.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    floor,
    lead,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    row_number,
    sequence,
    size,
)

from shelfledger.llm.documents import store

# Each pass needs the same shuffles regardless of key width, so batch several doublings per pass.
DOUBLINGS_PER_PASS = 3


class SuffixArray:
    """A suffix array built by prefix doubling.

    Once suffixes are ranked by their first h symbols, the ranks at p and p + h order them by their
    first 2h symbols, the ranks at four such offsets by their first 4h, and so on. Only distinct rank
    arrays are sorted, so a shared prefix takes one row. Doubling stops when no two suffixes share a
    full-length prefix.
    """

    def __init__(
        self, symbols: DataFrame, doublings_per_pass: int = DOUBLINGS_PER_PASS
    ):
        if doublings_per_pass < 1:
            raise ValueError("a pass must double the prefixes at least once")
        self._blocks = 2**doublings_per_pass
        # Maps block length to the ranks of the consecutive blocks starting at each position.
        self._levels: dict[int, DataFrame] = {}

        position = col("position")
        segment_id = position - row_number().over(
            Window.partitionBy("sequence").orderBy(position)
        )
        end = (F.max(position).over(Window.partitionBy("sequence", "piece")) + 1).alias(
            "end"
        )
        segment_window = Window.partitionBy("end").orderBy(position)
        unigrams = symbols.withColumn("piece", segment_id).select(
            position, end, "symbol"
        )
        prefixes, length = store(unigrams.withColumnRenamed("symbol", "prefix")), 1
        while True:
            prefix_ranks = store(
                prefixes.groupBy("prefix")
                .agg((count_if(position + length <= col("end")) > 1).alias("is_shared"))
                .orderBy("prefix")
                .withColumn("rank", monotonically_increasing_id())
            )
            self._ranks = prefixes.select(position, "end", "prefix").join(
                prefix_ranks, "prefix"
            )
            if prefix_ranks.filter("is_shared").isEmpty():
                break
            block_ranks = [
                lead("rank", n * length, -1).over(segment_window)
                for n in range(self._blocks)
            ]
            extended_prefix = array(*block_ranks).alias("prefix")
            prefixes = store(
                self._ranks.select(position, "end", "is_shared", extended_prefix)
            )
            self._levels[length] = prefixes.filter("is_shared")
            length *= self._blocks

    def ranks(self) -> DataFrame:
        """Return each ``position`` with a ``rank`` in suffix sort order; equal suffixes tie."""
        return self._ranks.select("position", "rank")

    def earlier_repeats(self) -> DataFrame:
        """Return the ``source`` and ``length`` of the longest previous match at each ``position``.

        Suffixes with a common prefix form an interval of the array, identified here by the prefix
        length and its earliest suffix. All suffixes start in the interval of length 0. From the
        longest block length to the shortest, each interval is split by the ranks of the next blocks,
        and each suffix moves to the deepest subinterval that contains an earlier suffix. Each ends
        up in the deepest longest-common-prefix (LCP) interval in which it is not the earliest.
        Positions with no previous match are omitted.
        """
        matches = self._ranks.selectExpr("position", "-1L AS source", "0 AS length")
        for block_length in reversed(self._levels):
            matches = store(self._deepen(matches, block_length))
        return matches.filter(col("length") > 0)

    def _deepen(self, matches: DataFrame, block_length: int) -> DataFrame:
        position = col("position")
        length = col("length")
        sources = matches.select(
            col("source").alias("position"), "source", length
        ).distinct()
        remaining_blocks = floor((col("end") - col("probe")) / block_length).cast("int")
        n_blocks = explode(sequence(lit(1), least(remaining_blocks, lit(self._blocks))))
        candidates = store(
            matches.union(sources)
            .withColumn("probe", position + length)
            .join(
                self._levels[block_length].withColumnRenamed("position", "probe"),
                "probe",
            )
            .withColumn("taken", n_blocks)
            .select(
                *matches.columns, F.slice("prefix", 1, col("taken")).alias("blocks")
            )
        )
        interval_keys = ["source", "length", "blocks"]
        intervals = candidates.groupBy(interval_keys).agg(
            F.min(position).alias("first"), count("*").alias("n")
        )
        extended_matches = (
            candidates.join(store(intervals.filter(col("n") > 1)), interval_keys)
            .filter(col("first") < position)
            .select(position, "first", length + size("blocks") * block_length)
        )
        longest_match = max_by("source", length).alias("source"), F.max(length).alias(
            "length"
        )
        return matches.union(extended_matches).groupBy(position).agg(*longest_match)
