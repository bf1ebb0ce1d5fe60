"""Fuzzy-match codes against known codes within an edit distance of one."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    inline,
    lit,
    overlay,
    sequence,
    struct,
    substring,
    when,
)

from shelfledger.functions.numbers import total
from shelfledger.functions.text import ascii_upper

# Special signature kinds. Positive kinds (1, 2, ...) give the position of a substitution.
_SAME_TEXT = 0
_ONE_SHORTER = -1


def near_matches(codes: DataFrame, known_codes: DataFrame, column: str) -> DataFrame:
    """Add each code's number of ``candidates`` in ``known_codes`` and the first as ``suggestion``.

    Ignoring ASCII case, a candidate is identical or differs by one insertion, deletion or
    substitution. The count is exact without pairwise comparison: known codes are counted by
    signature, each input code probes that index for the signatures its candidates must have, and
    the matching counts are summed. Cost is linear in the number of codes, however many are similar.
    """
    normalized = ascii_upper(column).alias("folded")
    index = (
        _build_index_signatures(known_codes.select(column, normalized))
        .groupBy("kind", "text")
        .agg(count("*").alias("codes"), F.min(column).alias("first"))
    )
    max_known_length = known_codes.agg(F.max(F.length(column))).scalar()
    return (
        _build_probe_signatures(codes.select("*", normalized), max_known_length)
        .join(index, ["kind", "text"], "left")
        .groupBy(codes.columns)
        .agg(
            total(col("codes") * col("weight")).alias("candidates"),
            F.min("first").alias("suggestion"),
        )
    )


def _build_index_signatures(known_codes: DataFrame) -> DataFrame:
    """Index each known code by its full text and by each single-character deletion."""
    return _explode_signatures(
        known_codes,
        F.length("folded"),
        _signature(_is_full_code(), lit(_SAME_TEXT)),
        _signature(~_is_full_code(), col("position")),
        _signature(_is_distinct_deletion(), lit(_ONE_SHORTER)),
    )


def _build_probe_signatures(codes: DataFrame, max_known_length: Column) -> DataFrame:
    """Build probe signatures for exact matches, insertions, substitutions and deletions.

    An identical code also matches at every substitution position, which the exact-match weight
    offsets. No deletions are generated for text too long to match, such as a pasted note.
    """
    length = F.length("folded")
    return _explode_signatures(
        codes,
        when(length <= max_known_length + 1, length).otherwise(0),
        _signature(_is_full_code(), lit(_SAME_TEXT), weight=1 - length),
        _signature(_is_full_code(), lit(_ONE_SHORTER)),
        _signature(~_is_full_code(), col("position")),
        _signature(_is_distinct_deletion(), lit(_SAME_TEXT)),
    )


def _explode_signatures(
    codes: DataFrame, last_position: Column, *signatures: Column
) -> DataFrame:
    """Emit the applicable signatures per ``text``: the full code (position 0) or one deletion."""
    position = col("position")
    deletion_variant = overlay("folded", lit(""), position, lit(1))
    return (
        codes.withColumn("position", explode(sequence(lit(0), last_position)))
        .withColumn(
            "text", when(_is_full_code(), col("folded")).otherwise(deletion_variant)
        )
        .select("*", inline(array(*signatures)))
        .filter("applies")
    )


def _signature(condition: Column, kind: Column, weight: Column | int = 1) -> Column:
    return struct(
        condition.alias("applies"), kind.alias("kind"), lit(weight).alias("weight")
    )


def _is_full_code() -> Column:
    return col("position") == 0


def _is_distinct_deletion() -> Column:
    """Check that the position starts a run of equal characters, whose deletions are identical."""
    position = col("position")
    is_repeat = substring("folded", position, 1) == substring("folded", position - 1, 1)
    return (position == 1) | ((position > 1) & ~is_repeat)
