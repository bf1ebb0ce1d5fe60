"""Detect benchmark contamination, including copies with different numbers, names and units.

Each text is normalized to a *template*: lowercase words with punctuation removed and a typed
placeholder for every number, name and unit. Sliding windows over the document and benchmark
templates are joined by hash. Matches that place an item at the same document offset form an
alignment, which is accepted only if its placeholder bindings are consistent: each item value maps
to a single document value, and distinct names remain distinct.

A benchmark of typical size is broadcast, so only matching windows are shuffled.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    explode,
    flatten,
    get,
    inline,
    least,
    lit,
    lower,
    octet_length,
    posexplode_outer,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    transform,
    upper,
    when,
    xxhash64,
    zip_with,
)

from shelfledger.llm.documents import document_key, drop_keys, keyed_texts
from shelfledger.workspace import truncate_lineage

TOKEN_PATTERN = r"[\p{L}\p{M}]++|\p{Nd}++(?:[.,]\p{Nd}++)*+|[\p{Sc}%°]"

NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen
""".split()

# Units of length, mass, volume, time, currency and proportion. Nouns also match with a plural "s".
UNIT_NOUNS = """
    millimeter millimetre centimeter centimetre meter metre kilometer kilometre yard mile
    gram kilogram ounce pound ton tonne milliliter millilitre liter litre cup pint gallon
    second minute hour day week month year cent dollar euro rupee degree
""".split()
UNIT_SYMBOLS = """
    mm cm km ft inch inches foot feet mph mg kg oz lb lbs ml sec min hr hrs $ € £ ¥ yen % percent °
""".split()
UNITS = [*UNIT_NOUNS, *(f"{noun}s" for noun in UNIT_NOUNS), *UNIT_SYMBOLS]

# Words capitalized only at the start of a sentence. Other capitalized words are treated as names.
SENTENCE_OPENERS = """
    after an and as at but by each find for from he her his how if in it of on she so that the their
    then there these they this to we what when where which who why with you
""".split()

# Templates encode placeholders as these type codes and all other words as hashes.
NUMBER, UNIT, NAME = 1, 2, 3

# A benchmark index above this size falls back to a sort-merge join.
MAX_BROADCAST_BYTES = 128 << 20
_INDEX_BYTES_PER_WORD = 48


@dataclass(frozen=True)
class ContaminationRule:
    """Thresholds for flagging a document as containing a benchmark item. Lengths are in tokens.

    Matching windows of ``window`` tokens must cover at least ``min_tokens`` tokens of the item, or
    a ``min_share`` fraction of it. Items shorter than a window must match in full. Items shorter
    than ``shortest_item`` are too generic to match reliably and are skipped.
    """

    window: int = 8
    min_tokens: int = 13
    min_share: float = 0.7
    shortest_item: int = 5


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Check each document's full text against a ``benchmark`` with ``item_id`` and ``text``.

    Returns ``doc_id``, ``contaminated``, the sorted matching ``item_ids``, their maximum
    ``coverage``, and ``reparameterised``: whether any matched with different placeholder values.

    Null and empty texts on either side never match. Rows with null or duplicate ids are evaluated
    on their own text, and duplicate rows each get the same result. Other columns are ignored. An
    empty benchmark marks all documents as clean, and empty ``docs`` returns no rows.
    """
    matches_by_doc = _match_benchmark_items(
        docs, benchmark, rule, max_broadcast_bytes
    ).groupBy("key")
    summary = matches_by_doc.agg(
        array_distinct(sort_array(collect_set("item"))["doc_id"]).alias("item_ids"),
        F.max("coverage").alias("coverage"),
        F.max("reparameterised").alias("reparameterised"),
    )
    return (
        docs.select(document_key())
        .join(truncate_lineage(summary), "key", "left")
        .select(
            "key.doc_id",
            col("item_ids").isNotNull().alias("contaminated"),
            coalesce("item_ids", array()).alias("item_ids"),
            coalesce("coverage", lit(0.0)).alias("coverage"),
            coalesce("reparameterised", lit(False)).alias("reparameterised"),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Drop the rows flagged by `find_contamination`, preserving all columns."""
    return drop_keys(
        docs, _match_benchmark_items(docs, benchmark, rule, MAX_BROADCAST_BYTES)
    )


def _match_benchmark_items(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule,
    max_broadcast_bytes: int,
) -> DataFrame:
    """Return one row per document ``key`` and benchmark ``item`` found in that document."""
    index = truncate_lineage(_build_benchmark_index(benchmark, rule))
    row_bytes = (
        octet_length(array_join("item_words", "")) + rule.window * _INDEX_BYTES_PER_WORD
    )
    index_bytes, widths = index.agg(F.sum(row_bytes), collect_set("width")).first()
    index = index.hint(
        "broadcast" if (index_bytes or 0) <= max_broadcast_bytes else "merge"
    )

    bindings = arrays_zip("kinds", "item_words", "doc_words")
    match = struct(
        sequence("item_start", col("item_start") + col("width") - 1).alias("places"),
        (col("item_words") == col("doc_words")).alias("verbatim"),
        F.filter(bindings, lambda binding: _is_placeholder(binding["kinds"])).alias(
            "bindings"
        ),
    )
    alignments = (
        _document_windows(docs, sorted(widths) or [rule.window])
        .join(index, "window")
        .groupBy(
            "key",
            "item",
            "item_size",
            (col("start") - col("item_start")).alias("shift"),
        )
        .agg(collect_set(match).alias("matches"))
    )
    # Always accept verbatim matches, even if the surrounding bindings are inconsistent.
    verbatim_matches = F.filter(
        "matches", lambda window_match: window_match["verbatim"]
    )
    is_consistent = _is_consistent(array_distinct(flatten("matches.bindings")))
    accepted_matches = when(is_consistent, col("matches")).otherwise(verbatim_matches)
    covered_count = F.size(array_distinct(flatten(collect_set("places"))))
    return (
        alignments.select("key", "item", "item_size", inline(accepted_matches))
        .groupBy("key", "item", "item_size")
        .agg(
            covered_count.alias("covered"),
            F.max(~col("verbatim")).alias("reparameterised"),
        )
        .withColumn("coverage", col("covered") / col("item_size"))
        .filter(
            (col("covered") >= rule.min_tokens) | (col("coverage") >= rule.min_share)
        )
    )


def _is_consistent(bindings: Column) -> Column:
    """Check that distinct bindings map each item value to one value, and names one-to-one."""
    name_bindings = F.filter(bindings, lambda binding: binding["kinds"] == NAME)
    is_single_valued = F.size(array_distinct(bindings["item_words"])) == F.size(
        bindings
    )
    return is_single_valued & (
        F.size(array_distinct(name_bindings["doc_words"])) == F.size(name_bindings)
    )


def _build_benchmark_index(benchmark: DataFrame, rule: ContaminationRule) -> DataFrame:
    """Index every benchmark window under each hash that a document may use as a join key.

    The hashes are of its template, the template of its lowercased text, and its literal words.
    """
    size = F.size("words")
    template = _slice_window("template")
    words = _slice_window("words")
    uncased_template = transform(words, lambda word: _canonicalize_token(word, word))
    hashes = array_distinct(array(*map(xxhash64, (template, uncased_template, words))))
    return (
        _build_templates(benchmark.select(col("item_id").alias("doc_id"), "text"))
        .filter(size >= rule.shortest_item)
        .withColumn("width", least(size, lit(rule.window)))
        .withColumn("start", explode(sequence(lit(0), size - col("width"))))
        .select(
            explode(hashes).alias("window"),
            col("key").alias("item"),
            size.alias("item_size"),
            col("start").alias("item_start"),
            "width",
            template.alias("kinds"),
            words.alias("item_words"),
        )
    )


def _document_windows(docs: DataFrame, widths: list[int]) -> DataFrame:
    start, width = col("start"), col("width")
    placeholder_count = sum(
        ((offset < width) & _is_placeholder(get("template", start + offset))).cast(
            "int"
        )
        for offset in range(max(widths))
    )
    # A window of mostly placeholders would match any numeric table, so match on its literal words.
    words_hash = xxhash64(_slice_window("words"))
    template_hash = xxhash64(_slice_window("template"))
    return (
        _build_templates(docs)
        # Plain posexplode would make Spark recompute each template for an inferred non-empty filter.
        .select("*", posexplode_outer("template").alias("start", "symbol"))
        .withColumn("width", explode(array(*map(lit, widths))))
        .filter(start + width <= F.size("template"))
        .select(
            "key",
            start,
            when(2 * placeholder_count > width, words_hash)
            .otherwise(template_hash)
            .alias("window"),
            _slice_window("words").alias("doc_words"),
        )
    )


def _build_templates(docs: DataFrame) -> DataFrame:
    """Tokenize each row and return its ``key``, lowercase ``words`` and ``template``."""
    return (
        keyed_texts(docs)
        .select(
            "key", regexp_extract_all("text", lit(TOKEN_PATTERN), 0).alias("tokens")
        )
        .withColumn("words", transform("tokens", lambda token: lower(token)))
        .select(
            "key",
            "words",
            zip_with("tokens", "words", _canonicalize_token).alias("template"),
        )
    )


def _canonicalize_token(token: Column, word: Column) -> Column:
    """Return the token's placeholder code if any, otherwise the hash of its lowercase ``word``."""
    starts_with_digit = (word < ":") & (word >= "0")
    is_name = (token != word) & (token != upper(token)) & ~word.isin(SENTENCE_OPENERS)
    return (
        when(starts_with_digit | word.isin(NUMBER_WORDS), NUMBER)
        .when(word.isin(UNITS), UNIT)
        .when(is_name, NAME)
        .otherwise(xxhash64(word))
    )


def _is_placeholder(symbol: Column) -> Column:
    return symbol.isin(NUMBER, UNIT, NAME)


def _slice_window(array_col: str) -> Column:
    return F.slice(array_col, col("start") + 1, col("width"))
