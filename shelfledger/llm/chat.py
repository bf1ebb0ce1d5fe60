"""Convert logged chat turns into training texts, one per maximal conversation.

Chat services often log the full history with every reply, so one dialogue appears as many
conversations, each a prefix of the next. Every turn gets a rolling hash of its conversation up to
that turn. A conversation whose final hash matches a non-final hash of another is a strict prefix
and is removed with an anti-join. Deduplication uses only hashes; the texts are shuffled once, for
rendering.

Hashes are aggregated before the join to avoid skew: a common prefix or a heavily duplicated
conversation costs one row per task. All turns of a conversation are held in one task, which
rendering them as a single text requires anyway.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_xor,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    lead,
    length,
    lit,
    posexplode,
    sha2,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
)

from shelfledger.llm.documents import document_text

UNKNOWN_ROLE = "unknown"


@dataclass(frozen=True)
class ChatTemplate:
    """Turn delimiters and the role to compute the training loss on. Defaults to ChatML."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    after_text: str = "<|im_end|>\n"
    learnt_role: str = "assistant"


def format_chats(
    turns: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Apply the chat template to the conversations selected by `find_maximal_conversations`.

    Expects ``conv_id``, ``turn``, ``role`` and ``text``. Returns ``conv_id``, ``n_turns``,
    ``n_copies``, the rendered ``text``, and ``loss_spans``: the zero-based, end-exclusive code
    point offsets of the ``learnt_role`` messages. Messages are neither truncated nor escaped, so
    use the spans rather than the delimiters to find where a turn ends.
    """
    header = concat(lit(template.before_role), "role", lit(template.after_role))
    rendered = concat(header, "text", lit(template.after_text))
    end = F.sum(length(rendered)).over(_running_turn_window()) - len(
        template.after_text
    )
    span = struct((end - length("text")).alias("start"), end.alias("end"))
    rendered_turns = (
        _number_turns(turns, "text")
        .join(find_maximal_conversations(turns).hint("merge"), "conv_id")
        .select(
            "conv_id",
            "n_turns",
            "n_copies",
            struct("place", rendered.alias("rendered")).alias("piece"),
            when(col("role") == template.learnt_role, span).alias("span"),
        )
    )
    return rendered_turns.groupBy("conv_id", "n_turns", "n_copies").agg(
        array_join(sort_array(collect_list("piece"))["rendered"], "").alias("text"),
        sort_array(collect_list("span")).alias("loss_spans"),
    )


def find_maximal_conversations(turns: DataFrame) -> DataFrame:
    """Find the conversations that are not a prefix of a longer one.

    Returns ``conv_id``, ``n_turns`` and ``n_copies``. Conversations are compared by their ordered
    roles and texts; turn numbers are used only for sorting. Identical conversations are
    deduplicated to the smallest id, and all branches that diverge from a shared prefix are kept.

    Duplicate rows count as one turn. Ties on turn number are broken by role and then by content
    hash, and null turn numbers sort last. A null text is treated as empty, a null role becomes
    `UNKNOWN_ROLE`, and rows with a null ``conv_id`` are dropped. Other columns are ignored, and
    empty input returns an empty result.
    """

    def rolling_hash(seed: int) -> Column:
        """Compute 64 bits of the prefix hash as a running XOR of (position, content) hashes."""
        return bit_xor(xxhash64(lit(seed), "place", "digest")).over(
            _running_turn_window()
        )

    prefixes = _number_turns(turns).select(
        "conv_id",
        (col("place") + 1).cast("bigint").alias("n_turns"),
        rolling_hash(0).alias("low"),
        rolling_hash(1).alias("high"),
        lead("place").over(_running_turn_window()).isNull().alias("is_whole"),
    )
    prefix_keys = ["n_turns", "low", "high"]
    conversation_groups = prefixes.filter("is_whole").groupBy(*prefix_keys)
    strict_prefixes = prefixes.filter(~col("is_whole")).select(*prefix_keys).distinct()
    return (
        conversation_groups.agg(
            F.min("conv_id").alias("conv_id"), count("*").alias("n_copies")
        )
        .join(strict_prefixes, prefix_keys, "left_anti")
        .select("conv_id", "n_turns", "n_copies")
    )


def _number_turns(turns: DataFrame, *extra_cols: str) -> DataFrame:
    """Return distinct turns with a zero-based ``place``, ``role``, ``digest`` and ``extra_cols``.

    A single aggregation both deduplicates before the shuffle and groups turns by conversation.
    """
    role = coalesce(col("role").cast("string"), lit(UNKNOWN_ROLE)).alias("role")
    digest = unhex(sha2(concat_ws(":", length("role"), "role", "text"), 256))
    turn = struct(
        col("turn").isNull(), "turn", "role", digest.alias("digest"), *extra_cols
    )
    return (
        turns.select("conv_id", "turn", role, document_text())
        .filter(col("conv_id").isNotNull())
        .groupBy("conv_id")
        .agg(sort_array(collect_set(turn)).alias("turns"))
        .select("conv_id", posexplode("turns").alias("place", "turn"))
        .select("conv_id", "place", "turn.*")
    )


def _running_turn_window() -> WindowSpec:
    return Window.partitionBy("conv_id").orderBy("place")
