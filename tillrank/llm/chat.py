"""Build training text from chat logs that store a conversation snapshot after every exchange.

Each conversation prefix gets a rolling 128-bit hash: the XOR of its turns' position-dependent
hashes. A conversation whose full hash matches a proper prefix hash of another is an intermediate
snapshot and is removed by an anti-join. Only built-in Spark functions are used.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillrank.llm.tables import broadcast_if_small, checkpoint
from tillrank.operators.ranking import with_global_row_number
from tillrank.operators.skew import lookup_join, find_oversized_groups

HASH_HALVES = ("high", "low")
PART_KEY = ["conv_id", "part"]
MAX_TURN = 2**63 - 1


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as ``opening``, role, newline, text, ``closing``, newline."""

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>"
    trained_role: str = "assistant"

    def escape(self, text: Column) -> Column:
        """Escape the turn markers with a backslash so that text cannot inject extra turns."""
        for marker in (self.opening, self.closing):
            text = F.replace(text, F.lit(marker), F.lit(f"{marker[0]}\\{marker[1:]}"))
        return text

    def render(self, turn: Column) -> Column:
        """Render a turn as ``head``, ``body`` (with the closing marker) and a ``trained`` flag."""
        return F.struct(
            F.concat(F.lit(self.opening), self.escape(turn["role"]), F.lit("\n")).alias(
                "head"
            ),
            F.concat(self.escape(turn["text"]), F.lit(self.closing)).alias("body"),
            (turn["role"] == self.trained_role).alias("trained"),
        )


def _split_conversations(chat_log: DataFrame, turns_per_part: int) -> DataFrame:
    """Collect each conversation's sorted, distinct ``turns`` in parts of up to ``turns_per_part``."""
    turns = chat_log.select(
        "conv_id",
        F.coalesce(F.col("turn").cast("bigint"), F.lit(MAX_TURN)).alias("turn"),
        F.coalesce("role", F.lit("unknown")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    ).dropna(subset="conv_id")
    turns_with_part = turns.withColumn("part", F.lit(0).cast("bigint"))
    oversized_ids = checkpoint(
        find_oversized_groups(turns, ["conv_id"], turns_per_part)
    )
    if not oversized_ids.isEmpty():
        oversized_ids = broadcast_if_small(oversized_ids)
        oversized_turns = turns.join(oversized_ids, "conv_id", "left_semi").distinct()
        numbered_turns = with_global_row_number(
            oversized_turns, turns.columns, "number"
        )
        min_row_numbers = numbered_turns.groupBy("conv_id").agg(
            F.min("number").alias("first")
        )
        part = F.expr(f"(number - first) DIV {turns_per_part}").alias("part")
        turns_with_part = turns_with_part.join(
            oversized_ids, "conv_id", "left_anti"
        ).unionByName(
            lookup_join(numbered_turns, min_row_numbers, "conv_id").select(
                *turns.columns, part
            )
        )
    sorted_turns = F.sort_array(F.collect_set(F.struct("turn", "role", "text")))
    return turns_with_part.groupBy(PART_KEY).agg(sorted_turns.alias("turns"))


def _compute_prefix_hashes(parts: DataFrame) -> DataFrame:
    """Return one row per conversation prefix with its hash. ``whole`` flags full conversations."""

    def hash_turn(turn: Column, index: Column) -> Column:
        fields = "part", index, turn["role"], turn["text"]
        return F.struct(
            *(F.xxhash64(F.lit(half), *fields).alias(half) for half in HASH_HALVES)
        )

    def xor_hashes(half: str) -> Column:
        return F.aggregate(
            f"hashes.{half}", F.lit(0).cast("bigint"), lambda acc, x: acc.bitwiseXOR(x)
        )

    part_window = Window.partitionBy("conv_id").orderBy("part")
    preceding_window = part_window.rowsBetween(Window.unboundedPreceding, -1)
    hashes = checkpoint(
        parts.select(*PART_KEY, F.transform("turns", hash_turn).alias("hashes"))
    )
    preceding_hashes = hashes.select(
        *PART_KEY, *(xor_hashes(half).alias(half) for half in HASH_HALVES)
    ).select(
        *PART_KEY,
        F.lead("part").over(part_window).isNull().alias("last_part"),
        *(
            F.coalesce(F.bit_xor(half).over(preceding_window), F.lit(0)).alias(half)
            for half in HASH_HALVES
        ),
    )
    turn_window = Window.partitionBy(PART_KEY).orderBy("pos")
    return (
        hashes.join(preceding_hashes, PART_KEY)
        .select(
            *preceding_hashes.columns,
            F.size("hashes").alias("size"),
            F.posexplode("hashes"),
        )
        .select(
            "conv_id",
            (F.col("last_part") & (F.col("pos") + 1 == F.col("size"))).alias("whole"),
            *(
                F.bit_xor(f"col.{h}").over(turn_window).bitwiseXOR(F.col(h)).alias(h)
                for h in HASH_HALVES
            ),
        )
    )


def deduplicate_conversations(
    chat_log: DataFrame, turns_per_part: int = 1024
) -> DataFrame:
    """Drop conversations that are duplicates or prefixes of another conversation.

    ``chat_log`` has ``conv_id``, ``turn``, ``role`` and ``text``; the result has ``conv_id``,
    ``part``, ``turns`` and ``n_copies``. Conversations are compared by the role and full text of
    their turns in order. Among duplicates the smallest id is kept, with their count in
    ``n_copies``. A conversation with more than ``turns_per_part`` turns is still compared in full,
    but is split into rows numbered by ``part`` so that no task has to hold all of it in memory.

    Duplicate rows count once. Turns with the same number are ordered by role and text, and null
    turn numbers sort last. A null role becomes ``unknown`` and a null text becomes empty. Rows
    with a null ``conv_id`` are dropped, and empty input returns no rows.
    """
    parts = _split_conversations(chat_log, turns_per_part)
    prefixes = checkpoint(_compute_prefix_hashes(parts))
    proper_prefixes = prefixes.filter("NOT whole").select(*HASH_HALVES).distinct()
    deduplicated = (
        prefixes.filter("whole")
        .groupBy(*HASH_HALVES)
        .agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_copies"))
        .join(proper_prefixes, list(HASH_HALVES), "left_anti")
    )
    retained_ids = broadcast_if_small(checkpoint(deduplicated.drop(*HASH_HALVES)))
    return parts.join(retained_ids, "conv_id")


def format_conversations(
    chat_log: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 1024,
) -> DataFrame:
    """Render the output of ``deduplicate_conversations`` with a chat template.

    Returns ``conv_id``, ``part``, ``n_turns``, ``n_copies``, ``text`` and ``trained_spans``. The
    spans are the (start, stop) character offsets of the trained role's messages, including their
    closing markers, and identify the text on which the loss is computed.
    """

    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc["offset"] + F.length(turn["head"])
        stop = start + F.length(turn["body"])
        appended = F.array_append(
            acc["spans"], F.struct(start.alias("start"), stop.alias("stop"))
        )
        spans = F.when(turn["trained"], appended).otherwise(acc["spans"])
        return F.struct((stop + 1).alias("offset"), spans.alias("spans"))

    empty_spans = F.array().cast("array<struct<start: int, stop: int>>")
    initial_state = F.struct(F.lit(0).alias("offset"), empty_spans.alias("spans"))
    turn_texts = F.transform(
        "turns", lambda turn: F.concat(turn["head"], turn["body"], F.lit("\n"))
    )
    return (
        deduplicate_conversations(chat_log, turns_per_part)
        .withColumn("turns", F.transform("turns", template.render))
        .select(
            *PART_KEY,
            F.size("turns").alias("n_turns"),
            "n_copies",
            F.array_join(turn_texts, "").alias("text"),
            F.aggregate("turns", initial_state, accumulate_spans)["spans"].alias(
                "trained_spans"
            ),
        )
    )
