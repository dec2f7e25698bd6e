"""Chat formatting by prefix-target expansion, using only built-in Spark functions.

Each assistant turn becomes a separate example: all preceding turns are the context, and only its text contributes to
the loss. Turns are shuffled once, before the much larger examples are generated. A task holds one conversation in
memory at a time, which is no larger than that conversation's last example.

The total size of a conversation's examples is quadratic in its turn count, so long conversations are split into
chunks that are expanded by separate tasks.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feewright.llm.columns import let, sanitize_text
from feewright.session import heavy_task_count

CHUNK_TURNS = 128

_ESCAPE_PREFIX = "&#"


@dataclass(frozen=True)
class ChatTemplate:
    """Template that formats a turn as `role_open`, role, `role_close`, newline, text, `turn_end` and newline.

    Within roles and text, the first character of these control tokens and of the `reserved` strings is escaped as a
    numeric character reference: `</s>` becomes `&#60;/s>`. Escaping is reversible and prevents text from terminating
    or injecting a turn.
    """

    role_open: str = "<|"
    role_close: str = "|>"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = ("<s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
    reply_role: str = "assistant"

    def __post_init__(self):
        for token in self.controls:
            overlaps_itself = any(
                token.startswith(token[offset:]) for offset in range(1, len(token))
            )
            if not token or overlaps_itself or re.search(r"[&#;\n]|^[0-9]+$", token):
                raise ValueError(f"{token!r} cannot be escaped reversibly")

    @property
    def controls(self) -> tuple[str, ...]:
        return self.role_open, self.role_close, self.turn_end, *self.reserved

    def escape(self, text: Column) -> Column:
        for token in (_ESCAPE_PREFIX, *self.controls):
            text = F.replace(text, F.lit(token), F.lit(_escape_control_token(token)))
        return text

    def unescape(self, text: Column) -> Column:
        for token in reversed((_ESCAPE_PREFIX, *self.controls)):
            text = F.replace(text, F.lit(_escape_control_token(token)), F.lit(token))
        return text

    def read_turns(self, text: Column) -> Column:
        """Parse a formatted example back into its original (role, text) structs."""

        def parse_turn(turn: Column) -> Column:
            parts = F.split(
                F.substr(turn, F.lit(len(self.role_open) + 1)),
                _escape_regex(self.role_close + "\n"),
                2,
            )
            return F.struct(
                self.unescape(parts[0]).alias("role"),
                self.unescape(parts[1]).alias("text"),
            )

        return F.transform(
            F.array_remove(F.split(text, _escape_regex(self.turn_end + "\n")), ""),
            parse_turn,
        )


def expand_replies(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    train_turn_end: bool = False,
    keep_unanswered: bool = False,
    stretch_turns: int = CHUNK_TURNS,
) -> DataFrame:
    """Build one training example per reply in `turns_df` (conv_id, turn, role, text).

    Returns `conv_id`, `n_turns`, the formatted `text`, and its loss mask as the zero-based code point range
    [`loss_start`, `loss_end`). The mask covers the reply's text, plus its end marker if `train_turn_end` is set.
    `is_whole` marks an example that contains all turns. With `keep_unanswered`, a conversation that does not end in a
    reply also gets such an example, with an empty mask, so that no turn is lost. `stretch_turns` sets the chunk size
    and only affects performance.

    Null roles and text are treated as empty strings. Turns are sorted by turn number (nulls last), with ties broken
    by role and text. Duplicate rows are kept as separate turns. Rows with a null `conv_id` are dropped.
    """
    short_df, long_df = expand_replies_by_length(
        turns_df, template, train_turn_end, keep_unanswered, stretch_turns
    )
    return short_df.union(long_df)


def expand_replies_by_length(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    train_turn_end: bool = False,
    keep_unanswered: bool = False,
    stretch_turns: int = CHUNK_TURNS,
) -> tuple[DataFrame, DataFrame]:
    """Return the `expand_replies` examples separately for short (at most `stretch_turns` turns) and long conversations.

    The first DataFrame is still partitioned by conversation, so grouping it by `conv_id` needs no shuffle.
    """
    role = sanitize_text("role").alias("role")
    text = sanitize_text("text").alias("text")
    sorted_turns = F.sort_array(
        F.collect_list(
            F.struct(F.col("turn").isNull().alias("unnumbered"), "turn", role, text)
        )
    )

    def format_turn(turn: Column, index: Column) -> Column:
        header = F.concat(
            F.lit(template.role_open),
            template.escape(turn["role"]),
            F.lit(template.role_close + "\n"),
        )
        return F.struct(
            F.concat(
                header, template.escape(turn["text"]), F.lit(template.turn_end + "\n")
            ).alias("text"),
            F.length(header).alias("head_chars"),
            (turn["role"] == template.reply_role).alias("is_reply"),
            (index + 1).alias("n_turns"),
        )

    conversations = turns_df.filter(F.col("conv_id").isNotNull()).groupBy("conv_id")
    formatted_df = conversations.agg(
        F.count("*").alias("all_turns"),
        F.transform(sorted_turns, format_turn).alias("turns"),
    )
    is_long = F.col("all_turns") > stretch_turns
    short_df, long_df = (
        _chunk_conversations(formatted_df.filter(condition), stretch_turns)
        for condition in (~is_long, is_long)
    )
    repartitioned_df = long_df.repartition(
        heavy_task_count(turns_df.sparkSession), "conv_id", "skipped"
    )
    return tuple(
        _build_examples(df, template, train_turn_end, keep_unanswered)
        for df in (short_df, repartitioned_df)
    )


def conversation_digests(
    examples_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse and hash examples built with `keep_unanswered`, to verify that formatting lost and added nothing.

    Returns one row per conversation: `n_turns` and `turns_sha256` (over role, newline, text, newline for each turn)
    from its `is_whole` example; `loss_chars` and `loss_sha256` over all text covered by the loss masks, unescaped and
    in order; and `n_examples` and their total `formatted_chars`.
    """

    def compute_digest(turns: Column) -> Column:
        lines = F.transform(
            turns,
            lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
        )
        sha256 = F.sha2(F.concat_ws("", lines), 256)
        return F.struct(
            F.size(turns).cast("long").alias("n_turns"), sha256.alias("turns_sha256")
        )

    loss_span = F.substr(
        "text", F.col("loss_start") + 1, F.col("loss_end") - F.col("loss_start")
    )
    aggregated_df = examples_df.groupBy("conv_id").agg(
        F.max(
            F.when(
                F.col("is_whole"),
                let(template.read_turns(F.col("text")), compute_digest),
            )
        ).alias("whole"),
        F.sort_array(
            F.collect_list(
                F.struct("n_turns", template.unescape(loss_span).alias("text"))
            )
        ).alias("masked"),
        F.sum(F.length("text")).alias("formatted_chars"),
        F.count("*").alias("n_examples"),
    )
    loss_text = F.concat_ws("", "masked.text")
    return aggregated_df.select(
        "conv_id",
        "whole.*",
        F.length(loss_text).cast("long").alias("loss_chars"),
        F.sha2(loss_text, 256).alias("loss_sha256"),
        "formatted_chars",
        "n_examples",
    )


def round_trip_digests(
    turns_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Expand `turns_df` and return the examples' `conversation_digests`. Only long conversations are reshuffled."""
    short_df, long_df = expand_replies_by_length(
        turns_df, template, keep_unanswered=True
    )
    return conversation_digests(short_df, template).union(
        conversation_digests(long_df, template)
    )


def _chunk_conversations(conversations_df: DataFrame, chunk_size: int) -> DataFrame:
    """Split `turns` into chunks of at most `chunk_size`, with prior turns' count (`skipped`) and text (`earlier`)."""
    offset = F.explode_outer(
        F.sequence(F.lit(0), F.size("turns") - 1, F.lit(chunk_size))
    ).alias("skipped")
    return conversations_df.select("*", offset).withColumns(
        {
            "earlier": F.concat_ws("", F.slice("turns.text", 1, F.col("skipped"))),
            "turns": F.slice("turns", F.col("skipped") + 1, chunk_size),
        }
    )


def _build_examples(
    chunks_df: DataFrame,
    template: ChatTemplate,
    train_turn_end: bool,
    keep_unanswered: bool,
) -> DataFrame:
    is_last_turn = F.col("n_turns") == F.col("all_turns")
    # Chunks are never empty, but explode_outer stops Spark from re-evaluating the formatting in an inferred filter.
    targets_df = chunks_df.select(
        "*", F.col("turns.text").alias("texts"), F.explode_outer("turns").alias("turn")
    )
    targets_df = targets_df.select("*", "turn.*").filter(
        F.col("is_reply") | (F.lit(keep_unanswered) & is_last_turn)
    )
    chunk_prefix = F.slice("texts", 1, F.col("n_turns") - F.col("skipped") - 1)
    targets_df = targets_df.withColumn(
        "context", F.concat_ws("", "earlier", chunk_prefix)
    )
    context_length = F.length("context").cast("long")
    loss_start = context_length + F.col("head_chars")
    loss_end = (
        context_length
        + F.length("text")
        - len("\n" if train_turn_end else template.turn_end + "\n")
    )
    return targets_df.select(
        "conv_id",
        F.col("n_turns").cast("long"),
        F.concat("context", "text").alias("text"),
        loss_start.alias("loss_start"),
        F.when(F.col("is_reply"), loss_end).otherwise(loss_start).alias("loss_end"),
        is_last_turn.alias("is_whole"),
    )


def _escape_control_token(token: str) -> str:
    return f"{_ESCAPE_PREFIX}{ord(token[0])};{token[1:]}"


def _escape_regex(text: str) -> str:
    """Return a Java regular expression that matches `text` literally."""
    return "".join(f"\\x{{{ord(char):x}}}" for char in text)
