"""Chat formatting by prefix-target expansion, using only DataFrame operations."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSISTANT = "assistant"
_ESCAPE = "&#"
_ESCAPE_CHARACTERS = "&#;0123456789"


@dataclass(frozen=True)
class ChatTemplate:
    """Template that formats a turn as `turn_start`, the role, `role_end`, the text and `turn_end`.

    Within roles and texts, the first character of each marker and `reserved` string is replaced with a numeric
    escape: `</s>` becomes `&#60;/s>`. `&#` is escaped the same way, so all text round-trips exactly.
    """

    turn_start: str = "<|im_start|>"
    role_end: str = "<|im_sep|>"
    turn_end: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<|endoftext|>")

    def __post_init__(self):
        tokens = self.control_strings
        invalid_start_chars = _ESCAPE_CHARACTERS + "".join(
            token[1:] for token in tokens
        )
        has_prefix_conflict = any(
            sum(other.startswith(token) for other in tokens) > 1 for token in tokens
        )
        if has_prefix_conflict or any(
            token[:1] in invalid_start_chars for token in tokens
        ):
            raise ValueError(
                "control strings must not overlap each other, themselves or an escape"
            )

    @property
    def control_strings(self) -> tuple[str, ...]:
        return (self.turn_start, self.role_end, self.turn_end, *self.reserved)

    def escape(self, text: Column) -> Column:
        for token in (_ESCAPE, *self.control_strings):
            text = F.replace(text, F.lit(token), F.lit(_escape_control_token(token)))
        return text

    def unescape(self, text: Column) -> Column:
        for token in (*self.control_strings, _ESCAPE):
            text = F.replace(text, F.lit(_escape_control_token(token)), F.lit(token))
        return text

    def read_turns(self, formatted: Column) -> Column:
        """Parse a formatted example into the original `role` and `text` of each turn."""

        def parse_turn(turn: Column) -> Column:
            role = F.substr(
                F.substring_index(turn, self.role_end, 1),
                F.lit(len(self.turn_start) + 1),
            )
            text = F.substring_index(turn, self.role_end, -1)
            return F.struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        turn_end_pattern = "".join(
            f"\\x{{{ord(character):x}}}" for character in self.turn_end
        )
        return F.transform(
            F.array_remove(F.split(formatted, turn_end_pattern), ""), parse_turn
        )

    def read_target(
        self, formatted: Column, loss_start: Column, loss_end: Column
    ) -> Column:
        """Extract the original text covered by an example's loss mask."""
        return self.unescape(F.substr(formatted, loss_start + 1, loss_end - loss_start))


def build_prefix_examples(
    turns: DataFrame, template: ChatTemplate = ChatTemplate(), targets_per_row: int = 32
) -> DataFrame:
    """Build one example per assistant turn, with all earlier turns as context and loss on that reply only.

    `turns` has `conv_id`, `turn`, `role` and `text`. The result has `conv_id`, `n_turns` (the example's length,
    which also orders the examples), `is_whole` (whether it contains the full conversation), `trainable`, `text`,
    and the loss mask as `loss_start` and `loss_end` (zero-based code point offsets, end exclusive).

    A conversation that doesn't end with a reply gets one extra full-length, non-trainable example, so that no
    turn is lost. Nothing is truncated, so a conversation must fit in one row, as its last example does. Output
    grows quadratically with length, so long conversations are repartitioned in chunks of `targets_per_row` examples.

    * A null role or text is treated as empty, and rows with a null `conv_id` form one conversation.
    * Null turn numbers sort last. Ties are broken by role and text, and duplicate rows are kept.
    * Other columns are ignored. Empty input returns no rows.
    """
    short_examples, long_examples = _expand_conversations(
        turns, template, targets_per_row
    )
    return short_examples.unionByName(long_examples)


def compute_round_trip_digests(
    turns: DataFrame, template: ChatTemplate = ChatTemplate(), targets_per_row: int = 32
) -> DataFrame:
    """Compute conversation digests for the output of `build_prefix_examples`, reshuffling only long conversations."""
    short_digests, long_digests = (
        compute_conversation_digests(df, template)
        for df in _expand_conversations(turns, template, targets_per_row)
    )
    return short_digests.unionByName(long_digests)


def compute_conversation_digests(
    examples: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse formatted examples into per-conversation digests, to verify that no turn or trainable text changed.

    `n_turns` and `turns_sha256` come from the full-conversation example, `loss_chars` and `loss_sha256` from the
    text covered by all loss masks, in order. `formatted_chars` and `n_examples` measure the output size.
    """
    turns = F.when(F.col("is_whole"), template.read_turns(F.col("text")))
    lines = F.transform(
        "turns", lambda turn: F.concat(turn.role, F.lit("\n"), turn.text, F.lit("\n"))
    )
    target = template.read_target(F.col("text"), F.col("loss_start"), F.col("loss_end"))
    parsed_df = examples.withColumn("turns", turns).select(
        "conv_id",
        F.array_size("turns").cast("bigint").alias("turns_read"),
        F.sha2(F.array_join(lines, ""), 256).alias("digest"),
        F.struct("n_turns", target.alias("text")).alias("target"),
        F.length("text").alias("chars"),
    )
    aggregated_df = parsed_df.groupBy("conv_id").agg(
        F.max("turns_read").alias("n_turns"),
        F.max("digest").alias("turns_sha256"),
        F.array_join(F.sort_array(F.collect_list("target")).text, "").alias("loss"),
        F.sum("chars").alias("formatted_chars"),
        F.count("*").alias("n_examples"),
    )
    return aggregated_df.selectExpr(
        "conv_id",
        "n_turns",
        "turns_sha256",
        "bigint(length(loss)) AS loss_chars",
        "sha2(loss, 256) AS loss_sha256",
        "formatted_chars",
        "n_examples",
    )


def _expand_conversations(
    turns: DataFrame, template: ChatTemplate, targets_per_row: int
) -> tuple[DataFrame, DataFrame]:
    """Return examples for short conversations (still partitioned by `conv_id`) and long ones (repartitioned)."""
    role, text = (
        template.escape(F.coalesce(column, F.lit(""))) for column in ("role", "text")
    )
    turn = F.struct(F.isnull("turn"), "turn", role.alias("role"), text.alias("text"))
    sorted_turns = turns.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(turn)).alias("turns")
    )

    def format_turn(turn: Column) -> Column:
        start, separator, end = map(
            F.lit, (template.turn_start, template.role_end, template.turn_end)
        )
        return F.concat(start, turn.role, separator, turn.text, end)

    def build_target(turn: Column, index: Column) -> Column:
        reply_chars = F.when(turn.role == ASSISTANT, F.length(turn.text))
        return F.struct((index + 1).alias("n_turns"), reply_chars.alias("reply_chars"))

    def is_example_end(target: Column) -> Column:
        return target.reply_chars.isNotNull() | (target.n_turns == F.size("turns"))

    conversations = sorted_turns.select(
        "conv_id",
        F.transform("turns", format_turn).alias("formatted"),
        F.filter(F.transform("turns", build_target), is_example_end).alias("targets"),
    )
    is_long = F.size("targets") > targets_per_row
    chunked_df = (
        conversations.filter(is_long)
        .withColumn(
            "first",
            F.explode(F.sequence(F.lit(1), F.size("targets"), F.lit(targets_per_row))),
        )
        .withColumn("targets", F.slice("targets", F.col("first"), targets_per_row))
        .repartition("conv_id", "first")
        .drop("first")
    )
    return _format_examples(conversations.filter(~is_long), template), _format_examples(
        chunked_df, template
    )


def _format_examples(conversations: DataFrame, template: ChatTemplate) -> DataFrame:
    examples = (
        conversations.select("conv_id", "formatted", F.inline("targets"))
        .withColumn("text", F.array_join(F.slice("formatted", 1, F.col("n_turns")), ""))
        .withColumn("loss_end", F.length("text") - len(template.turn_end))
    )
    return examples.selectExpr(
        "conv_id",
        "n_turns",
        "n_turns = size(formatted) AS is_whole",
        "reply_chars IS NOT NULL AS trainable",
        "text",
        "loss_end - coalesce(reply_chars, 0) AS loss_start",
        "loss_end",
    )


def _escape_control_token(token: str) -> str:
    return f"{_ESCAPE}{ord(token[0])};{token[1:]}"
