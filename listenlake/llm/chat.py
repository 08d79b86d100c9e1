"""Render a conversation from each participant's perspective, using only DataFrame functions.

In each rendering, the participant takes the assistant role and other participants are named users.
Only assistant turns contribute to the training loss. A conversation with n participants therefore
produces n examples.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    format_string,
    length,
    lit,
    nullif,
    regexp_replace,
    sort_array,
    struct,
    trim,
    when,
)

SYSTEM = "system"
UNKNOWN_SPEAKER = "unknown"


@dataclass(frozen=True)
class ChatTemplate:
    """Turn delimiters, ChatML by default. `user` has a `%s` placeholder for the speaker's name."""

    system: str = "<|im_start|>system\n"
    assistant: str = "<|im_start|>assistant\n"
    user: str = "<|im_start|>user name=%s\n"
    end: str = "<|im_end|>"
    separator: str = "\n"


def rotate_perspectives(
    turns_df: DataFrame,
    speaker_col: str = "role",
    template: ChatTemplate = ChatTemplate(),
) -> DataFrame:
    """Render one training example per conversation and participant, using a single shuffle.

    `turns_df` must have `conv_id`, an increasing `turn`, `text` and the `speaker_col` column.

    Each output row has `conv_id`, `participant`, `n_turns`, the rendered `text` and `loss_spans`:
    the `start` and `end` code point offsets of each of the participant's turns, including the end
    marker. `n_loss_chars` is their total length. The `system` speaker keeps its role and is not a
    participant.

    Conversations are never truncated, so like a document each must fit in one row. Null text is
    treated as empty, and a null or blank speaker as `unknown`. Null turn numbers sort last, ties
    are broken by speaker and text, and rows are not deduplicated. A null `conv_id` is grouped like
    any other value. Extra columns are ignored regardless of name. Empty input and conversations
    without participants produce no rows.
    """
    speaker_name = trim(regexp_replace(col(speaker_col).cast("string"), r"\s+", " "))
    turns_df = turns_df.select(
        "conv_id",
        "turn",
        coalesce(nullif(speaker_name, lit("")), lit(UNKNOWN_SPEAKER)).alias("speaker"),
        coalesce("text", lit("")).alias("text"),
    )
    speakers = collect_set("speaker").over(Window.partitionBy("conv_id"))
    body = concat("text", lit(template.end))
    cumulative_window = (
        Window.partitionBy("conv_id", "participant")
        .orderBy(asc_nulls_last("turn"), "speaker", "text")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    messages_df = (
        turns_df.withColumn("participants", array_remove(speakers, SYSTEM))
        .withColumn("participant", explode("participants"))
        .withColumn(
            "message", concat(_turn_header(template), body, lit(template.separator))
        )
        .withColumn(
            "end",
            F.sum(length("message")).over(cumulative_window) - len(template.separator),
        )
        .withColumn("start", when(_is_participant_turn(), col("end") - length(body)))
    )
    sorted_messages = sort_array(collect_list(struct("end", "message")))
    spans = sort_array(
        collect_list(when(_is_participant_turn(), struct("start", "end")))
    )
    return messages_df.groupBy("conv_id", "participant").agg(
        count("*").alias("n_turns"),
        array_join(sorted_messages["message"], "").alias("text"),
        spans.alias("loss_spans"),
        F.sum(col("end") - col("start")).alias("n_loss_chars"),
    )


def _is_participant_turn() -> Column:
    return col("speaker") == col("participant")


def _turn_header(template: ChatTemplate) -> Column:
    return (
        when(_is_participant_turn(), template.assistant)
        .when(col("speaker") == SYSTEM, template.system)
        .otherwise(format_string(template.user, "speaker"))
    )
