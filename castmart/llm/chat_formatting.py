"""Convert multi-party conversations into chat training examples, one per participant.

The selected participant's turns get the assistant role and are the training targets; other participants become named
users. Turns are shuffled once into bounded-length segments, so a conversation never has to fit in one task. Most
conversations have a single segment; to reconstruct a longer one, concatenate its texts in `segment` order.
"""

from __future__ import annotations

from operator import add
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from castmart.llm.frames import text_or_empty
from castmart.llm.spans import prefix_scan
from castmart.llm.tables import read_table
from castmart.operators.joins import as_lookup

SEGMENT_TURNS = 512
SYSTEM, UNKNOWN_SPEAKER = "system", "unknown"


class ChatTemplate(NamedTuple):
    """Opening and closing message delimiters. Defaults to ChatML."""

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>"


def format_chats_per_speaker(
    turns: DataFrame,
    id_column: str = "conv_id",
    turn_column: str = "turn",
    speaker_column: str = "role",
    text_column: str = "text",
    template: ChatTemplate = ChatTemplate(),
    segment_turns: int = SEGMENT_TURNS,
) -> DataFrame:
    """Return one row per `conv_id`, `segment` and `perspective`, with `messages`, rendered `text` and a loss `mask`.

    The mask lists the code point ranges to train on: assistant content and its closing delimiter. The system is not a
    participant, and a conversation with no participants yields one row with a null perspective and an empty mask.

    Null speakers become `unknown`, null text is treated as empty, and rows with a null id form one conversation. Null
    turn numbers sort first. Rows are deduplicated, and ties on turn number are broken by a hash of speaker and text.
    Template delimiters in the text are escaped by inserting a space, so a turn cannot inject another message.
    Other columns are ignored.
    """
    speaker = F.coalesce(F.col(speaker_column).cast("string"), F.lit(UNKNOWN_SPEAKER))
    text = text_or_empty(text_column)
    block_start = F.col(turn_column) - F.pmod(turn_column, F.lit(segment_turns))
    df = turns.select(
        F.col(id_column),
        block_start,
        F.col(turn_column),
        F.xxhash64(speaker, text),
        speaker,
        text,
    )
    df = df.toDF("conv_id", "block", "turn", "tie", "speaker", "text")
    sorted_turns = F.sort_array(
        F.collect_set(F.struct("turn", "tie", "speaker", "text"))
    )
    segments = (
        _with_segments(df, segment_turns)
        .groupBy("conv_id", "segment")
        .agg(sorted_turns.alias("turns"))
    )
    segment_speakers = F.array_remove(F.array_distinct("turns.speaker"), SYSTEM)
    perspectives = F.when(F.col("participant").isNull(), segment_speakers).otherwise(
        F.array("participant")
    )
    return (
        segments.join(
            _get_long_dialogue_participants(df, segment_turns),
            F.expr("conv_id <=> long_id"),
            "left",
        )
        .select(
            "conv_id",
            "segment",
            "turns",
            F.explode_outer(perspectives).alias("perspective"),
        )
        .withColumn(
            "messages",
            F.transform("turns", lambda turn: _build_message(turn, template)),
        )
        .withColumn(
            "rendered",
            F.transform("messages", lambda message: _render_message(message, template)),
        )
        .withColumn("text", F.array_join("rendered", ""))
        .withColumn(
            "mask", _build_loss_mask(F.col("messages"), F.col("rendered"), template)
        )
        .drop("turns", "rendered")
    )


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation once per participant, with its loss mask."""
    n_trained_chars = F.aggregate(
        "mask", F.lit(0), lambda acc, span: acc + span["end"] - span["start"]
    )
    return format_chats_per_speaker(
        read_table(spark, data_dir, "conversations")
    ).select(
        "conv_id",
        "perspective",
        F.col("segment.first_turn"),
        F.col("segment.part"),
        F.size("messages").alias("n_messages"),
        n_trained_chars.alias("n_trained_chars"),
        F.to_json("mask").alias("mask"),
        "text",
    )


def _with_segments(df: DataFrame, segment_turns: int) -> DataFrame:
    """Add `segment`, one per `block`. Blocks oversized by duplicate turn numbers are split by turn and hash bucket."""
    bucket_counts = df.groupBy("conv_id", "block").agg(
        F.ceil(F.count("*") / segment_turns)
    )
    oversized_blocks = as_lookup(
        bucket_counts.toDF("crowded_id", "crowded_block", "parts").filter("parts > 1")
    )
    bucket = F.coalesce(
        F.floor((F.col("tie") / 2.0**64 + 0.5) * F.col("parts")), F.lit(0)
    )
    segment = F.struct(
        F.expr("if(parts is null, block, turn) as first_turn"), bucket.alias("part")
    )
    join_condition = F.expr("conv_id <=> crowded_id and block <=> crowded_block")
    return df.join(oversized_blocks, join_condition, "left").withColumn(
        "segment", segment
    )


def _get_long_dialogue_participants(df: DataFrame, segment_turns: int) -> DataFrame:
    """Return `long_id` and `participant` for conversations that may span segments, as a segment may lack a speaker."""
    block_counts = df.groupBy("conv_id", "block").count()
    is_long = (F.count("*") > 1) | (F.max("count") > segment_turns)
    long_dialogues = (
        block_counts.groupBy("conv_id")
        .agg(is_long)
        .toDF("long_id", "is_long")
        .filter("is_long")
    )
    speakers = (
        df.filter(F.col("speaker") != SYSTEM).select("conv_id", "speaker").distinct()
    )
    return as_lookup(
        speakers.join(long_dialogues, F.expr("conv_id <=> long_id")).selectExpr(
            "long_id", "speaker as participant"
        )
    )


def _build_message(turn: Column, template: ChatTemplate) -> Column:
    speaker, content = turn["speaker"], turn["text"]
    for delimiter in template:
        content = F.replace(
            content, F.lit(delimiter), F.lit(f"{delimiter[0]} {delimiter[1:]}")
        )
    role = (
        F.when(speaker == SYSTEM, SYSTEM)
        .when(speaker == F.col("perspective"), "assistant")
        .otherwise("user")
    )
    name = F.when(role == "user", F.regexp_replace(speaker, r"[^\p{L}\p{N}_.-]", "_"))
    return F.struct(role.alias("role"), name.alias("name"), content.alias("content"))


def _render_message(message: Column, template: ChatTemplate) -> Column:
    header = F.concat_ws(" name=", message["role"], message["name"])
    return F.concat(
        F.lit(template.opening),
        header,
        F.lit("\n"),
        message["content"],
        F.lit(f"{template.closing}\n"),
    )


def _build_loss_mask(
    messages: Column, rendered: Column, template: ChatTemplate
) -> Column:
    def get_assistant_span(message: Column, message_end: Column) -> Column:
        end = message_end - 1
        start = end - len(template.closing) - F.length(message["content"])
        return F.when(
            message["role"] == "assistant",
            F.struct(start.alias("start"), end.alias("end")),
        )

    message_ends = prefix_scan(F.transform(rendered, lambda text: F.length(text)), add)
    return F.array_compact(F.zip_with(messages, message_ends, get_assistant_span))
