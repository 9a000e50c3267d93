"""Chat template rendering from each participant's perspective, using only Spark built-ins."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roastledger.llm.columns import text_or_empty
from roastledger.operators.lookup import lookup_join
from roastledger.operators.ordering import running_totals
from roastledger.sources.scratch import spool

SYSTEM, UNKNOWN = "system", "unknown"
# Fixed cost added to each turn's character count, so the number of turns per part is bounded too.
TURN_OVERHEAD = 256
_SPANS_TYPE = "array<struct<start: long, end: long>>"


@dataclass(frozen=True)
class ChatTemplate:
    """Message delimiters, defaulting to ChatML. A message is rendered as `opening`, role, `naming`
    and name (if present), a newline, content, `closing` and `separator`.
    """

    opening: str = "<|im_start|>"
    naming: str = " name="
    closing: str = "<|im_end|>"
    separator: str = "\n"


def rotate_perspectives(
    turns: DataFrame, template: ChatTemplate = ChatTemplate(), part_size: int = 1 << 22
) -> DataFrame:
    """Render each dialogue once per participant, with that speaker as the assistant.

    `turns` has `conv_id`, `turn`, `role` (the speaker) and `text`; other columns are ignored. The
    result has `conv_id`, `part`, `speaker`, `messages` (role, name, content, trained), the
    rendered `text`, and `loss_spans`: the [`start`, `end`) character ranges to train on, covering
    the speaker's own message content and closing markers. Other speakers become named users.
    `system` keeps its role and does not count as a participant.

    Turns are ordered by number (nulls last), then by speaker and text, and are deduplicated on all
    four columns. A null role becomes `unknown`, a null text becomes empty, null ids are grouped
    into one dialogue, and empty input gives no rows. Spans are computed from lengths rather than
    by searching, so markers inside message content do not affect them.

    The rendering does not depend on dialogue length. To bound row and task size, a dialogue longer
    than about `part_size` characters is split into parts 0, 1 and so on for each participant,
    whose messages and texts concatenate to the full rendering. `offset` is the start of a part in
    the full text, and the part's spans are relative to it. A turn is never split.
    """
    if part_size < 1:
        raise ValueError(f"A part needs room for a character, not {part_size}")
    speaker = F.coalesce("role", F.lit(UNKNOWN)).alias("speaker")
    turns = turns.select("conv_id", "turn", speaker, text_or_empty().alias("text"))
    dialogue_sizes = turns.groupBy("conv_id").agg(
        F.sum(_estimate_turn_size()).alias("size")
    )
    oversized = spool(dialogue_sizes.where(F.col("size") > part_size))
    if oversized.isEmpty():
        perspectives = _collect_whole_dialogues(turns)
    else:
        flagged_turns = _null_safe_lookup_join(
            turns, oversized, "conv_id", spread_by=["turn", "speaker", "text"]
        )
        parts = _collect_dialogue_parts(
            flagged_turns.where(F.isnotnull("size")).distinct(), template, part_size
        )
        perspectives = _collect_whole_dialogues(
            flagged_turns.where(F.isnull("size"))
        ).unionByName(parts)
    perspectives = perspectives.withColumn(
        "messages", F.transform("turns", _to_speaker_message)
    )

    def render_message(message: Column) -> Column:
        suffix = F.lit(template.closing + template.separator)
        return F.concat(_render_header(message, template), message["content"], suffix)

    return perspectives.select(
        "conv_id",
        "part",
        "speaker",
        "messages",
        F.array_join(F.transform("messages", render_message), "").alias("text"),
        _loss_spans(F.col("messages"), template).alias("loss_spans"),
        "offset",
    )


def _to_speaker_message(turn: Column) -> Column:
    is_assistant = turn["speaker"] == F.col("speaker")
    is_system = turn["speaker"] == SYSTEM
    return F.struct(
        F.when(is_assistant, "assistant")
        .when(is_system, SYSTEM)
        .otherwise("user")
        .alias("role"),
        F.when(~is_assistant & ~is_system, turn["speaker"]).alias("name"),
        turn["text"].alias("content"),
        is_assistant.alias("trained"),
    )


def _render_header(message: Column, template: ChatTemplate) -> Column:
    role_label = F.concat_ws(template.naming, message["role"], message["name"])
    return F.concat(F.lit(template.opening), role_label, F.lit("\n"))


def _loss_spans(messages: Column, template: ChatTemplate) -> Column:
    def update_state(state: Column, message: Column) -> Column:
        start = state["length"] + F.length(_render_header(message, template))
        end = start + F.length(message["content"]) + len(template.closing)
        new_spans = F.array_append(
            state["spans"], F.struct(start.alias("start"), end.alias("end"))
        )
        return F.struct(
            (end + len(template.separator)).alias("length"),
            F.when(message["trained"], new_spans)
            .otherwise(state["spans"])
            .alias("spans"),
        )

    initial = F.struct(
        F.lit(0).cast("long").alias("length"),
        F.array().cast(_SPANS_TYPE).alias("spans"),
    )
    return F.aggregate(messages, initial, update_state)["spans"]


def _estimate_turn_size() -> Column:
    return F.length("text").cast("long") + F.length("speaker") + TURN_OVERHEAD


def _collect_sorted_turns() -> Column:
    turn = F.struct(F.isnull("turn").alias("is_last"), "turn", "speaker", "text")
    return F.sort_array(F.collect_set(turn)).alias("turns")


def _null_safe_lookup_join(
    df: DataFrame, lookup_df: DataFrame, *on: str, spread_by: list[str]
) -> DataFrame:
    return lookup_join(df, lookup_df, on, spread_by=spread_by, match_nulls=True)


def _collect_whole_dialogues(turns: DataFrame) -> DataFrame:
    """Collect each dialogue's `turns` into one row per `speaker`."""
    participants = F.array_remove(F.array_distinct("turns.speaker"), SYSTEM)
    dialogues = turns.groupBy("conv_id").agg(_collect_sorted_turns())
    defaults = dict.fromkeys(("part", "offset"), F.lit(0).cast("long"))
    return dialogues.withColumns(defaults).withColumn(
        "speaker", F.explode(participants)
    )


def _collect_dialogue_parts(
    turns: DataFrame, template: ChatTemplate, part_size: int
) -> DataFrame:
    """Split dialogues into chunks of `turns`, with one row per chunk and dialogue participant."""
    sort_keys = ["conv_id", F.asc_nulls_last("turn"), "speaker", "text"]
    cumulative = running_totals(turns, sort_keys, {"through": _estimate_turn_size()})
    cumulative = cumulative.withColumn(
        "before", F.col("through") - _estimate_turn_size()
    )
    dialogue_starts = cumulative.groupBy("conv_id").agg(F.min("before").alias("origin"))
    chunk_id = F.expr(f"(before - origin) div {part_size}").alias("stretch")
    chunked_turns = _null_safe_lookup_join(
        cumulative, dialogue_starts, "conv_id", spread_by=["before"]
    )
    chunked_turns = spool(
        chunked_turns.select("conv_id", chunk_id, "turn", "speaker", "text")
    )
    chunks = chunked_turns.groupBy("conv_id", "stretch").agg(_collect_sorted_turns())
    offsets = _compute_part_offsets(chunked_turns, template)
    perspectives = _null_safe_lookup_join(
        chunks, offsets, "conv_id", "stretch", spread_by=["stretch"]
    )
    return perspectives.where(F.isnotnull("speaker")).drop("stretch")


def _compute_part_offsets(
    chunked_turns: DataFrame, template: ChatTemplate
) -> DataFrame:
    """Compute `part` and `offset` for each chunk and participant, using only lengths.

    The renderings of a chunk differ only in the headers of the participant's own turns.
    """
    speaker = F.col("speaker")

    def get_rendered_length(role: Column, name: Column) -> Column:
        header = _render_header(
            F.struct(role.alias("role"), name.alias("name")), template
        )
        return (
            F.length(header)
            + F.length("text")
            + len(template.closing + template.separator)
        )

    role = F.when(speaker == SYSTEM, SYSTEM).otherwise("user")
    base_length = get_rendered_length(role, F.nullif(speaker, F.lit(SYSTEM)))
    assistant_length = get_rendered_length(
        F.lit("assistant"), F.lit(None).cast("string")
    )
    speaker_lengths = chunked_turns.groupBy("conv_id", "stretch", "speaker").agg(
        F.sum(base_length).alias("heard"),
        F.sum(assistant_length - base_length).alias("own"),
    )
    chunk_lengths = speaker_lengths.groupBy("conv_id", "stretch").agg(
        F.sum("heard").alias("heard")
    )
    participants = (
        speaker_lengths.where(speaker != SYSTEM).select("conv_id", "speaker").distinct()
    )
    perspectives = _null_safe_lookup_join(
        chunk_lengths, participants, "conv_id", spread_by=["stretch"]
    )
    join_keys = ("conv_id", "stretch", "speaker")
    length = F.col("heard") + F.zeroifnull("own")
    window = Window.partitionBy("conv_id", "speaker").orderBy("stretch")
    return _null_safe_lookup_join(
        perspectives, speaker_lengths.drop("heard"), *join_keys, spread_by=["stretch"]
    ).select(
        *join_keys,
        (F.row_number().over(window).cast("long") - 1).alias("part"),
        (F.sum(length).over(window) - length).alias("offset"),
    )
