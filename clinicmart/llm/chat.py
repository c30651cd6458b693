"""Build training examples from multi-speaker conversations, one from each participant's perspective."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinicmart.llm.columns import text_or_empty
from clinicmart.operators.joins import lookup_join
from clinicmart.operators.ranking import add_exclusive_running_total
from clinicmart.storage.scratch import materialize

CONTEXT_TURNS = 4
UNKNOWN_SPEAKER = "unknown"

# Sort keys for the turns in a conversation. Together they also uniquely identify a turn.
_TURN_SORT_KEYS = ("unnumbered", "turn", "speaker", "text_hash")
# Appending to an array copies it, so loss mask spans are accumulated in blocks of this many turns.
_MASK_BLOCK_SIZE = 256


@dataclass(frozen=True)
class ChatTemplate:
    """Turn format: ``opening``, role, ``name_label`` and name (users only), newline, text, ``closing``."""

    opening: str = "<|im_start|>"
    name_label: str = " name="
    closing: str = "<|im_end|>"
    separator: str = "\n"


def render_speaker_perspectives(
    turns: DataFrame,
    speaker_col: str = "role",
    system_speaker: str = "system",
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int | None = None,
    context_turns: int = CONTEXT_TURNS,
) -> DataFrame:
    """Render each conversation once per participant, with that speaker as the assistant and the others as named users.

    Returns ``conv_id``, ``part``, ``assistant`` (the participant), ``n_turns``, ``text`` and ``mask``. The loss mask
    lists the spans to train on as end-exclusive code point offsets: each assistant message and its closing marker.

    Turns are sorted by ``turn`` with nulls last; ties are broken by speaker and then by text hash. Exact duplicate
    rows count as one turn. Null text is treated as empty, a null speaker becomes ``unknown``, and rows with a null
    ``conv_id`` form one conversation. Template markers in a text or name are escaped with a zero-width space to
    prevent turn injection. System turns are context for every participant and produce no example on their own. Other
    columns are ignored, text is never truncated, and empty input produces no examples.

    Args:
        turns: one row per turn, with ``conv_id``, ``turn``, ``text`` and the speaker column.
        speaker_col: name of the speaker column.
        turns_per_part: if set, longer conversations are split into parts of this many turns, each rendered for its
            own speakers. By default the whole conversation is rendered as part 0 and must fit in one row.
        context_turns: number of preceding turns repeated at the start of each later part, along with the system turns
            of the first part. Repeated turns are excluded from the mask and ``n_turns``, so each is trained on once.
    """
    if (turns_per_part is not None and turns_per_part < 1) or context_turns < 0:
        raise ValueError(
            "turns_per_part must be positive, and context_turns not negative"
        )
    speaker = F.coalesce(F.col(speaker_col).cast("string"), F.lit(UNKNOWN_SPEAKER))
    sort_cols = (F.col("turn").isNull(), F.col("turn"), speaker, F.md5(text_or_empty()))
    key = F.struct(
        "conv_id",
        *(value.alias(name) for value, name in zip(sort_cols, _TURN_SORT_KEYS)),
    )
    keyed_turns = turns.select(
        key.alias("key"),
        _sanitize_template_markers(text_or_empty(), template).alias("text"),
    )

    if turns_per_part is None:
        part_turns = keyed_turns.withColumns(
            {"part": F.lit(0).cast("long"), "own": F.lit(True)}
        )
    else:
        part_turns = _explode_turns_by_part(
            keyed_turns,
            _compute_part_ranges(
                keyed_turns, system_speaker, turns_per_part, context_turns
            ),
        )
    turn_struct = F.struct(*(f"key.{name}" for name in _TURN_SORT_KEYS), "text", "own")
    conversations = (
        part_turns.groupBy("key.conv_id", "part")
        .agg(F.sort_array(F.collect_set(turn_struct)).alias("turns"))
        .withColumn("speakers", F.filter("turns", lambda turn: turn.own).speaker)
    )
    participants = F.array_remove(F.array_distinct("speakers"), system_speaker)
    perspectives = conversations.withColumn("assistant", F.explode(participants))
    rendered = perspectives.withColumn(
        "turns",
        F.transform("turns", lambda turn: _render_turn(turn, system_speaker, template)),
    )
    texts = F.transform("turns", lambda turn: F.concat(turn.header, turn.body))
    return rendered.select(
        "conv_id",
        "part",
        "assistant",
        F.size("speakers").cast("long").alias("n_turns"),
        F.array_join(texts, template.separator).alias("text"),
        _build_loss_mask(F.col("turns"), len(template.separator)).alias("mask"),
    )


def _explode_turns_by_part(keyed_turns: DataFrame, part_ranges: DataFrame) -> DataFrame:
    """Return one row per turn and ``part`` it appears in. ``own`` is false where the turn is repeated as context."""
    own_turns = (
        lookup_join(keyed_turns, part_ranges.drop("last_part"), "key")
        .fillna(0, ["part"])
        .withColumn("own", F.lit(True))
    )
    repeated_turns = (
        lookup_join(
            keyed_turns,
            part_ranges.filter(F.col("last_part") > F.col("part")),
            "key",
            "inner",
        )
        .distinct()
        .select(
            "key",
            "text",
            F.explode(F.sequence(F.col("part") + 1, "last_part")).alias("part"),
        )
    )
    return own_turns.unionByName(repeated_turns.withColumn("own", F.lit(False)))


def _compute_part_ranges(
    keyed_turns: DataFrame, system_speaker: str, turns_per_part: int, context_turns: int
) -> DataFrame:
    """Return the range from ``part`` (its own) to ``last_part`` for each turn that appears in a part after the first.

    Turns of long conversations are numbered in parallel, without their text. ``last_part`` may be past the end of the
    conversation; such parts have no speakers and are not rendered.
    """
    keys = keyed_turns.select(F.struct("key.conv_id").alias("dialogue"), "key")
    long_conversations = (
        keys.groupBy("dialogue").count().filter(F.col("count") > turns_per_part)
    )
    keys = lookup_join(
        keys, materialize(long_conversations, "long-dialogues"), "dialogue", "inner"
    ).distinct()
    numbered = add_exclusive_running_total(
        keys, ["dialogue"], ["key"], F.lit(1), "place"
    )
    part = F.floor(F.col("place") / turns_per_part)
    is_system_prompt = (part == 0) & (F.col("key.speaker") == system_speaker)
    last_index = F.when(is_system_prompt, F.col("count") - 1).otherwise(
        F.col("place") + context_turns
    )
    part_ranges = numbered.select(
        "key",
        part.alias("part"),
        F.floor(last_index / turns_per_part).alias("last_part"),
    )
    return materialize(part_ranges.filter(F.col("last_part") > 0), "parts")


def _sanitize_template_markers(text: Column, template: ChatTemplate) -> Column:
    for marker in filter(None, (template.opening, template.closing)):
        text = F.replace(text, F.lit(marker), F.lit(f"{marker[0]}\u200b{marker[1:]}"))
    return text


def _render_turn(turn: Column, system_speaker: str, template: ChatTemplate) -> Column:
    is_assistant = turn.speaker == F.col("assistant")
    name = _sanitize_template_markers(
        F.regexp_replace(turn.speaker, r"\s+", "_"), template
    )
    role = (
        F.when(is_assistant, "assistant")
        .when(turn.speaker == system_speaker, "system")
        .otherwise(F.concat(F.lit("user" + template.name_label), name))
    )
    return F.struct(
        F.concat(F.lit(template.opening), role, F.lit("\n")).alias("header"),
        F.concat(turn.text, F.lit(template.closing)).alias("body"),
        (is_assistant & turn.own).alias("trained"),
    )


def _build_loss_mask(rendered_turns: Column, separator_length: int) -> Column:
    empty_spans = F.array().cast("array<struct<start: long, end: long>>")
    last_index = F.size(rendered_turns) - 1

    def accumulate_turn(acc: Column, index: Column) -> Column:
        turn = F.get(rendered_turns, index)
        start = acc.position + F.length(turn.header)
        end = start + F.length(turn.body)
        extended_spans = F.array_append(
            acc.spans, F.struct(start.alias("start"), end.alias("end"))
        )
        spans = F.when(turn.trained, extended_spans).otherwise(acc.spans)
        return F.struct(
            (end + separator_length).alias("position"), spans.alias("spans")
        )

    def accumulate_block(acc: Column, block_start: Column) -> Column:
        return F.aggregate(
            F.sequence(
                block_start, F.least(block_start + _MASK_BLOCK_SIZE - 1, last_index)
            ),
            F.struct(acc.position.alias("position"), empty_spans.alias("spans")),
            accumulate_turn,
            lambda block: F.struct(
                block.position.alias("position"),
                F.array_append(acc.blocks, block.spans).alias("blocks"),
            ),
        )

    initial_value = F.struct(
        F.lit(0).cast("long").alias("position"), F.array(empty_spans).alias("blocks")
    )
    block_starts = F.sequence(F.lit(0), last_index, F.lit(_MASK_BLOCK_SIZE))
    return F.aggregate(
        block_starts, initial_value, accumulate_block, lambda acc: F.flatten(acc.blocks)
    )
