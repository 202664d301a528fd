"""Formats conversations for training with a loss mask, and parses them back into turns.

Each turn has five segments: three template delimiters, the role and the text. All lengths are known
up front, so a cumulative sum gives the offset of every segment in a batch of conversations. The five
columns are then scattered into a single Arrow buffer that backs the result without another copy.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barspark.functions.columns import named_columns
from barspark.llm.batches import SLICE_BYTES, result_schema, expand_passthrough_columns
from barspark.llm.inputs import CLEAN_TEXT_SQL
from barspark.llm.ragged import (
    binary_array,
    iter_bounded_slices,
    list_array,
    lengths_to_offsets,
    ranges,
    string_bytes,
    struct_array,
)
from barspark.operators.lookup import with_join_hint
from barspark.session import checkpoint_narrow, with_unique_id

TURNS_PER_PART = 1024

_OUTPUTS = {
    "formatted": "string",
    "loss_spans": "array<struct<start: bigint, end: bigint>>",
}


@dataclass(frozen=True)
class ChatTemplate:
    """A template that renders each turn as ``turn_start``, role, ``role_end``, text, ``turn_end``.

    The control strings are these delimiters, stripped of whitespace, and the ``reserved`` strings. A control
    string inside a role or text is escaped with a backslash after its first character, and existing
    backslashes are doubled. This prevents a text from injecting another turn and keeps escaping reversible.
    """

    turn_start: str = "<|"
    role_end: str = "|>\n"
    turn_end: str = "</s>\n"
    reserved: tuple[str, ...] = ("<s>", "[INST]", "[/INST]")

    def __post_init__(self) -> None:
        if any(len(control) < 2 or "\\" in control for control in self.controls):
            raise ValueError(
                "a control string needs two characters, and cannot hold a backslash"
            )
        for delimiter in self.role_end, self.turn_end:
            if any(
                delimiter.endswith(delimiter[:length])
                for length in range(1, len(delimiter))
            ):
                raise ValueError(
                    f"{delimiter!r} ends as it begins, so the end of a text could be taken for its start"
                )

    @property
    def controls(self) -> list[str]:
        return [
            control.strip()
            for control in (
                self.turn_start,
                self.role_end,
                self.turn_end,
                *self.reserved,
            )
        ]

    def escape(self, text: Column) -> Column:
        control_patterns = (
            f"{re.escape(control[0])}(?={re.escape(control[1:])})"
            for control in self.controls
        )
        return F.regexp_replace(text, "|".join([r"\\", *control_patterns]), r"$0\\")

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    trained_roles: Sequence[str] = ("assistant",),
    train_turn_end: bool = False,
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render conversation turns as training text with loss spans.

    Takes ``conv_id``, ``turn``, ``role`` and ``text``; returns ``conv_id``, ``part``, ``formatted`` and ``loss_spans``.

    Each conversation produces one row unless it has more than ``turns_per_part`` turns, regardless of how
    they are numbered. Longer ones are split into independently rendered parts, to be concatenated in
    ascending ``part`` order. ``loss_spans`` holds the code point offsets of the text of each turn whose role
    is in ``trained_roles``, including the closing delimiter if ``train_turn_end`` is set.

    A null role or text is treated as empty. Duplicate rows are kept as separate turns. Ties on turn number
    are broken by role and then text, and null turn numbers sort first. Rows with a null ``conv_id`` form one
    conversation. Other columns are ignored, and empty input produces no rows.
    """
    cleaned_turns = turns.selectExpr(
        "conv_id",
        "turn",
        "make_valid_utf8(coalesce(role, '')) AS role",
        f"{CLEAN_TEXT_SQL} AS text",
    )
    grouped = (
        _assign_parts(cleaned_turns, turns_per_part)
        .groupBy("conv_id", "part")
        .agg(
            *named_columns(
                turns="sort_array(collect_list(struct(turn, role, text)))",
                size="sum(octet_length(text))",
            )
        )
    )

    def prepare_turn(turn: Column) -> Column:
        escaped = (template.escape(turn[name]).alias(name) for name in ("role", "text"))
        return F.struct(*escaped, turn["role"].isin(*trained_roles).alias("trained"))

    def render_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_bounded_slices(batch["size"].to_numpy(), SLICE_BYTES):
                columns = _render_conversations(
                    batch["turns"][row_slice], template, train_turn_end
                )
                yield pa.record_batch(
                    {"carried": batch["carried"][row_slice], **columns}
                )

    parts = grouped.select(
        F.struct("conv_id", "part").alias("carried"),
        F.transform("turns", prepare_turn).alias("turns"),
        "size",
    )
    return expand_passthrough_columns(
        parts.mapInArrow(render_batches, result_schema(parts, _OUTPUTS))
    )


def read_conversations(
    formatted: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse ``formatted`` and ``loss_spans``, adding ``turns`` (role and text) and ``loss_texts`` columns."""
    turn_start, role_end, turn_end = map(
        re.escape, (template.turn_start, template.role_end, template.turn_end)
    )
    pattern = F.lit(f"(?s){turn_start}(.*?){role_end}(.*?){turn_end}")
    roles, texts = (
        F.regexp_extract_all("formatted", pattern, group) for group in (1, 2)
    )

    def unescape_turn(role: Column, text: Column) -> Column:
        return F.struct(
            template.unescape(role).alias("role"), template.unescape(text).alias("text")
        )

    def extract_span_text(span: Column) -> Column:
        return template.unescape(
            F.col("formatted").substr(span["start"] + 1, span["end"] - span["start"])
        )

    parsed_columns = {
        "turns": F.zip_with(roles, texts, unescape_turn),
        "loss_texts": F.transform("loss_spans", extract_span_text),
    }
    return formatted.withColumns(parsed_columns)


def _assign_parts(rows: DataFrame, turns_per_part: int) -> DataFrame:
    """Add a ``part`` column to each turn. Long conversations are globally sorted and split by position."""
    rows = rows.selectExpr("*", "struct(conv_id) AS key")
    long_conv_keys = checkpoint_narrow(
        rows.groupBy("key").count().where(f"count > {turns_per_part}").select("key")
    )
    if not (num_long_convs := long_conv_keys.count()):
        return rows.selectExpr("*", "0L AS part")
    short_convs, long_convs = (
        rows.join(with_join_hint(long_conv_keys, num_long_convs), "key", how)
        for how in ("left_anti", "left_semi")
    )
    # Break ties by source partition id so that duplicate rows are also spread across tasks.
    sorted_turns = long_convs.withColumn("origin", F.spark_partition_id()).orderBy(
        "conv_id", "turn", "role", "text", "origin"
    )
    split_convs = with_unique_id(sorted_turns, "place").selectExpr(
        "* EXCEPT (origin, place)", f"place DIV {turns_per_part} AS part"
    )
    return short_convs.selectExpr("*", "0L AS part").unionByName(split_convs)


def _render_conversations(
    conversations: pa.Array, template: ChatTemplate, train_turn_end: bool
) -> dict[str, pa.Array]:
    roles, texts, is_trained = conversations.flatten().flatten()
    turn_offsets = lengths_to_offsets(conversations.value_lengths().to_numpy())
    delimiters = template.turn_start, template.role_end, template.turn_end
    turn_start, role_end, turn_end = (
        pa.repeat(delimiter, len(roles)) for delimiter in delimiters
    )
    segments = [turn_start, roles, role_end, texts, turn_end]
    text_index, num_segments = 3, len(segments)

    byte_lengths = np.column_stack([pc.binary_length(column) for column in segments])
    byte_offsets = lengths_to_offsets(byte_lengths.ravel())
    output = np.frombuffer(pa.allocate_buffer(byte_offsets[-1]), np.uint8)
    for i, column in enumerate(segments):
        output[ranges(byte_offsets[i:-1:num_segments], byte_lengths[:, i])] = (
            string_bytes(column)[0]
        )

    char_offsets = lengths_to_offsets(
        np.column_stack([pc.utf8_length(column) for column in segments]).ravel()
    )
    trained_turn_indices = np.flatnonzero(is_trained)
    span_offsets = np.searchsorted(trained_turn_indices, turn_offsets)
    conv_starts = np.repeat(
        char_offsets[turn_offsets[:-1] * num_segments], np.diff(span_offsets)
    )
    text_segments = trained_turn_indices * num_segments + text_index
    spans = struct_array(
        start=char_offsets[text_segments] - conv_starts,
        end=char_offsets[text_segments + 1 + train_turn_end] - conv_starts,
    )
    return {
        "formatted": binary_array(
            output, byte_offsets[turn_offsets * num_segments]
        ).view(pa.string()),
        "loss_spans": list_array(spans, span_offsets),
    }
