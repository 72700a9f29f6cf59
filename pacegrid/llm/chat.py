"""Format conversations as training texts with loss masks, using vectorized Arrow operations.

Each turn has five segments: a start marker, the role, a separator, the text and an end marker.
Offsets are computed from the segment lengths for a whole batch of conversations, and each segment
type is scattered into one preallocated Arrow buffer in a single step, with no per-turn loop.

Every marker begins with ``<|``. Roles and texts are escaped by inserting a backslash after any
``<`` followed by ``|`` or a backslash, which prevents marker injection and is reversible.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pacegrid.llm.columns import text_or_empty
from pacegrid.llm.tasks import (
    limit_arrow_batch_size,
    lengths_to_offsets,
    expand_ranges,
    strings_to_buffers,
    strings_from_buffers,
    build_struct_array,
)
from pacegrid.operators.ordering import number_rows
from pacegrid.operators.relational import null_safe_join
from pacegrid.storage import materialize

_FORMATTED_SCHEMA = (
    "struct<text: string, loss_spans: array<struct<start: int, end: int>>>"
)
_ROLE_NEWLINE_ESCAPE = "<\\n"


@dataclass(frozen=True)
class ChatTemplate:
    """The markers that delimit a turn, and the role whose texts are included in the loss."""

    turn_start: str = "<|im_start|>"
    role_end: str = "\n"
    turn_end: str = "<|im_end|>\n"
    trained_role: str = "assistant"

    def __post_init__(self):
        has_valid_markers = self.turn_start.startswith(
            "<|"
        ) and self.turn_end.startswith("<|")
        if not has_valid_markers or not self.role_end.startswith(("<|", "\n")):
            raise ValueError(
                "Markers must begin with <|; a role may also end with a line break"
            )


def _escape(strings: pa.Array) -> pa.Array:
    return pc.replace_substring(
        pc.replace_substring(strings, "<\\", "<\\\\"), "<|", "<\\|"
    )


def unescape(text: Column) -> Column:
    """Reverse the escaping applied to a turn's text during formatting."""
    return F.replace(text, F.lit("<\\"), F.lit("<"))


def _render_conversations(conversations: pa.Array, template: ChatTemplate) -> pa.Array:
    turns = conversations.flatten()
    roles = turns.field("role")
    segments = [
        pa.repeat(template.turn_start, len(turns)),
        pc.replace_substring(_escape(roles), "\n", _ROLE_NEWLINE_ESCAPE),
        pa.repeat(template.role_end, len(turns)),
        _escape(turns.field("text")),
        pa.repeat(template.turn_end, len(turns)),
    ]
    stride = len(segments)
    byte_lengths = np.column_stack([pc.binary_length(segment) for segment in segments])
    byte_offsets = lengths_to_offsets(byte_lengths.ravel())
    buffer = pa.allocate_buffer(byte_offsets[-1])
    output = np.frombuffer(buffer, np.uint8)
    for i, segment in enumerate(segments):
        output[expand_ranges(byte_offsets[i:-1:stride], byte_lengths[:, i])] = (
            strings_to_buffers(segment)[0]
        )

    turn_counts = pc.list_value_length(conversations).to_numpy()
    turn_offsets = lengths_to_offsets(turn_counts)
    char_offsets = lengths_to_offsets(
        np.column_stack([pc.utf8_length(segment) for segment in segments]).ravel()
    )
    base_offsets = np.repeat(char_offsets[turn_offsets[:-1] * stride], turn_counts)
    loss_mask = pc.equal(roles, template.trained_role).to_numpy(zero_copy_only=False)
    start, end = (
        (char_offsets[i::stride] - base_offsets)[loss_mask].astype(np.int32)
        for i in (3, 4)
    )
    span_offsets = lengths_to_offsets(loss_mask)[turn_offsets].astype(np.int32)
    return build_struct_array(
        text=strings_from_buffers(buffer, byte_offsets[turn_offsets * stride]),
        loss_spans=pa.ListArray.from_arrays(
            span_offsets, build_struct_array(start=start, end=end)
        ),
    )


def _chunk_conversations(
    turns_df: DataFrame, sort_columns: list[str], max_turns: int, max_bytes: int
) -> DataFrame:
    """Add the chunk index ``part`` and count ``parts``, ranking only oversized conversations."""
    turn_bytes = F.octet_length("role") + F.octet_length("text")
    turn_limit = F.when(
        F.sum(turn_bytes) > max_bytes, F.floor(max_bytes / F.max(turn_bytes))
    )
    chunk_size = F.greatest(F.least(turn_limit, F.lit(max_turns)), F.lit(1))
    chunk_aggs = chunk_size.alias("per_part"), F.ceil(F.count("*") / chunk_size).alias(
        "parts"
    )
    oversized_df = materialize(
        turns_df.groupBy("id").agg(*chunk_aggs).filter(F.col("parts") > 1)
    )
    unchunked_df = null_safe_join(turns_df, oversized_df, ["id"], "left_anti")
    unchunked_df = unchunked_df.withColumns(
        {"part": F.lit(0).cast("long"), "parts": F.lit(1).cast("long")}
    )
    if oversized_df.isEmpty():
        return unchunked_df
    # Duplicate rows are interchangeable, and any tiebreaker lets a large group of them be split.
    keyed_df = null_safe_join(turns_df, oversized_df, ["id"]).withColumn(
        "copy", F.monotonically_increasing_id()
    )
    numbered_df = number_rows(
        materialize(keyed_df), ["id", *sort_columns, "copy"], place=["id"]
    )
    chunked_df = numbered_df.withColumn(
        "part", F.floor((F.col("place") - 1) / F.col("per_part"))
    )
    return unchunked_df.unionByName(chunked_df.select(unchunked_df.columns))


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    max_turns: int = 1024,
    max_bytes: int = 2**22,
    id_column: str = "conv_id",
) -> DataFrame:
    """Format rows with an id, ``turn``, ``role`` and ``text`` as one text per conversation.

    Returns the id, the formatted ``text`` and its ``loss_spans``: the code point ranges of the
    trained role's texts, excluding markers. A conversation that exceeds ``max_turns`` turns, or
    ``max_bytes`` of roles and texts, is split into chunks within both limits, one per row. ``part``
    is the chunk index and ``parts`` the chunk count; concatenating the chunks gives the full text.
    A single turn is never split.

    Turns are ordered by ``turn`` (nulls last), then by role and text; duplicate rows are kept as
    separate turns. Null roles and texts become empty strings, and texts are never truncated. Rows
    with a null id form one conversation. Other columns are ignored; empty input gives empty output.
    """
    limit_arrow_batch_size(turns_df.sparkSession)
    sort_columns = ["unnumbered", "turn", "role", "text"]
    sort_exprs = (
        F.col("turn").isNull(),
        "turn",
        text_or_empty("role"),
        text_or_empty("text"),
    )
    normalized_df = turns_df.select(id_column, *sort_exprs).toDF("id", *sort_columns)
    chunked_df = _chunk_conversations(normalized_df, sort_columns, max_turns, max_bytes)
    sorted_turns = F.sort_array(F.collect_list(F.struct(*sort_columns))).alias("turns")
    render_udf = F.arrow_udf(
        lambda batch: _render_conversations(batch, template), _FORMATTED_SCHEMA
    )
    grouped_df = chunked_df.groupBy("id", "part", "parts").agg(sorted_turns)
    formatted_df = grouped_df.withColumn("out", render_udf("turns"))
    return formatted_df.select(F.col("id").alias(id_column), "part", "parts", "out.*")


def parse_turns(text: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """Parse a formatted text back into the original ``role`` and ``text`` of each turn."""

    def split_on_marker(value: Column, marker: str, limit: int = -1) -> Column:
        return F.split(value, rf"\Q{marker}\E", limit)

    def parse_turn(turn: Column) -> Column:
        fields = split_on_marker(
            F.left(turn, F.length(turn) - len(template.turn_end)), template.role_end, 2
        )
        role = F.replace(fields[0], F.lit(_ROLE_NEWLINE_ESCAPE), F.lit("\n"))
        return F.struct(unescape(role).alias("role"), unescape(fields[1]).alias("text"))

    return F.transform(
        F.filter(split_on_marker(text, template.turn_start), lambda _, i: i > 0),
        parse_turn,
    )


def extract_loss_texts(text: Column, loss_spans: Column) -> Column:
    """Return the unescaped text of each loss span, in order."""
    return F.transform(
        loss_spans,
        lambda span: unescape(
            F.substring(text, span["start"] + 1, span["end"] - span["start"])
        ),
    )
