"""Format conversations as training text with a loss mask, and parse that text back into turns."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched, groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    col,
    collect_list,
    expr,
    regexp_replace,
    row_number,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marketlake.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    iter_text_slices,
    from_utf8_buffers,
    to_utf8_buffers,
)
from marketlake.llm.frames import to_list_array, to_struct_array
from marketlake.operators.joins import lookup_join

_DIGEST_SCHEMA = "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"


@dataclass(frozen=True)
class ChatTemplate:
    """The turn format: `opening`, role, `divider`, text, `closing`. Loss is computed on the texts of `loss_roles`.

    Roles and texts are escaped by doubling backslashes and inserting one after each marker's first character, so
    text cannot inject a fake turn. This requires all markers to start with the same character, which must not
    appear anywhere else in them.
    """

    opening: str = "<turn>"
    divider: str = "<text>"
    closing: str = "</turn>\n"
    loss_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self):
        first_char = self.opening[:1]
        for marker in self.markers:
            prefix_conflicts = (
                sum(other.startswith(marker) for other in self.markers) - 1
            )
            if (
                len(marker) < 2
                or marker.rfind(first_char) != 0
                or "\\" in marker
                or prefix_conflicts
            ):
                raise ValueError(
                    f"The marker {marker!r} could not be told from text or from another marker"
                )

    @property
    def markers(self) -> list[str]:
        """The control strings, with trailing whitespace stripped."""
        return [
            marker.rstrip() for marker in (self.opening, self.divider, self.closing)
        ]

    def escape(self, texts: pa.Array) -> pa.Array:
        """Escape backslashes and template markers in each text."""
        texts = pc.replace_substring(texts, "\\", "\\\\")
        for marker in self.markers:
            texts = pc.replace_substring(texts, marker, f"{marker[0]}\\{marker[1:]}")
        return texts


def format_chats(
    turns_df: DataFrame, template: ChatTemplate = ChatTemplate(), part_turns: int = 256
) -> DataFrame:
    """Render each `conv_id` as `formatted` text, with `loss_spans` as [`start`, `end`) code point ranges.

    `turns_df` has `conv_id`, `turn`, `role` and `text`. To limit skew, conversations are split by turn number into
    rows of at most `part_turns` turns; concatenating them in `part` order gives the full text.
    `is_whole` is true when a conversation has only one row.

    A null role or text is treated as empty. Null turn numbers sort last, ties are broken by role and text, and
    duplicates are kept. Turns with a null `conv_id` form one conversation. Other columns are ignored.
    """
    block_sql = f"struct(bigint(conv_id) AS conv_id, nvl(turn DIV {part_turns}, {2**63 - 1}) AS number) AS block"
    sanitized_columns = (
        f"make_valid_utf8(nvl(string({name}), '')) AS {name}"
        for name in ("role", "text")
    )
    sanitized_df = turns_df.selectExpr(block_sql, "turn", *sanitized_columns)
    block_window = Window.partitionBy("block").orderBy(
        col("turn").asc_nulls_last(), "role", "text"
    )
    render_udf = arrow_udf(
        lambda parts: _render_turns(parts, template),
        "formatted string, loss_spans array<struct<start: int, end: int>>",
    )
    return (
        sanitized_df.withColumn("place", row_number().over(block_window) - 1)
        .join(_get_long_conversation_blocks(sanitized_df, part_turns), "block", "left")
        .groupBy("block", expr(f"place DIV {part_turns} AS overflow"), "is_long")
        .agg(sort_array(collect_list(struct("place", "role", "text"))).alias("turns"))
        .withColumn("assembled", render_udf("turns"))
        .selectExpr(
            "block.conv_id",
            "(block.number, overflow) AS part",
            "is_long IS NULL AS is_whole",
            "assembled.*",
        )
    )


def parse_chats(
    formatted_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Add the `turns` parsed from each formatted text and the `loss_text` covered by its spans, both unescaped."""

    def unescape(text: Column) -> Column:
        return regexp_replace(text, r"(?s)\\(.)", "$1")

    def parse_turn(raw_turn: Column) -> Column:
        body = substring_index(raw_turn, template.closing, 1)
        role, text = (
            unescape(substring_index(body, template.divider, side)) for side in (1, -1)
        )
        return struct(role.alias("role"), text.alias("text"))

    text = col("formatted")
    raw_turns = F.filter(
        split(text, rf"\Q{template.opening}\E"), lambda _, index: index > 0
    )
    span_texts = transform(
        "loss_spans",
        lambda span: text.substr(span["start"] + 1, span["end"] - span["start"]),
    )
    return formatted_df.withColumns(
        {
            "turns": transform(raw_turns, parse_turn),
            "loss_text": unescape(array_join(span_texts, "")),
        }
    )


def chat_digests(
    formatted_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute counts and SHA-256 digests of each formatted conversation, for reconciliation with its source.

    `turns_sha256` covers each turn's role and text, both newline-terminated. Single-part conversations are hashed
    without a shuffle. Partial digests cannot be merged, so each multi-part conversation is streamed through a
    single task, one part at a time.
    """
    schema = to_arrow_schema(StructType.fromDDL(_DIGEST_SCHEMA))

    def iter_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        parts = (part for batch in batches for part in batch.to_pylist())
        for conv_id, conv_parts in groupby(parts, key=lambda part: part["conv_id"]):
            turns_hash = hashlib.sha256()
            loss_hash = hashlib.sha256()
            n_turns = 0
            loss_chars = 0
            formatted_chars = 0
            for part in conv_parts:
                turns_hash.update(part["spoken"].encode())
                loss_hash.update(part["loss_text"].encode())
                n_turns += part["n_turns"]
                loss_chars += len(part["loss_text"])
                formatted_chars += part["chars"]
            yield conv_id, n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), formatted_chars

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batched(iter_digests(batches), 10_000):
            yield pa.record_batch(list(zip(*rows)), schema=schema)

    def parse_parts(parts_df: DataFrame) -> DataFrame:
        return parse_chats(parts_df, template).selectExpr(
            "conv_id",
            "bigint(size(turns)) AS n_turns",
            r"array_join(transform(turns, turn -> concat(turn.role, '\n', turn.text, '\n')), '') AS spoken",
            "loss_text",
            "bigint(length(formatted)) AS chars",
        )

    multi_part_df = (
        formatted_df.where("NOT is_whole")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    single_part_digests_df = parse_parts(formatted_df.where("is_whole")).selectExpr(
        "conv_id",
        "n_turns",
        "sha2(spoken, 256)",
        "bigint(length(loss_text))",
        "sha2(loss_text, 256)",
        "chars",
    )
    return (
        parse_parts(multi_part_df)
        .mapInArrow(digest_partition, _DIGEST_SCHEMA)
        .union(single_part_digests_df)
    )


def _get_long_conversation_blocks(turns_df: DataFrame, part_turns: int) -> DataFrame:
    """Return each `block` of the multi-part conversations, without reading the text column."""
    blocks_df = (
        turns_df.groupBy("block")
        .count()
        .withColumn("conversation", struct("block.conv_id"))
    )
    is_long = expr(f"count(*) > 1 OR max(count) > {part_turns} AS is_long")
    long_conversations_df = (
        blocks_df.groupBy("conversation").agg(is_long).where("is_long")
    )
    return lookup_join(
        blocks_df, long_conversations_df, ["conversation"], "inner"
    ).select("block", "is_long")


def _render_turns(parts: pa.ListArray, template: ChatTemplate) -> pa.Array:
    """Render each part's text and loss spans, scattering the five segments of every turn into one byte buffer."""
    turns = parts.flatten()
    turn_bounds = lengths_to_offsets(parts.value_lengths().to_numpy())
    segments = [
        pa.repeat(template.opening, len(turns)),
        template.escape(turns.field("role")),
        pa.repeat(template.divider, len(turns)),
        template.escape(turns.field("text")),
        pa.repeat(template.closing, len(turns)),
    ]
    byte_offsets, char_offsets = (
        lengths_to_offsets(
            np.column_stack([length_fn(segment).to_numpy() for segment in segments])
        )
        for length_fn in (pc.binary_length, pc.utf8_length)
    )

    buffer = pa.allocate_buffer(byte_offsets[-1])
    output = np.frombuffer(buffer, np.uint8)
    for index, segment in enumerate(segments):
        target_offsets = byte_offsets[index : -1 : len(segments)]
        for row_slice in iter_text_slices(segment):
            data, offsets = to_utf8_buffers(segment[row_slice])
            output[concat_ranges(target_offsets[row_slice], np.diff(offsets))] = data

    part_bounds = turn_bounds * len(segments)
    loss_turn_indices = np.flatnonzero(
        pc.is_in(turns.field("role"), pa.array(template.loss_roles, pa.string()))
    )
    span_counts = np.diff(np.searchsorted(loss_turn_indices, turn_bounds))
    text_segments = loss_turn_indices * len(segments) + 3
    part_starts = np.repeat(char_offsets[part_bounds[:-1]], span_counts)
    start, end = (
        np.int32(char_offsets[segment] - part_starts)
        for segment in (text_segments, text_segments + 1)
    )
    return to_struct_array(
        formatted=from_utf8_buffers(buffer, byte_offsets[part_bounds]).cast(
            pa.string()
        ),
        loss_spans=to_list_array(to_struct_array(start=start, end=end), span_counts),
    )
