"""Format conversations as training text with a loss mask, using vectorized byte operations.

A turn has five segments: the opening marker, the role, the separator, the text and the closing marker. Their lengths
determine each segment's offset in a preallocated buffer, which is filled with one scatter per segment type.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from topicloom.llm import ragged
from topicloom.llm.frames import SLICE_BYTES
from topicloom.operators.batches import Columns, map_batches

_PIECE_KEY_COLUMNS = ("conv_id", "part", "piece", "whole")


@dataclass(frozen=True)
class ChatTemplate:
    """Markers that delimit turns. Backslashes and markers in a role or text are escaped as a backslash and a digit.

    Escaping ensures that no text can open or close a turn and that ``parse`` round-trips exactly. The separator is
    escaped only in roles.
    """

    opening: str = "### "
    separator: str = ":\n"
    closing: str = "</turn>\n"

    def __post_init__(self):
        markers = self._escaped_strings[1:]
        if not all(markers) or re.search(r"[\\0-3]", "".join(markers)):
            raise ValueError(
                "markers must not be blank or hold a backslash or the digits 0 to 3"
            )
        for marker in (self.separator, self.closing):
            if any(
                marker.startswith(marker[offset:]) for offset in range(1, len(marker))
            ):
                raise ValueError(
                    f"{marker!r} overlaps itself, so the end of a text could be taken for its start"
                )

    @property
    def _escaped_strings(self) -> tuple[str, ...]:
        return "\\", self.opening.strip(), self.closing.strip(), self.separator

    def escape(self, texts: pa.Array, as_role: bool = False) -> pa.Array:
        for digit, string in enumerate(
            self._escaped_strings[: None if as_role else -1]
        ):
            texts = pc.replace_substring(texts, string, f"\\{digit}")
        return texts

    def unescape(self, text: str) -> str:
        return re.sub(
            r"\\([0-3])", lambda match: self._escaped_strings[int(match[1])], text
        )

    def parse(self, formatted: str) -> list[tuple[str, str]]:
        """Parse a formatted conversation into one ``(role, text)`` pair per turn."""
        turns = (
            turn[len(self.opening) :].partition(self.separator)
            for turn in formatted.split(self.closing)[:-1]
        )
        return [(self.unescape(role), self.unescape(text)) for role, _, text in turns]


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    loss_roles: Sequence[str] = ("assistant",),
    turns_per_part: int = 1024,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text`` as training text; other columns are ignored.

    Returns ``conv_id``, ``part``, ``piece``, ``whole``, ``n_turns``, the ``formatted`` text and its ``loss_spans``:
    the half-open UTF-8 byte range of each text whose role is in ``loss_roles``. Each range of ``turns_per_part`` turn
    numbers forms a part, so very long conversations are distributed across tasks. If duplicate or null turn numbers
    give a part more rows than that, it is split into pieces of that size. Concatenating the rows by part and piece
    yields the full conversation. ``whole`` flags the common case: a conversation that is just piece 0 of part 0.

    Null roles and texts are treated as empty strings. Rows are ordered by turn, role and text; duplicates are kept.
    Rows with a null turn come last, in the null part. Rows with a null ``conv_id`` form one conversation.
    """
    if turns_per_part < 1:
        raise ValueError("turns_per_part must be positive")
    grouped = _group_turns(turns, turns_per_part)

    def format_batches(batches):
        for batch in batches:
            rows_per_slice = max(1, len(batch) * SLICE_BYTES // batch.nbytes)
            for start in range(0, len(batch), rows_per_slice):
                yield _format_parts(
                    batch.slice(start, rows_per_slice), template, loss_roles
                )

    added_schema = StructType.fromDDL(
        f"n_turns long, formatted string, loss_spans {ragged.SPANS_TYPE}"
    )
    return map_batches(
        grouped,
        format_batches,
        StructType(
            [*(grouped.schema[name] for name in _PIECE_KEY_COLUMNS), *added_schema]
        ),
    )


def _group_turns(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Group by ``_PIECE_KEY_COLUMNS`` and collect each piece's sorted ``turns``. The texts are shuffled only once."""
    role, text = (
        F.coalesce(F.col(name), F.lit("")).alias(name) for name in ("role", "text")
    )
    part = F.expr(f"turn div {turns_per_part}")
    turn_rows = turns.select(
        "conv_id", part.alias("part"), F.struct("turn", role, text).alias("said")
    )
    # A sentinel row (null `said`) in part 0 flags conversations that have other parts. Finding these reads no text.
    sentinel_rows = (
        turn_rows.where("NOT part <=> 0").selectExpr("conv_id", "0L AS part").distinct()
    )

    ordered_window = Window.partitionBy("conv_id", "part").orderBy(
        F.asc_nulls_last("said")
    )
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_only_part = F.col("part").eqNullSafe(0) & F.every(F.isnotnull("said")).over(
        full_window
    )
    with_pieces = turn_rows.unionByName(sentinel_rows, allowMissingColumns=True).select(
        "*",
        F.floor((F.row_number().over(ordered_window) - 1) / turns_per_part).alias(
            "piece"
        ),
        (is_only_part & (F.count("*").over(full_window) <= turns_per_part)).alias(
            "whole"
        ),
    )
    return (
        with_pieces.where("said IS NOT NULL")
        .groupBy(*_PIECE_KEY_COLUMNS)
        .agg(F.sort_array(F.collect_list("said")).alias("turns"))
    )


def _format_parts(
    parts: pa.RecordBatch, template: ChatTemplate, loss_roles: Sequence[str]
) -> Columns:
    turn_counts = parts["turns"].value_lengths().to_numpy()
    _, roles, texts = parts["turns"].flatten().flatten()
    segments = (
        pa.repeat(template.opening, len(roles)),
        template.escape(roles, as_role=True),
        pa.repeat(template.separator, len(roles)),
        template.escape(texts),
        pa.repeat(template.closing, len(roles)),
    )
    segment_bytes, segment_bounds = zip(*map(ragged.bytes_of, segments))
    lengths = np.diff(segment_bounds).T
    offsets = ragged.lengths_to_bounds(lengths.ravel())
    starts = offsets[:-1].reshape(lengths.shape)

    buffer = pa.allocate_buffer(int(offsets[-1]))
    output = np.frombuffer(buffer, np.uint8)
    for segment_idx, data in enumerate(segment_bytes):
        output[
            ragged.concat_ranges(starts[:, segment_idx], lengths[:, segment_idx])
        ] = data

    part_bounds = offsets[ragged.lengths_to_bounds(turn_counts) * len(segments)]
    loss_turns = pc.indices_nonzero(
        pc.is_in(roles, pa.array(loss_roles, roles.type))
    ).to_numpy()
    rows = ragged.row_indices(turn_counts)[loss_turns]
    text_starts, text_stops = starts[loss_turns, -2:].T - part_bounds[rows]
    return {
        **{name: parts[name] for name in _PIECE_KEY_COLUMNS},
        "n_turns": turn_counts,
        "formatted": ragged.binary_array(output, part_bounds).view(pa.large_string()),
        "loss_spans": ragged.struct_lists(
            len(parts), rows, start=text_starts, stop=text_stops
        ),
    }
