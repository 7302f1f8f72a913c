"""Pack examples into training sequences, treated as a vector bin packing problem with three constraints.

Each sequence has a limit on tokens, segments and loss tokens (tokens that contribute to the loss). The dot-product
heuristic (Panigrahy et al., 2011) fills one sequence at a time, choosing the piece whose demand vector best matches
the remaining capacity. Pieces are hash-partitioned into fixed-size groups that are packed independently, so the
result does not depend on input partitioning and no source can cause task skew. The exception is heavily
duplicated pieces, which are distributed by their position in the input instead.

The steps are ``tokens.tokenize``, ``split_into_pieces``, ``pack_pieces`` and ``assemble_sequences``.
"""

from __future__ import annotations

import math
from dataclasses import astuple, dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from topicloom.llm import ragged
from topicloom.llm.frames import map_groups, set_aside, materialize
from topicloom.llm.tokens import ID_TYPE
from topicloom.operators.batches import batch_to_columns
from topicloom.session import get_fixed_shuffle_partitions

# Up to this many pieces with the same id, start and size go to the same group. More frequent keys are salted.
MAX_REPEATS = 64

_PIECE_KEY = ("doc_id", "start", "length", "loss_tokens")
_GROUPS_PER_TASK = 64
# Number of low bits in a sequence id that hold its index within the group. The high bits hold the group id.
_SEQUENCE_BITS = 32


@dataclass(frozen=True)
class SequenceLimits:
    """Maximum number of tokens, segments and loss tokens per sequence."""

    tokens: int = 2048
    segments: int = 256
    loss_tokens: int = 2048

    def __post_init__(self):
        if min(astuple(self)) < 1:
            raise ValueError("all limits must be positive")


def split_into_pieces(
    examples: DataFrame,
    limits: SequenceLimits = SequenceLimits(),
    prompt_column: str | None = None,
) -> DataFrame:
    """Split ``ids`` into pieces, only where an example would not fit in an empty sequence.

    ``prompt_column`` holds the number of leading tokens excluded from the loss (null means 0). Returns ``doc_id``,
    ``start``, ``length``, ``loss_tokens`` (counted from the end of the piece), ``doc_tokens`` and ``ids``. Every input
    token belongs to exactly one piece, so null or empty ``ids`` produce no rows. Other columns are ignored.
    """
    num_tokens = (F.octet_length("ids") / ID_TYPE.itemsize).cast("long")
    prompt_length = (
        F.least(F.greatest(F.col(prompt_column), F.lit(0)), num_tokens)
        if prompt_column
        else F.lit(0).cast("long")
    )
    df = examples.select(
        F.col("doc_id").cast("long"),
        "ids",
        num_tokens.alias("doc_tokens"),
        prompt_length.alias("prompt"),
    )

    # Prompt-only pieces use the full token limit. From the piece where the prompt ends, the loss limit also applies.
    max_tokens = limits.tokens
    max_loss_tokens = min(limits.tokens, limits.loss_tokens)
    post_prompt_start = f"least(prompt - prompt % {max_tokens} + {max_tokens}, prompt + {max_loss_tokens})"
    starts = f"sequence(0, prompt, {max_tokens}) || sequence({post_prompt_start}, greatest({post_prompt_start}, doc_tokens), {max_loss_tokens})"
    pieces = df.withColumn("start", F.explode_outer(F.expr(starts))).where(
        "start < doc_tokens"
    )
    length = f"least(doc_tokens, start + {max_tokens}, greatest(start, prompt) + {max_loss_tokens}) - start"
    return pieces.withColumn("length", F.expr(length)).selectExpr(
        "doc_id",
        "start",
        "length",
        "greatest(start + length - greatest(start, prompt), 0) AS loss_tokens",
        "doc_tokens",
        f"substring(ids, int(start * {ID_TYPE.itemsize} + 1), int(length * {ID_TYPE.itemsize})) AS ids",
    )


def pack_pieces(
    pieces: DataFrame,
    limits: SequenceLimits = SequenceLimits(),
    group_pieces: int = 2048,
    expected_pieces: float | None = None,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` in that sequence, replacing any columns with those names.

    Pieces in a sequence are contiguous from offset 0. Sequence ids are unique but not consecutive. Only ``doc_id``,
    ``start``, ``length`` and ``loss_tokens`` are read; other columns pass through. Ties go to the smaller id and start,
    and duplicate rows are all packed. Null counts are treated as 0, and a piece exceeding the limits raises an error.

    The pieces are first materialized and counted. If no piece occurs more than ``MAX_REPEATS`` times, callers can
    skip this step by passing an approximate count as ``expected_pieces``.
    """
    placement_schema = StructType.fromDDL("sequence_id long, offset long")
    df, column_names = set_aside(pieces, _PIECE_KEY, placement_schema.names)
    df = df.select(*column_names)
    hashed_df = df.withColumn("draw", F.xxhash64(*_PIECE_KEY))
    if expected_pieces is None:
        hashed_df = materialize(
            hashed_df.withColumn("place", F.monotonically_increasing_id()), "pieces"
        )
        expected_pieces = hashed_df.count()
        hashed_df = _salt_hot_keys(hashed_df)
    num_groups = max(1, math.ceil(expected_pieces / group_pieces))

    def pack_group(group):
        group = group.sort_by([(name, "ascending") for name in _PIECE_KEY])
        lengths, loss_tokens = (
            group[name].fill_null(0).to_numpy() for name in ("length", "loss_tokens")
        )
        order, sequence_ids = fill_bins(
            np.array([lengths, np.ones_like(lengths), loss_tokens]),
            np.array(astuple(limits)),
        )
        offsets = ragged.lengths_to_bounds(lengths[order])[:-1]
        return {
            **batch_to_columns(group.take(order)),
            "sequence_id": sequence_ids + (group["group"][0].as_py() << _SEQUENCE_BITS),
            "offset": offsets - offsets[ragged.run_starts(sequence_ids)][sequence_ids],
        }

    bucketed_df = hashed_df.select(
        *column_names, F.pmod("draw", F.lit(num_groups)).alias("group")
    )
    num_partitions = min(
        num_groups,
        max(
            get_fixed_shuffle_partitions(pieces.sparkSession),
            num_groups // _GROUPS_PER_TASK,
        ),
    )
    packed_df = map_groups(
        bucketed_df,
        "group",
        pack_group,
        StructType([*df.schema, *placement_schema]),
        num_partitions,
    )
    return packed_df.toDF(*column_names.values(), *placement_schema.names)


def _salt_hot_keys(hashed_df: DataFrame) -> DataFrame:
    """Salt hot ``draw`` keys with the row id ``place``, which is materialized and therefore stable across task retries."""
    hot_keys = materialize(
        hashed_df.groupBy("draw").count().where(F.col("count") > MAX_REPEATS), "crowded"
    )
    return hashed_df.join(hot_keys, "draw", "left").withColumn(
        "draw", F.expr("IF(count IS NULL, draw, xxhash64(place))")
    )


def fill_bins(
    demands: np.ndarray, capacity: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Pack items (columns of ``demands``) and return their indices and bin ids, both in placement order.

    Each dimension is weighted by the number of bins it alone would need, so the scarcest resource dominates.
    """
    if (demands > capacity[:, None]).any():
        raise ValueError(
            "a piece exceeds the limits; cut the examples with the same limits first"
        )
    normalized_demands = demands / capacity[:, None]
    weighted_demands = (
        normalized_demands * (normalized_demands.sum(axis=1) / capacity)[:, None]
    )
    unassigned = np.ones(demands.shape[1], bool)
    order, bins = [], []
    while unassigned.any():
        bin_id = bins[-1] + 1 if bins else 0
        remaining_capacity = capacity.copy()
        fits = unassigned
        while fits[
            item := np.where(fits, remaining_capacity @ weighted_demands, -1).argmax()
        ]:
            order.append(item)
            bins.append(bin_id)
            unassigned[item] = False
            remaining_capacity -= demands[:, item]
            fits = unassigned & (demands <= remaining_capacity[:, None]).all(axis=0)
    return np.array(order, np.int64), np.array(bins, np.int64)


def assemble_sequences(
    packed_df: DataFrame, limits: SequenceLimits = SequenceLimits(), pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with ``n_tokens``, ``ids`` padded to the token limit, and ordered ``segments``.

    A sequence whose length is a power of two is left unpadded, as it can be batched with others of that length.
    """
    segment_columns = ("offset", "length", "loss_tokens", "doc_id", "start")
    sequences = packed_df.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.array_sort(F.collect_list(F.struct(*segment_columns, "ids"))).alias("pieces"),
    )
    pad_length = (
        F.when(F.bit_count("n_tokens") == 1, 0)
        .otherwise(limits.tokens - F.col("n_tokens"))
        .cast("int")
    )
    padding = F.unhex(
        F.repeat(F.lit(np.array(pad_id, ID_TYPE).tobytes().hex()), pad_length)
    )
    ids = F.aggregate(
        "pieces", F.lit(b""), lambda acc, piece: F.concat(acc, piece["ids"])
    )
    segments = F.transform("pieces", lambda piece: piece.dropFields("ids"))
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.concat(ids, padding).alias("ids"),
        segments.alias("segments"),
    )
