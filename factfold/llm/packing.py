"""Pack tokenised documents into training sequences with little padding.

Documents are split into pieces no longer than a sequence. The fixed-size histogram of piece lengths
defines a cutting-stock problem, whose solution is a list of slots. Pieces are ranked within each
width, and the n-th piece is assigned to the n-th slot of that width.
"""

import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    desc,
    lit,
    monotonically_increasing_id,
    rpad,
    sort_array,
    struct,
)

from factfold.llm.cutting_stock import CuttingPlan, plan_cutting
from factfold.llm.execution import Columns, batch_to_columns, map_texts, stored_steps
from factfold.llm.ragged import (
    binary_array,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    run_lengths,
)
from factfold.llm.rows import ROW_KEY_SCHEMA, select_keyed_texts
from factfold.llm.tokens import TOKEN_ID_DTYPE, shared_encoder
from factfold.operators.ranking import add_row_number
from factfold.runtime.workspace import materialize

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
_PIECE_SCHEMA = (
    f"{ROW_KEY_SCHEMA}, start bigint, length bigint, doc_tokens bigint, ids binary"
)


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str | None = None,
    capacity: int = 2048,
    eos_id: int = 1,
    max_padding: float = 0.01,
    max_widths: int = 256,
    payload: Callable[[Column], Column] = lambda ids: ids,
) -> DataFrame:
    """Return one row per document piece, with its ``sequence_id`` and ``offset`` in that sequence.

    Pieces are contiguous within a sequence. ``eos_id`` is appended to each document's token ids, so
    an empty document has one token. A piece covers ``length`` of the document's ``doc_tokens``
    tokens, beginning at ``start``; ``ids`` stores them as little-endian 32-bit integers.
    ``payload`` can replace that column with something smaller, such as a checksum, before anything
    is materialised or shuffled. Duplicate rows are packed once per occurrence.

    Only documents longer than ``capacity`` are split, unless the padding would exceed the
    ``max_padding`` fraction plus one sequence; in that case, final pieces are split once more. The
    linear program uses at most ``max_widths`` length buckets. ``tokenizer_file`` is a
    ``tokenizers`` library file and defaults to ``DEFAULT_TOKENIZER`` in ``$TOKENIZER_DIR``.
    """
    path = tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    tokenizer_broadcast = documents.sparkSession.sparkContext.broadcast(
        Path(path).read_text("utf-8")
    )

    def build_pieces(granularity: int) -> DataFrame:
        def encode(batch: pa.RecordBatch) -> Columns:
            return _split_into_pieces(
                batch, tokenizer_broadcast.value, eos_id, capacity, granularity
            )

        pieces = map_texts(
            select_keyed_texts(documents), encode, _PIECE_SCHEMA, slice_bytes=2 << 20
        )
        piece_id = monotonically_increasing_id().alias("piece")
        return materialize(
            pieces.select(piece_id, *pieces.columns[:-1], payload(col("ids")))
        )

    with stored_steps(documents.sparkSession):
        pieces = build_pieces(capacity)
        histogram = np.zeros(capacity + 1, np.int64)
        for length, count in pieces.groupBy("length").count().collect():
            histogram[length] = count
        granularity, plan = _find_coarsest_plan(histogram, max_padding, max_widths)
        if granularity < capacity:
            pieces = build_pieces(granularity)
        assignments = materialize(_assign_slots(pieces, plan))
    return pieces.join(assignments, "piece").drop("piece")


def assemble_sequences(
    pieces: DataFrame, capacity: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence: padded ``ids`` and its pieces' ``offsets`` and ``doc_ids``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    token_ids = aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    padding = lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes())
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"), F.sum("length").alias("length"))
        .select(
            "sequence_id",
            "length",
            rpad(token_ids, capacity * TOKEN_ID_DTYPE.itemsize, padding).alias("ids"),
            col("parts.offset").alias("offsets"),
            col("parts.doc_id").alias("doc_ids"),
        )
    )


def _split_into_pieces(
    batch: pa.RecordBatch,
    tokenizer_json: str,
    eos_id: int,
    capacity: int,
    granularity: int,
) -> Columns:
    """Tokenise documents and split them at every multiple of ``capacity``.

    The remainder is split once more, at its last multiple of ``granularity``.
    """
    ids, offsets = shared_encoder(tokenizer_json).encode(batch["text"])
    ids = np.insert(ids, offsets[1:], eos_id)
    token_counts = np.diff(offsets) + 1
    offsets = lengths_to_offsets(token_counts)
    n_boundaries = token_counts // capacity + 1
    boundaries = offsets[
        lengths_to_parent_indices(n_boundaries)
    ] + capacity * concat_ranges(0, n_boundaries)
    starts = np.union1d(boundaries, offsets[1:] - token_counts % capacity % granularity)
    starts = starts[starts < len(ids)]
    rows = np.searchsorted(offsets, starts, "right") - 1
    lengths = run_lengths(starts, len(ids))
    return batch_to_columns(batch.drop_columns("text").take(rows)) | {
        "start": starts - offsets[rows],
        "length": lengths,
        "doc_tokens": token_counts[rows],
        "ids": binary_array(ids, lengths),
    }


def _find_coarsest_plan(
    histogram: np.ndarray, max_padding: float, max_widths: int
) -> tuple[int, CuttingPlan]:
    """Halve the split granularity until a plan meets the padding limit, and return both.

    If no plan meets the limit, fall back to the one with the fewest sequences.
    """
    capacity = len(histogram) - 1
    lengths = np.arange(capacity + 1)
    max_sequences = histogram @ lengths / capacity / (1 - max_padding) + 1
    plans = {}
    for granularity in (capacity >> shift for shift in range(capacity.bit_length())):
        remainders = lengths % capacity % granularity
        split_histogram = np.zeros_like(histogram)
        np.add.at(split_histogram, remainders, histogram)
        np.add.at(split_histogram, lengths - remainders, histogram)
        split_histogram[0] = 0
        plans[granularity] = plan_cutting(split_histogram, max_widths)
        if plans[granularity].sequences <= max_sequences:
            break
    return min(plans.items(), key=lambda item: item[1].sequences)


def _assign_slots(pieces: DataFrame, plan: CuttingPlan) -> DataFrame:
    """Assign the pieces of each width to consecutive slots of that width, longest first."""
    spark = pieces.sparkSession
    lengths = np.arange(1, plan.widths.max(initial=0) + 1)
    width_lookup = pa.table(
        {"length": lengths, "width": np.searchsorted(plan.widths, lengths)}
    )
    metadata = pieces.select("piece", "length", "doc_id", "row_hash", "start")
    with_width = metadata.join(broadcast(spark.createDataFrame(width_lookup)), "length")
    order_by = [desc("length"), "doc_id", "row_hash", "start"]
    ranked = add_row_number(with_width, order_by, within=["width"], name="rank")

    slot = col("rank") - 1 - col("first_slot")
    sequence_id = col("first_sequence") + call_function(
        "div", slot, col("per_sequence")
    )
    sequence_window = Window.partitionBy("sequence_id").orderBy(desc("width"), "rank")
    return (
        ranked.join(broadcast(spark.createDataFrame(_slots(plan))), "width")
        .filter((slot >= 0) & (slot < col("slots")))
        .withColumn("sequence_id", sequence_id)
        .withColumn("offset", F.sum("length").over(sequence_window) - col("length"))
        .select("piece", "sequence_id", "offset")
    )


def _slots(plan: CuttingPlan) -> pa.Table:
    """Return the range of slots that each cutting pattern provides for each of its widths."""
    slot_counts = plan.patterns * plan.repeats[:, None]
    pattern_ids, width_ids = map(np.ascontiguousarray, np.nonzero(slot_counts))
    return pa.table(
        {
            "width": width_ids,
            "first_slot": (slot_counts.cumsum(axis=0) - slot_counts)[
                pattern_ids, width_ids
            ],
            "slots": slot_counts[pattern_ids, width_ids],
            "per_sequence": plan.patterns[pattern_ids, width_ids],
            "first_sequence": lengths_to_offsets(plan.repeats)[pattern_ids],
        }
    )
