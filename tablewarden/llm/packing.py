"""Pack documents into as few training sequences as possible, splitting only those longer than one sequence.

Spark tokenizes the documents and counts the chunks of each length. ``packing_plan`` turns those counts
into slots for each length, and each chunk is assigned a slot by its rank among chunks of the same length.
"""

import os
from collections import Counter
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewarden.llm.batches import binary_array, map_batches, concat_ranges, slices
from tablewarden.llm.packing_plan import Run, plan_packing
from tablewarden.llm.tokens import encoder_for
from tablewarden.operators.ordering import with_running_total
from tablewarden.runtime.frames import create_small_dataframe
from tablewarden.runtime.scratch import Scratch, materialize

SEQUENCE_CAPACITY = 2048
SEPARATOR_ID = 0
TOKENIZER_FILE = "word_bpe_49k.json"
BYTES_PER_SLICE = 1 << 22

SLOT_SCHEMA = "length bigint, first_rank bigint, sequences bigint, times bigint, first_sequence bigint, first_offset bigint"


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    capacity: int = SEQUENCE_CAPACITY,
    separator_id: int = SEPARATOR_ID,
) -> DataFrame:
    """Return ``(doc_id, piece, start, length, ids)`` per chunk, with token ids as little-endian uint32 bytes.

    Each document, whatever its length, is tokenized, terminated with the separator and split every ``capacity``
    tokens. The tokenizer is a ``tokenizers`` JSON file, by default ``TOKENIZER_FILE`` in ``$TOKENIZER_DIR``.

    Null or empty text produces only the separator. Every row counts as a document, even if its id is null or
    duplicated, as in a multi-epoch mix. Other columns are ignored, and empty input gives an empty result.
    """
    if capacity < 1:
        raise ValueError(f"capacity must be positive, not {capacity}")
    path = Path(tokenizer_path or Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(
        path.read_text(encoding="utf-8")
    )

    def chunk_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for row_slice in slices(
            pc.binary_length(batch["text"]).to_numpy(), BYTES_PER_SLICE
        ):
            token_ids, token_counts = encoder_for(broadcast_tokenizer.value).encode(
                batch["text"][row_slice]
            )
            token_ids = np.insert(
                token_ids, np.cumsum(token_counts), separator_id
            ).astype("<u4")
            token_counts = token_counts + 1
            chunk_counts = -(-token_counts // capacity)
            row_indices = np.repeat(np.arange(len(token_counts)), chunk_counts)
            chunk_indices = concat_ranges(0, chunk_counts)
            lengths = np.minimum(
                token_counts[row_indices] - chunk_indices * capacity, capacity
            )
            columns = {
                "piece": chunk_indices.astype(np.int32),
                "start": chunk_indices * capacity,
                "length": lengths,
            }
            token_bytes = binary_array(token_ids.view(np.uint8), 4 * lengths)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][row_slice].take(row_indices),
                    **columns,
                    "ids": token_bytes,
                }
            )

    texts = docs.select(
        F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).alias("text")
    )
    return map_batches(
        texts,
        chunk_batch,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


def assign_chunks_to_sequences(
    chunks: DataFrame, capacity: int = SEQUENCE_CAPACITY
) -> DataFrame:
    """Add a ``sequence_id`` and an ``offset`` within it to ``tokenize_and_chunk`` rows, both contiguous from 0.

    Only ``doc_id``, ``piece`` and ``length`` are required. Other columns are materialized and passed through,
    so drop the token ids first if only the plan is needed. Chunks of equal length are assigned to sequences
    round-robin in hash order. The sizes of the collected counts and the broadcast slot table are bounded
    by ``capacity``, regardless of input size.
    """
    keyed_chunks = materialize(
        chunks.withColumn("piece_key", F.monotonically_increasing_id()),
        compression="zstd",
    )
    runs = plan_packing(
        dict(keyed_chunks.groupBy("length").count().collect()), capacity
    )
    slots = create_small_dataframe(
        chunks.sparkSession, _generate_slots(runs), SLOT_SCHEMA
    )
    with Scratch(chunks.sparkSession) as scratch:
        hashed_chunks = keyed_chunks.select(
            "piece_key", "length", F.xxhash64("doc_id", "piece").alias("draw")
        )
        ranked_chunks = with_running_total(
            hashed_chunks, "rank", F.lit(1), ["draw", "piece_key"], ["length"]
        )
        candidate_slots = ranked_chunks.join(F.broadcast(slots), "length").withColumn(
            "turn", F.expr("rank - first_rank")
        )
        assignments = candidate_slots.filter(
            "turn >= 0 AND turn < sequences * times"
        ).selectExpr(
            "piece_key",
            "first_sequence + turn % sequences AS sequence_id",
            "first_offset + turn div sequences * length AS offset",
        )
        return keyed_chunks.join(scratch.keep(assignments), "piece_key").drop(
            "piece_key"
        )


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    capacity: int = SEQUENCE_CAPACITY,
) -> DataFrame:
    """Return every document chunk with its token ids, assigned sequence and offset."""
    return assign_chunks_to_sequences(
        tokenize_and_chunk(docs, tokenizer_path, capacity), capacity
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Group ``pack_documents`` rows into ``(sequence_id, ids, doc_ids, lengths)``: training input and attention boundaries."""
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    sequences = packed.groupBy("sequence_id").agg(sorted_chunks.alias("pieces"))
    concat_ids_expr = (
        "aggregate(pieces.ids, binary(''), (head, ids) -> concat(head, ids)) AS ids"
    )
    return sequences.selectExpr(
        "sequence_id",
        concat_ids_expr,
        "pieces.doc_id AS doc_ids",
        "pieces.length AS lengths",
    )


def _generate_slots(runs: list[Run]) -> Iterator[dict]:
    assigned_counts, first_sequence = Counter(), 0
    for run in runs:
        offset = 0
        for length, chunks_per_sequence in run.contents:
            start_positions = {
                "first_rank": assigned_counts[length] + 1,
                "first_sequence": first_sequence,
                "first_offset": offset,
            }
            yield {
                "length": length,
                "sequences": run.sequences,
                "times": chunks_per_sequence,
                **start_positions,
            }
            assigned_counts[length] += chunks_per_sequence * run.sequences
            offset += chunks_per_sequence * length
        first_sequence += run.sequences
