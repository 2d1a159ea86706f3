"""Bin packing of tokenized documents into fixed-length training sequences."""

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

from panelrisk.errors import ConfigurationError
from panelrisk.llm.arrays import Ragged, lengths_to_offsets, concat_ranges
from panelrisk.llm.crowds import collapse_hot_duplicates, explode_copies
from panelrisk.llm.execution import (
    Columns,
    select_ids_and_texts,
    map_batches,
    stored,
    estimate_num_tasks,
)
from panelrisk.llm.packing_plan import PackingPattern, plan_packing
from panelrisk.llm.tokens import TOKENIZER_BATCH_BYTES, TextEncoder
from panelrisk.operators.positions import cumulative_sum
from panelrisk.runtime import create_local_df

_SLOT_SCHEMA = "length long, first_rank long, end_rank long, first_sequence long, each long, first_offset long"


def pack_documents(
    docs: DataFrame,
    encoder: TextEncoder,
    capacity: int = 2048,
    n_groups: int = 512,
    small_share: float = 1 / 4,
) -> DataFrame:
    """Assign every document chunk to a position in a sequence of at most ``capacity`` tokens.

    Only documents longer than ``capacity`` are split, and only their first chunk may be partial. Returns ``doc_id``,
    ``piece``, ``start`` (in the document), ``length``, ``ids`` (bytes of ``encoder.dtype``), ``sequence_id`` and
    ``offset`` (in the sequence, without gaps). See :func:`plan_packing` for ``n_groups`` and ``small_share``.

    A null or empty text is encoded as just the end token. Every row is packed, even if its id is null or
    duplicated. Chunks of equal length are assigned in a deterministic hash order. Other columns are ignored.
    """
    if capacity < 1 or n_groups < 1 or not 0 < small_share <= 1:
        raise ConfigurationError(
            "capacity and n_groups must be positive, and small_share within (0, 1]"
        )
    spark = docs.sparkSession
    chunks = stored(split_into_chunks(docs, encoder, capacity))
    counts = np.zeros(capacity + 1, np.int64)
    for length, n_chunks in chunks.groupBy("length").count().collect():
        counts[length] = n_chunks

    # The plan is safe to broadcast: its size depends only on the capacity and the number of groups.
    slots = broadcast(
        create_local_df(
            spark,
            _iter_slots(plan_packing(counts, n_groups, small_share)),
            _SLOT_SCHEMA,
        )
    )
    n_bytes = int(counts @ np.arange(capacity + 1)) * np.dtype(encoder.dtype).itemsize
    return (
        _rank_within_length(chunks, estimate_num_tasks(spark, n_bytes))
        .join(slots, "length")
        .filter("rank >= first_rank AND rank < end_rank")
        .selectExpr(
            *chunks.columns,
            "first_sequence + (rank - first_rank) DIV each AS sequence_id",
            "first_offset + (rank - first_rank) % each * length AS offset",
        )
    )


def split_into_chunks(
    docs: DataFrame, encoder: TextEncoder, capacity: int
) -> DataFrame:
    """Tokenize documents and split them into chunks of ``capacity`` tokens. A document's first chunk may be shorter."""

    def chunk_batch(batch: pa.RecordBatch) -> Columns:
        token_ids = encoder.encode(batch["text"])
        n_chunks = -(-token_ids.lengths // capacity)
        row_idx = np.repeat(np.arange(len(token_ids)), n_chunks)
        chunk_idx = concat_ranges(0, n_chunks)
        end = (
            token_ids.lengths[row_idx] - (n_chunks[row_idx] - 1 - chunk_idx) * capacity
        )
        start = np.maximum(end - capacity, 0)
        chunk_tokens = Ragged(
            token_ids.values, lengths_to_offsets(end - start)
        ).to_arrow()
        return (
            batch["doc_id"].take(row_idx),
            chunk_idx,
            start,
            end - start,
            chunk_tokens,
        )

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_batches(
        select_ids_and_texts(docs),
        chunk_batch,
        schema,
        batch_bytes=TOKENIZER_BATCH_BYTES,
    )


def assemble_sequences(chunks: DataFrame) -> DataFrame:
    """Return one row per packed sequence with its ``ids`` and the ``doc_ids`` and ``offsets`` of its chunks."""
    sorted_chunks = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return (
        chunks.groupBy("sequence_id")
        .agg(sorted_chunks.alias("parts"), F.sum("length").alias("length"))
        .selectExpr(
            "sequence_id",
            "length",
            "aggregate(parts.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
            "parts.doc_id AS doc_ids",
            "parts.offset AS offsets",
        )
    )


def _iter_slots(patterns: list[PackingPattern]) -> Iterator[tuple[int, ...]]:
    """Yield one slot per pattern run, with its range of chunk ranks and the first chunk's sequence and offset."""
    next_rank: Counter[int] = Counter()
    sequence_id = 0
    for runs, n_sequences in patterns:
        offset = 0
        for length, per_sequence in runs:
            yield length, next_rank[length], next_rank[
                length
            ] + per_sequence * n_sequences, sequence_id, per_sequence, offset
            next_rank[length] += per_sequence * n_sequences
            offset += per_sequence * length
        sequence_id += n_sequences


def _rank_within_length(chunks: DataFrame, n_tasks: int) -> DataFrame:
    """Rank the chunks of each length from 0. Every length is salted, because full-length chunks skew the key."""
    keys = ["length", "salt"]
    numbered = explode_copies(collapse_hot_duplicates(chunks, "ids").rows)
    salted = numbered.withColumn(
        "salt", pmod(xxhash64(*numbered.columns), lit(4 * n_tasks))
    )
    rank_offsets = (
        salted.groupBy(*keys)
        .count()
        .select(
            *keys,
            (cumulative_sum("count", ["length"], ["salt"]) - col("count")).alias(
                "before"
            ),
        )
    )
    local_rank = row_number().over(
        Window.partitionBy(*keys).orderBy("doc_id", "piece", "start", "ids", "copy")
    )
    return (
        salted.repartition(n_tasks, *keys)
        .withColumn("rank", local_rank - 1)
        .join(rank_offsets.repartition(n_tasks, *keys), keys)
        .withColumn("rank", col("before") + col("rank"))
    )
