"""Look up the corpus-wide frequency of each document's keys, shuffling only a few bytes per key.

Documents are hash-partitioned into blocks. Each block pre-aggregates its keys and sends the distinct ones, in one
packed message per key bucket, to be counted across the corpus. Responses preserve the key order of the message.
A key is therefore shuffled once per block, regardless of how often it occurs.

When there are so many buckets that each message would hold only a few keys, an intermediate aggregation stage is
added. Each intermediate reducer aggregates a subset of the buckets for a group of blocks, which limits every
sender's fan-out to about the square root of the bucket count.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple, Protocol, TypeVar

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod

from panelrisk.llm.arrays import Ragged, find_run_offsets, stable_argsort
from panelrisk.llm.crowds import collapse_hot_duplicates
from panelrisk.llm.execution import (
    Columns,
    as_arrow_schema,
    build_arrow_table,
    map_groups,
    estimate_num_tasks,
)
from panelrisk.llm.words import mix_bits
from panelrisk.session import apply_tuning_defaults

# A task needs about 40 times the block size in memory. Larger blocks produce fewer, larger messages.
BLOCK_BYTES_SETTING = "spark.panelrisk.blockBytes"
_DEFAULT_BLOCK_BYTES = 4 * 2**20
# Buckets are sized to hold one key per this many bytes of a block.
_BYTES_PER_KEY = 6
_MIN_KEYS_PER_MESSAGE = 32

_MESSAGE_SCHEMA = "sender int, receiver int, keys binary, details binary"
_RESPONSE_SCHEMA = "sender int, receiver int, answer binary"


class BlockKeys(Protocol):
    """The 64-bit ``keys`` of a block and their ``holders``: the index of the part of the block containing each key."""

    keys: np.ndarray
    holders: np.ndarray


M = TypeVar("M", bound=BlockKeys)


class KeyFrequencies(NamedTuple):
    """Each key's corpus-wide count and owner: the id of one of its holders, consistent across all occurrences.

    Both are 0 if the key has a single holder. Keys with the same holders have the same owner. About one key in
    ten thousand collides with another, which can make a unique key appear shared but never the reverse.
    """

    counts: np.ndarray
    owners: np.ndarray


class TextBlocks(NamedTuple):
    """Keyed texts with their ``block`` id and the number of ``copies`` each row represents."""

    rows: DataFrame
    block_bytes: int
    n_blocks: int
    n_tasks: int


def partition_into_blocks(texts_df: DataFrame) -> TextBlocks:
    """Partition :func:`select_keyed_texts` output into even blocks, despite skewed ids, sources or duplicates."""
    spark = apply_tuning_defaults(texts_df.sparkSession)
    collapsed_df, n_bytes = collapse_hot_duplicates(texts_df)
    n_tasks = estimate_num_tasks(spark, n_bytes)
    block_bytes = int(spark.conf.get(BLOCK_BYTES_SETTING, str(_DEFAULT_BLOCK_BYTES)))
    n_blocks = max(
        spark.sparkContext.defaultParallelism, math.ceil(n_bytes / block_bytes)
    )
    blocks_df = collapsed_df.withColumn(
        "block", pmod("row_key", lit(n_blocks)).cast("int")
    )
    return TextBlocks(blocks_df, block_bytes, n_blocks, min(n_tasks, n_blocks))


def map_blocks_with_frequencies(
    blocks: TextBlocks,
    extract_keys: Callable[[pa.Table], M],
    process_block: Callable[[pa.Table, M, KeyFrequencies], Iterable[Columns]],
    schema: str,
    keys_per_byte: float,
) -> DataFrame:
    """Call ``process_block`` with each block (sorted by id), its extracted keys and their corpus-wide frequencies.

    ``extract_keys`` runs twice per block and must be deterministic. ``keys_per_byte`` is used to size the buckets.
    """
    n_cores = blocks.rows.sparkSession.sparkContext.defaultParallelism
    n_buckets = max(
        n_cores, math.ceil(blocks.n_blocks * keys_per_byte * _BYTES_PER_KEY)
    )
    n_tasks = blocks.n_tasks
    fan_out = math.isqrt(n_buckets - 1) + 1
    is_single_stage = (
        blocks.block_bytes * keys_per_byte / n_buckets >= _MIN_KEYS_PER_MESSAGE
    )
    if is_single_stage:
        first_stage = last_stage = _ShuffleStage(
            n_buckets, blocks.n_blocks, "<u4", from_blocks=True
        )
    else:
        first_stage = _ShuffleStage(
            fan_out, math.ceil(blocks.n_blocks / fan_out), "<u8", from_blocks=True
        )
        last_stage = _ShuffleStage(fan_out**2, fan_out**2, "<u4", from_blocks=False)

    def emit_partial_counts(block: pa.Table) -> Iterator[Columns]:
        block_keys = extract_keys(_sort_block(block))
        yield _PartialKeyCounts(
            first_stage, block_keys.keys, block_keys.holders
        ).messages(block["block"][0].as_py())

    def merge_partial_counts(messages: pa.Table) -> Iterator[Columns]:
        yield _PartialKeyCounts(last_stage, *first_stage.opened(messages)).messages(
            messages["receiver"][0].as_py()
        )

    def compute_global_counts(messages: pa.Table) -> Iterator[Columns]:
        yield last_stage.replies(messages, _count_keys(*last_stage.opened(messages)))

    def forward_responses(messages: pa.Table, responses: pa.Table) -> Iterator[Columns]:
        yield first_stage.replies(
            messages,
            _PartialKeyCounts(last_stage, *first_stage.opened(messages)).census(
                responses
            ),
        )

    def apply_frequencies(block: pa.Table, responses: pa.Table) -> Iterable[Columns]:
        block = _sort_block(block)
        block_keys = extract_keys(block)
        return process_block(
            block,
            block_keys,
            _PartialKeyCounts(first_stage, block_keys.keys, block_keys.holders).census(
                responses
            ),
        )

    block_messages_df = map_groups(
        blocks.rows, "block", n_tasks, emit_partial_counts, _MESSAGE_SCHEMA
    )
    bucket_messages_df = (
        block_messages_df
        if is_single_stage
        else map_groups(
            block_messages_df,
            "receiver",
            n_tasks,
            merge_partial_counts,
            _MESSAGE_SCHEMA,
        )
    )
    responses_df = map_groups(
        bucket_messages_df, "receiver", n_tasks, compute_global_counts, _RESPONSE_SCHEMA
    )
    if not is_single_stage:
        responses_df = _map_groups_with_responses(
            block_messages_df,
            "receiver",
            responses_df,
            n_tasks,
            forward_responses,
            _RESPONSE_SCHEMA,
        )
    return _map_groups_with_responses(
        blocks.rows, "block", responses_df, n_tasks, apply_frequencies, schema
    )


def _map_groups_with_responses(
    df: DataFrame,
    group_key: str,
    responses_df: DataFrame,
    n_tasks: int,
    func: Callable[[pa.Table, pa.Table], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each group of ``df``, cogrouped with its responses. Spark reuses the earlier shuffle."""
    arrow_schema = as_arrow_schema(schema)
    responses_by_sender = responses_df.repartitionById(n_tasks, "sender").groupBy(
        "sender"
    )
    cogrouped = (
        df.repartitionById(n_tasks, group_key)
        .groupBy(group_key)
        .cogroup(responses_by_sender)
    )
    return cogrouped.applyInArrow(
        lambda group, responses: build_arrow_table(
            func(group, responses), arrow_schema
        ),
        schema,
    )


def _sort_block(block: pa.Table) -> pa.Table:
    return block.sort_by([("doc_id", "ascending"), ("row_key", "ascending")])


class _ShuffleStage(NamedTuple):
    """One shuffle stage. Each group of ``squad`` senders routes keys to ``fan_out`` receivers by their high 32 bits."""

    fan_out: int
    squad: int
    key_type: str
    from_blocks: bool

    def opened(self, messages: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Decode messages into keys, holder ids that are valid across blocks, and counts."""
        keys = Ragged.from_arrow(messages["keys"], self.key_type)
        details = [
            _decompress_array_pair(packed) for packed in messages["details"].to_pylist()
        ]
        holders = np.concatenate(
            [np.cumsum(deltas, dtype=np.uint32) for deltas, _ in details]
        )
        if self.from_blocks:
            holders = mix_bits(
                np.repeat(
                    (messages["sender"].to_numpy().astype(np.int64) + 1) << 32,
                    keys.lengths,
                )
                + holders
            )
        return (
            keys.values,
            holders.astype(np.uint32),
            np.concatenate([counts for _, counts in details]),
        )

    def replies(self, messages: pa.Table, frequencies: KeyFrequencies) -> Columns:
        """Build one response per message from the frequencies of the keys decoded by :meth:`opened`."""
        offsets = Ragged.from_arrow(messages["keys"], self.key_type).bounds
        responses = [
            _compress_array_pair(
                frequencies.counts[start:end], frequencies.owners[start:end]
            )
            for start, end in pairwise(offsets)
        ]
        return messages["sender"], messages["receiver"], responses


class _PartialKeyCounts:
    """The pre-aggregated keys of a block or, when partial ``counts`` are given, of an intermediate reducer."""

    def __init__(
        self,
        stage: _ShuffleStage,
        keys: np.ndarray,
        holders: np.ndarray,
        counts: np.ndarray | None = None,
    ) -> None:
        self._hop, self._order = stage, np.argsort(keys)
        keys = keys[self._order]
        holders = holders.astype(np.uint32)[self._order]
        offsets = find_run_offsets(keys)
        self._keys = keys[offsets[:-1]]
        self._times = np.diff(offsets).astype(np.int32)
        self._holders = np.minimum.reduceat(holders, offsets[:-1])
        if counts is None:
            self._counts = np.where(
                self._holders == np.maximum.reduceat(holders, offsets[:-1]),
                1,
                self._times,
            )
        else:
            self._counts = _sum_run_counts(counts[self._order], offsets)
        self._targets = (self._keys >> 32).astype(np.uint32) % np.uint32(stage.fan_out)
        # Sorting by holder gives adjacent keys similar responses, which compress well.
        self._sent = stable_argsort(
            self._targets.astype(np.int64) * (int(holders.max(initial=0)) + 1)
            + self._holders
        )

    def messages(self, sender: int) -> Columns:
        targets = self._targets[self._sent]
        holders = self._holders[self._sent]
        counts = self._counts[self._sent]
        offsets = find_run_offsets(targets)
        receivers = (
            sender // self._hop.squad * self._hop.fan_out + targets[offsets[:-1]]
        )
        keys = Ragged(
            self._keys.astype(self._hop.key_type)[self._sent], offsets
        ).to_arrow()
        details = [
            _compress_array_pair(
                np.diff(holders[start:end], prepend=0), counts[start:end]
            )
            for start, end in pairwise(offsets)
        ]
        return [sender] * len(details), receivers, keys, details

    def census(self, responses: pa.Table) -> KeyFrequencies:
        packed = responses.sort_by("receiver")["answer"].to_pylist()
        unpacked = np.hstack(
            [np.empty((2, 0), "<u4"), *map(_decompress_array_pair, packed)]
        )
        sent_positions = np.empty(len(self._sent), np.int32)
        response_indices = np.empty(len(self._order), np.int32)
        sent_positions[self._sent] = np.arange(unpacked.shape[1])
        response_indices[self._order] = np.repeat(sent_positions, self._times)
        return KeyFrequencies(
            unpacked[0][response_indices], unpacked[1][response_indices]
        )


def _count_keys(
    keys: np.ndarray, holders: np.ndarray, counts: np.ndarray
) -> KeyFrequencies:
    order = stable_argsort(keys)
    offsets = find_run_offsets(keys[order])
    totals = _sum_run_counts(counts[order], offsets)
    owners = np.minimum.reduceat(holders[order], offsets[:-1])
    inverse_indices = np.empty(len(order), np.int32)
    inverse_indices[order] = np.repeat(
        np.arange(len(totals), dtype=np.int32), np.diff(offsets)
    )
    return KeyFrequencies(
        (totals * (totals > 1))[inverse_indices],
        (owners * (totals > 1))[inverse_indices],
    )


def _sum_run_counts(counts: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.minimum(
        np.add.reduceat(counts, offsets[:-1], dtype=np.int64), 2**32 - 1
    ).astype(np.uint32)


def _compress_array_pair(first: np.ndarray, second: np.ndarray) -> bytes:
    return zstandard.compress(
        first.astype("<u4").tobytes() + second.astype("<u4").tobytes(), 1
    )


def _decompress_array_pair(packed: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(packed), "<u4").reshape(2, -1)
