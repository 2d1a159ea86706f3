"""Removal of spans that already occur in earlier documents, using a pluggable in-memory search on each shard.

Every window is keyed by its anchor: its half-length substring with the smallest hash (winnowing; Schleimer,
Wilkerson and Aiken, 2003). Equal windows have equal anchors, so a window with a unique anchor cannot be a duplicate.
All other windows are sharded by their anchor's owner. Since a duplicated passage has one owner throughout, its
windows are shuffled as one contiguous segment, so the shuffle size is roughly the number of duplicated bytes.

A skewed owner with too much text for one search is salted across several shards. The first occurrences within
each of those shards are then compared across shards by a 128-bit digest.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, collect_set, lit, pmod, sort_array, struct

from panelrisk.errors import ConfigurationError
from panelrisk.llm.arrays import (
    Ragged,
    chunk_by_weight,
    concat_ranges,
    find_run_offsets,
)
from panelrisk.llm.census import (
    KeyFrequencies,
    partition_into_blocks,
    map_blocks_with_frequencies,
)
from panelrisk.llm.crowds import explode_copies
from panelrisk.llm.execution import (
    Columns,
    select_keyed_texts,
    map_batches,
    map_groups,
    estimate_num_tasks,
    workspace,
)
from panelrisk.llm.symbols import SymbolBatch, window_starts
from panelrisk.llm.words import mix_bits, window_hashes
from panelrisk.operators.joins import Lookup, find_hot_keys, salted_join
from panelrisk.runtime import materialize

_STRETCH_BYTES = 4_096
_GROUP_BYTES = 2**20
_SHARD_BYTES = 2 * _GROUP_BYTES
# These batch sizes keep the arrays in the CPU cache.
_HASHED_AT_ONCE = 2**15
_SEARCHED_BYTES = 2**17

_STRETCHES = (
    "owner long, size long, doc_id long, row_key long, start long, content binary"
)
_FINDINGS = "doc_id long, row_key long, start long, end long, digest binary"
_RESULT = "doc_id long, n_symbols long, n_removed long, spans array<struct<start: long, end: long>>, kept binary"


class AnchorRuns(NamedTuple):
    """Runs of windows that share an anchor, from ``starts`` to ``ends`` in the ``symbols`` of a block's ``rows``."""

    keys: np.ndarray
    holders: np.ndarray
    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    symbols: SymbolBatch


@dataclass(frozen=True)
class DuplicateWindowSearch:
    """Configuration and executor-side steps of a search for duplicate windows of ``length`` symbols.

    ``find_copies`` takes a batch of texts, their ascending document ids and the window length. For each of their
    :func:`window_starts`, it returns whether the same window occurs in a text with a smaller id.
    """

    alphabet: type[SymbolBatch]
    length: int
    find_copies: Callable[[SymbolBatch, np.ndarray, int], np.ndarray]

    def anchors(self, block: pa.Table) -> AnchorRuns:
        """Compute the anchors of all windows. Each section of a long text gets its own id in ``holders``."""
        symbols = self.alphabet(Ragged.from_arrow(block["text"]))
        keys, run_offsets = _find_anchor_runs(symbols.codes, self.length)
        section_size = _STRETCH_BYTES // self.alphabet.BYTES_PER_SYMBOL
        n_windows = np.maximum(np.diff(symbols.bounds) - self.length + 1, 0)
        n_sections = -(-n_windows // section_size)
        rows = np.repeat(np.arange(len(block)), n_sections)
        starts = symbols.bounds[rows] + concat_ranges(0, n_sections) * section_size
        ends = np.minimum(starts + section_size, symbols.bounds[rows] + n_windows[rows])

        first_runs = np.searchsorted(run_offsets, starts, "right") - 1
        n_runs = np.searchsorted(run_offsets, ends) - first_runs
        runs = concat_ranges(first_runs, n_runs)
        sections = np.repeat(np.arange(len(rows)), n_runs)
        starts = np.maximum(run_offsets[runs], starts[sections])
        ends = np.minimum(run_offsets[runs + 1], ends[sections])
        return AnchorRuns(
            mix_bits(keys[runs]), sections, rows[sections], starts, ends, symbols
        )

    def stretches(
        self, block: pa.Table, anchors: AnchorRuns, frequencies: KeyFrequencies
    ) -> Iterator[Columns]:
        """Yield the text segments covered by consecutive shared anchors with the same owner."""
        offsets = find_run_offsets(
            anchors.holders, frequencies.owners, frequencies.counts > 0
        )
        is_shared = frequencies.counts[offsets[:-1]] > 0
        first = offsets[:-1][is_shared]
        last = offsets[1:][is_shared] - 1
        for start, end in chunk_by_weight(
            anchors.ends[last] - anchors.starts[first] + self.length, _SEARCHED_BYTES
        ):
            chunk = first[start:end]
            rows = anchors.rows[chunk]
            content = anchors.symbols.spelled(
                anchors.starts[chunk], anchors.ends[last[start:end]] + self.length - 1
            )
            yield (
                frequencies.owners[chunk],
                content.lengths,
                block["doc_id"].take(rows),
                block["row_key"].take(rows),
                anchors.starts[chunk] - anchors.symbols.bounds[rows],
                content.to_arrow(),
            )

    def findings(self, shard: pa.Table) -> Iterator[Columns]:
        """Yield a shard's duplicate ranges, plus a digest for each window that may occur earlier in another shard."""
        shard = shard.sort_by("group")
        offsets = find_run_offsets(shard["group"].to_numpy())
        sizes = np.add.reduceat(
            pc.binary_length(shard["content"]).to_numpy(), offsets[:-1], dtype=np.int64
        )
        for start, end in chunk_by_weight(sizes, _SEARCHED_BYTES):
            yield from self._search(
                shard[offsets[start] : offsets[end]].sort_by("doc_id")
            )

    def _search(self, segments: pa.Table) -> Iterator[Columns]:
        symbols = self.alphabet(Ragged.from_arrow(segments["content"]))
        doc_ids = segments["doc_id"].to_numpy()
        row_keys = segments["row_key"].to_numpy()
        windows = window_starts(symbols.bounds, self.length)
        rows = windows.owners()
        is_duplicate = self.find_copies(symbols, doc_ids, self.length)
        doc_offsets = (
            windows.values + (segments["start"].to_numpy() - symbols.bounds[:-1])[rows]
        )

        def build_span_columns(first: np.ndarray, last: np.ndarray) -> Columns:
            return (
                doc_ids[rows[first]],
                row_keys[rows[first]],
                doc_offsets[first],
                doc_offsets[last] + self.length,
            )

        runs = find_run_offsets(rows, is_duplicate)
        is_dup_run = is_duplicate[runs[:-1]]
        yield *build_span_columns(
            runs[:-1][is_dup_run], runs[1:][is_dup_run] - 1
        ), pa.nulls(is_dup_run.sum(), pa.binary())

        unresolved = np.flatnonzero(
            ~is_duplicate & segments["is_salted"].to_numpy()[rows]
        )
        for start, end in chunk_by_weight(
            np.full(len(unresolved), self.length), _SEARCHED_BYTES
        ):
            chunk = unresolved[start:end]
            window_bytes = symbols.spelled(
                windows.values[chunk], windows.values[chunk] + self.length
            )
            yield *build_span_columns(chunk, chunk), [
                xxhash.xxh3_128_digest(window) for window in window_bytes
            ]

    def cut(self, batch: pa.RecordBatch) -> Columns:
        """Merge each text's sorted ``ranges`` where they are adjacent or overlap, and remove them from the text."""
        symbols = self.alphabet(Ragged.from_arrow(batch["text"]))
        offsets = symbols.bounds
        ranges = batch["ranges"].flatten()
        rows = pc.list_parent_indices(batch["ranges"]).to_numpy()
        starts = ranges.field("start").to_numpy() + offsets[rows]
        ends = np.maximum.accumulate(ranges.field("end").to_numpy() + offsets[rows])
        run_offsets = find_run_offsets(rows, np.cumsum(starts > np.roll(ends, 1)))
        rows = rows[run_offsets[:-1]]
        starts = starts[run_offsets[:-1]]
        ends = ends[run_offsets[1:] - 1]

        span_offsets = np.searchsorted(rows, np.arange(len(batch) + 1))
        retained = symbols.spelled(
            np.sort(np.append(offsets[:-1], ends)),
            np.sort(np.append(starts, offsets[1:])),
        )
        deduplicated = Ragged(
            retained.values, retained.bounds[span_offsets + np.arange(len(batch) + 1)]
        )
        spans = pa.StructArray.from_arrays(
            [starts - offsets[rows], ends - offsets[rows]], ["start", "end"]
        )
        n_removed = np.bincount(rows, ends - starts, len(batch))
        span_lists = pa.ListArray.from_arrays(span_offsets, spans)
        return (
            batch["doc_id"],
            np.diff(offsets),
            n_removed,
            span_lists,
            deduplicated.to_arrow(),
        )


def remove_duplicate_spans(docs: DataFrame, search: DuplicateWindowSearch) -> DataFrame:
    """Return ``doc_id``, ``n_symbols``, ``n_removed``, the maximal removed ``spans`` and the ``kept`` bytes per row."""
    if search.length < 1:
        raise ConfigurationError("a repeat must be at least one symbol long")
    blocks = partition_into_blocks(select_keyed_texts(docs))
    join_keys = ["doc_id", "row_key"]
    blocks_with_ids = blocks._replace(rows=blocks.rows.filter("doc_id IS NOT NULL"))
    anchors_per_byte = min(1, 4 / search.length) / search.alphabet.BYTES_PER_SYMBOL

    with workspace(docs.sparkSession) as store:
        segments = store(
            map_blocks_with_frequencies(
                blocks_with_ids,
                search.anchors,
                search.stretches,
                _STRETCHES,
                anchors_per_byte,
            )
        )
        shard_results = store(_search_in_shards(segments, search))
        unresolved = shard_results.filter("digest IS NOT NULL")
        doc_id_ranges = unresolved.groupBy("digest").agg(
            F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
        )
        dup_digests = store(doc_id_ranges.filter("first < last"))
        cross_shard_df = salted_join(
            unresolved,
            dup_digests,
            ["digest"],
            hot_left=find_hot_keys(unresolved, ["digest"]),
        )
        dup_ranges = materialize(
            shard_results.filter("digest IS NULL")
            .unionByName(
                cross_shard_df.filter("doc_id > first").select(*shard_results.columns)
            )
            .groupBy(*join_keys)
            .agg(sort_array(collect_set(struct("start", "end"))).alias("ranges"))
        )
    texts = blocks.rows.drop("block").repartition(blocks.n_tasks, *join_keys)
    return map_batches(
        explode_copies(texts.join(dup_ranges, join_keys, "left")), search.cut, _RESULT
    )


def _search_in_shards(segments: DataFrame, search: DuplicateWindowSearch) -> DataFrame:
    n_bytes = segments.agg(F.sum("size")).first()[0] or 0
    # Scale up the size estimate, because searching a byte takes far longer than reading it.
    n_tasks = estimate_num_tasks(segments.sparkSession, 4 * n_bytes)
    salt_counts = segments.groupBy("owner").agg(
        ceil(F.sum("size") / _GROUP_BYTES).alias("n_salts")
    )
    sharded_df = (
        Lookup.of(salt_counts.filter("n_salts > 1"))
        .attach(segments, ["owner"], "left")
        .selectExpr(
            "*",
            "xxhash64(owner, pmod(row_key, n_salts)) AS group",
            "n_salts IS NOT NULL AS is_salted",
        )
        .withColumn(
            "shard",
            pmod("group", lit(max(n_tasks, math.ceil(n_bytes / _SHARD_BYTES)))).cast(
                "int"
            ),
        )
    )
    return map_groups(
        sharded_df.drop("owner", "size", "n_salts"),
        "shard",
        n_tasks,
        search.findings,
        _FINDINGS,
    )


def _find_anchor_runs(codes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the anchor of each run of windows, and the run offsets. Includes windows that cross text boundaries."""
    width = (length + 1) // 2
    keys, starts = [np.empty(0, np.uint64)], []
    for start in range(0, len(codes) - length + 1, _HASHED_AT_ONCE):
        min_hashes = window_hashes(
            codes[start : start + _HASHED_AT_ONCE + length - 1], width
        )
        covered = 1
        while step := min(covered, length - width + 1 - covered):
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            covered = covered + step
        run_starts = find_run_offsets(min_hashes[:_HASHED_AT_ONCE])[:-1]
        keys.append(min_hashes[run_starts])
        starts.append(start + run_starts)
    return np.concatenate(keys), np.concatenate([*starts, [len(codes)]])
