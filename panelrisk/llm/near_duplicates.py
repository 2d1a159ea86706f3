"""Near-duplicate clustering using an exact Jaccard similarity join of word shingles on prefix trees.

1. Prefix filtering. Shingles are counted over the corpus and sorted rarest first. Two similar sets must share a
   prefix shingle, so most documents are pruned because their prefix is unique. The rest are assigned to the
   ``neighbourhood`` keyed by each shared prefix shingle's owner. Identical sets are linked and deduplicated.
2. Primary join. Sets are grouped by ``home``, the most frequent owner of their shingles, and each group is
   self-joined. Large groups are split into buckets (cells), with the most typical set replicated to each one.
   This connects close duplicates at a cost linear in their number.
3. Residual join, which makes the result exact. In each neighbourhood, the sets outside the largest component are
   probed, in size-bounded cells, against all sets that pass the size filter. Edges within a component would be
   redundant. The cost is the product of the two counts, which is large only if many sets are near the threshold.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, least, lit, pmod, struct

from panelrisk.errors import ConfigurationError
from panelrisk.llm.arrays import (
    Ragged,
    lengths_to_offsets,
    concat_ranges,
    find_run_offsets,
)
from panelrisk.llm.census import (
    KeyFrequencies,
    partition_into_blocks,
    map_blocks_with_frequencies,
)
from panelrisk.llm.components import connected_components
from panelrisk.llm.crowds import explode_copies
from panelrisk.llm.execution import (
    Columns,
    select_keyed_texts,
    map_groups,
    estimate_num_tasks,
    workspace,
)
from panelrisk.llm.prefix_tree import build_tree, find_similar_sets
from panelrisk.llm.words import ascii_lower, window_hashes, word_hashes
from panelrisk.operators.joins import find_hot_keys, salted_join
from panelrisk.runtime import materialize

Materializer = Callable[[DataFrame], DataFrame]

# Fixed overhead added to each set's shingle count, so the cell weight bounds both sets and shingles per cell.
_SET_WEIGHT = 1_000
_SHARD_BYTES = 4 * 2**20
_SET_COLUMNS = ("doc_id", "fingerprint", "size")
_SET_SCHEMA = (
    "doc_id long, copies long, size long, copy_of long, fingerprint binary, tokens binary, home long, "
    "typicality double, neighbourhoods array<struct<neighbourhood: long, reach: long>>"
)


class Shingles(NamedTuple):
    """The distinct shingle hashes of each document in a block, sorted per document, and their row indices."""

    keys: np.ndarray
    holders: np.ndarray


def group_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 80, cell_weight: int = 400_000
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its connected component.

    Each document is represented as a set of hashed ``width``-word shingles, with ASCII letters lowercased. A
    shorter document is a single shingle. Two documents share an edge when their Jaccard similarity is at least
    ``percent`` percent. ``cell_weight`` bounds the shingles per prefix tree and does not affect the result.

    A text that is null or has no words has an empty set and no edges. Rows with the same id are treated as one
    document with all their edges. A row with a null id has no edges and a null component. Other columns are ignored.
    """
    if width < 1 or not 0 < percent <= 100:
        raise ConfigurationError(
            "shingles need at least one word, and the percentage must lie in (0, 100]"
        )
    blocks = partition_into_blocks(select_keyed_texts(docs))
    extract_keys = partial(_extract_shingles, width=width)
    build_sets = partial(_build_ordered_sets, percent=percent)
    with workspace(docs.sparkSession) as persist:
        sets = persist(
            map_blocks_with_frequencies(
                blocks, extract_keys, build_sets, _SET_SCHEMA, keys_per_byte=1 / 6
            )
        )
        candidates = sets.filter("home IS NOT NULL")
        distinct_sets = persist(
            candidates.groupBy(
                "fingerprint", "size", "home", "typicality", "neighbourhoods"
            )
            .agg(F.min("doc_id").alias("doc_id"))
            .withColumn(
                "weight", least((col("size") + _SET_WEIGHT) / cell_weight, lit(0.5))
            )
        )
        canonical_ids = distinct_sets.selectExpr("fingerprint", "doc_id AS first")
        cross_block_edges = _join_with_salting(
            candidates.select("doc_id", "fingerprint"), canonical_ids, "fingerprint"
        ).select("doc_id", "first")
        duplicate_edges = cross_block_edges.union(sets.select("doc_id", "copy_of"))
        primary_edges = _find_similarity_edges(
            persist(_assign_primary_cells(distinct_sets, persist)), candidates, percent
        )
        components = connected_components(primary_edges.union(duplicate_edges), persist)
        remaining_cells = persist(
            _assign_remaining_cells(distinct_sets, components, persist)
        )
        if not remaining_cells.isEmpty():
            components = connected_components(
                components.union(
                    _find_similarity_edges(remaining_cells, candidates, percent)
                ),
                persist,
            )
        grouped = _join_with_salting(
            sets.select("doc_id", "copies", "size"), components, "doc_id", "left"
        ).selectExpr(
            "doc_id",
            "copies",
            "size AS n_shingles",
            "coalesce(component_id, doc_id) AS component_id",
        )
        return explode_copies(materialize(grouped)).drop("copy")


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 80
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group, breaking ties by text.

    All columns are preserved, and all rows with a null id are kept.
    """
    canonical_ids = (
        group_near_duplicates(docs, width, percent)
        .filter("doc_id = component_id")
        .select("doc_id")
        .distinct()
    )
    row_number = expr(
        "row_number() OVER (PARTITION BY doc_id ORDER BY row.text NULLS LAST)"
    )
    # Rank before the join so that each task shuffles only one row for a heavily duplicated id.
    deduplicated = (
        docs.select("doc_id", struct(docs["*"]).alias("row"))
        .withColumn("place", row_number)
        .filter("place = 1")
    )
    return (
        deduplicated.join(canonical_ids, "doc_id")
        .select("row.*")
        .union(docs.filter("doc_id IS NULL"))
    )


def _extract_shingles(block: pa.Table, width: int) -> Shingles:
    words = word_hashes(ascii_lower(Ragged.from_arrow(block["text"])))
    hashes = window_hashes(words.values, width)
    for n_words in range(1, width):
        short_rows = np.flatnonzero(words.lengths == n_words)
        hashes[words.bounds[short_rows]] = window_hashes(
            words.take(short_rows).values, n_words
        )[::n_words]
    n_shingles = np.maximum(words.lengths - width + 1, words.lengths > 0)
    shingles = Ragged(
        hashes[concat_ranges(words.bounds[:-1], n_shingles)],
        lengths_to_offsets(n_shingles),
    )
    for doc_shingles in shingles:
        doc_shingles.sort()
    rows = shingles.owners()
    distinct_idx = find_run_offsets(shingles.values, rows)[:-1]
    return Shingles(shingles.values[distinct_idx], rows[distinct_idx])


def _build_ordered_sets(
    block: pa.Table, shingles: Shingles, census: KeyFrequencies, percent: int
) -> Iterator[Columns]:
    """Yield each row's set size and, for candidates, its ordered set or the id of the block's first identical set."""
    bounds = np.searchsorted(shingles.holders, np.arange(len(block) + 1))
    keys, counts, owners = (
        Ragged(values, bounds) for values in (shingles.keys, *census)
    )
    sizes = keys.lengths
    is_candidate = (100 * keys.count(census.counts > 0) >= percent * sizes) & (
        sizes > 0
    )
    set_fields = [(None,) * 6] * len(block)
    id_by_fingerprint = {}
    for row in np.flatnonzero(is_candidate & block["doc_id"].is_valid().to_numpy()):
        fingerprint = xxhash.xxh3_128_digest(keys[row])
        if fingerprint in id_by_fingerprint:
            set_fields[row] = id_by_fingerprint[fingerprint], *set_fields[row][1:]
        else:
            set_fields[row] = (
                None,
                fingerprint,
                *_build_ordered_set(keys[row], counts[row], owners[row], percent),
            )
            id_by_fingerprint[fingerprint] = block["doc_id"][row].as_py()
    yield block["doc_id"], block["copies"], sizes, *zip(*set_fields, strict=True)


def _build_ordered_set(
    keys: np.ndarray, counts: np.ndarray, owners: np.ndarray, percent: int
) -> tuple:
    # A token is a shared shingle's hash with its log2 frequency in the high bits, so rare shingles sort first.
    shared_idx = np.flatnonzero(counts)
    log_counts = np.frexp(counts[shared_idx] - 1)[1].astype(np.uint64)
    tokens = log_counts << 58 | keys[shared_idx] >> 6
    order = np.argsort(tokens)
    owner_ids, first_positions, owner_counts = np.unique(
        owners[shared_idx[order]], return_index=True, return_counts=True
    )
    # Positional filter: two sets can overlap in at most the tokens from their first common token onwards.
    max_overlaps = len(tokens) - first_positions
    in_prefix = 100 * max_overlaps >= percent * len(keys)
    max_match_sizes = max_overlaps * (100 + percent) // percent - len(keys)
    neighbourhoods = list(
        zip(
            owner_ids[in_prefix].tolist(),
            max_match_sizes[in_prefix].tolist(),
            strict=True,
        )
    )
    return (
        tokens[order].tobytes(),
        int(owner_ids[owner_counts.argmax()]),
        int(log_counts.sum()) / len(keys),
        neighbourhoods,
    )


def _assign_primary_cells(distinct_sets: DataFrame, persist: Materializer) -> DataFrame:
    """Assign each set to one cell of its ``home`` group, replicating the group's most typical set to all its cells."""
    group_stats = persist(
        distinct_sets.groupBy("home")
        .agg(
            *map(
                expr,
                [
                    "count(*) AS n",
                    "ceil(sum(weight)) AS n_cells",
                    "max((typicality, fingerprint)) AS hub",
                ],
            )
        )
        .filter("n > 1")
    )
    parts_expr = "if(fingerprint = hub.fingerprint, sequence(0, n_cells - 1), array(pmod(xxhash64(fingerprint), n_cells)))"
    return (
        _join_with_salting(distinct_sets, group_stats, "home")
        .selectExpr("*", f"explode({parts_expr}) AS part")
        .selectExpr(
            "xxhash64(home, part) AS cell",
            *_SET_COLUMNS,
            "doc_id AS label",
            "'both' AS role",
        )
    )


def _assign_remaining_cells(
    distinct_sets: DataFrame, components: DataFrame, persist: Materializer
) -> DataFrame:
    """Co-locate in a cell every pair of unconnected sets that share a neighbourhood and pass the size filter."""
    members = persist(
        _join_with_salting(distinct_sets, components, "doc_id", "left").selectExpr(
            *_SET_COLUMNS,
            "weight",
            "coalesce(component_id, doc_id) AS label",
            "inline(neighbourhoods)",
        )
    )
    size_bounds = F.min("size").alias("least"), F.max("reach").alias("most")
    size_filter = "reach >= least AND size <= most"
    multi_component_groups = persist(
        members.groupBy("neighbourhood", "label")
        .agg(
            count("*").alias("n"),
            F.min("size").alias("size"),
            F.max("reach").alias("reach"),
        )
        .groupBy("neighbourhood")
        .agg(
            expr("max((n, label)).label AS main"),
            count("*").alias("n_labels"),
            *size_bounds,
        )
        .filter("n_labels > 1")
    )
    eligible = _join_with_salting(
        members, multi_component_groups, "neighbourhood"
    ).filter(size_filter)
    eligible = persist(
        eligible.selectExpr(*members.columns, "label != main AS is_outside")
    )

    probe_stats = (
        eligible.filter("is_outside")
        .groupBy("neighbourhood")
        .agg(expr("ceil(sum(weight)) AS n_batches"), *size_bounds)
    )
    tree_counts = eligible.groupBy("neighbourhood").agg(
        expr("ceil(sum(weight)) AS n_trees")
    )
    with_grid_size = _join_with_salting(
        eligible,
        persist(probe_stats.join(tree_counts, "neighbourhood")),
        "neighbourhood",
    )
    bucket_sql = "pmod(xxhash64(fingerprint), {}) AS {}"
    replicate_sql = "explode(sequence(0, {} - 1)) AS {}"
    probes = with_grid_size.filter("is_outside").selectExpr(
        "*",
        bucket_sql.format("n_batches", "batch"),
        replicate_sql.format("n_trees", "tree"),
        "'probe' AS role",
    )
    indexed = with_grid_size.filter(size_filter).selectExpr(
        "*",
        replicate_sql.format("n_batches", "batch"),
        bucket_sql.format("n_trees", "tree"),
        "'tree' AS role",
    )
    return probes.union(indexed).selectExpr(
        "xxhash64(neighbourhood, batch, tree) AS cell", *_SET_COLUMNS, "label", "role"
    )


def _join_with_salting(
    left: DataFrame, right: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    return salted_join(left, right, [key], how, hot_left=find_hot_keys(left, [key]))


def _find_similarity_edges(
    cells: DataFrame, candidates: DataFrame, percent: int
) -> DataFrame:
    """Return enough edges between labels to connect all similar sets within each cell."""
    n_bytes = cells.agg(F.sum(8 * col("size"))).first()[0] or 0
    n_tasks = estimate_num_tasks(cells.sparkSession, n_bytes)
    shard = pmod("cell", lit(max(n_tasks, math.ceil(n_bytes / _SHARD_BYTES)))).cast(
        "int"
    )
    with_tokens = cells.hint("merge").join(
        candidates.select("doc_id", "fingerprint", "tokens"), ["doc_id", "fingerprint"]
    )
    sharded = with_tokens.select(
        shard.alias("shard"), "cell", "label", "role", "size", "tokens"
    )
    return map_groups(
        sharded,
        "shard",
        n_tasks,
        partial(_self_join_cells, percent=percent),
        "label long, linked long",
    )


def _self_join_cells(shard: pa.Table, percent: int) -> Iterator[Columns]:
    shard = shard.sort_by("cell")
    tokens = Ragged.from_arrow(shard["tokens"], np.uint64)
    sizes, roles, labels = (
        shard[name].to_numpy() for name in ("size", "role", "label")
    )
    merged_labels = labels.copy()
    for start, end in pairwise(find_run_offsets(shard["cell"].to_numpy())):
        build_rows, probe_rows = (
            np.flatnonzero(roles[start:end] != excluded_role)
            for excluded_role in ("probe", "tree")
        )
        if not len(build_rows) or not len(probe_rows):
            continue
        vocabulary, token_ids = np.unique(
            tokens.values[tokens.bounds[start] : tokens.bounds[end]],
            return_inverse=True,
        )
        sets = Ragged(token_ids, tokens.bounds[start : end + 1] - tokens.bounds[start])
        set_sizes = sizes[start:end]
        tree = build_tree(sets.take(build_rows), set_sizes[build_rows])
        cell_labels = merged_labels[start:end]
        for build_idx, matches in find_similar_sets(
            tree, sets.take(probe_rows), set_sizes[probe_rows], len(vocabulary), percent
        ):
            linked_labels = {
                cell_labels[build_rows[build_idx]],
                *cell_labels[probe_rows[matches]].tolist(),
            }
            if len(linked_labels) > 1:
                cell_labels[np.isin(cell_labels, list(linked_labels))] = min(
                    linked_labels
                )
    yield labels[merged_labels != labels], merged_labels[merged_labels != labels]
