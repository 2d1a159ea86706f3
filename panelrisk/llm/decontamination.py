"""Detect verbatim and paraphrased benchmark items in documents.

Each document passage is compared with the benchmark passages by cosine similarity in a latent semantic space.
The text around each candidate is then aligned with the full item, and that alignment alone determines a match.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat_ws,
    expr,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from panelrisk.llm.arrays import Ragged, find_run_offsets
from panelrisk.llm.execution import (
    ROW_BYTES,
    Columns,
    select_keyed_texts,
    map_batches,
    row_key,
)
from panelrisk.llm.latent import (
    HALF_PASSAGE_WORDS,
    LatentSpace,
    fit_latent_space,
    hash_normalised_words,
)
from panelrisk.operators.datasets import union_by_name
from panelrisk.operators.joins import Lookup
from panelrisk.runtime import materialize

# If an item has no answer, this many trailing words are treated as its answer.
_TRAILING_WORDS = 5
_ROW_JOIN_KEYS = ("join_id", "row_key")
_LEAK_SCHEMA = "doc_id long, row_key long, item_id long, cosine double, overlap double, has_run boolean, has_answer boolean"


class LeakRules(NamedTuple):
    """Thresholds for detecting benchmark leaks.

    A passage is a candidate if its similarity is at least ``min_cosine``. Its overlap is the fraction of the item's
    IDF weight covered by their longest common subsequence. It is a leak if the overlap reaches ``min_overlap``, if
    it reaches ``min_overlap_with_answer`` and the answer is present, or if ``min_run`` consecutive item words match.
    Items shorter than ``min_words`` words are ignored because they would match by chance.
    """

    min_cosine: float = 0.45
    min_overlap: float = 0.7
    min_overlap_with_answer: float = 0.5
    min_run: int = 13
    min_words: int = 6


def weighted_lcs(
    item_words: np.ndarray, weights: np.ndarray, text_words: np.ndarray
) -> float:
    """Return the maximum total weight of a common subsequence of the item's and the text's words."""
    scores = np.zeros(len(text_words) + 1)
    for word, weight in zip(item_words, weights, strict=True):
        np.maximum.accumulate(
            np.maximum(scores[1:], scores[:-1] + weight * (text_words == word)),
            out=scores[1:],
        )
    return float(scores[-1])


class BenchmarkIndex:
    """A size-bounded benchmark shard with its passage embeddings."""

    def __init__(self, items: pa.Table, space: LatentSpace, rules: LeakRules) -> None:
        items = items.filter(
            hash_normalised_words(items["text"]).lengths >= max(rules.min_words, 1)
        ).sort_by("item_id")
        self._space = space
        self._rules = rules
        self._ids = items["item_id"].combine_chunks()
        self._words = hash_normalised_words(items["text"])
        self._answers = hash_normalised_words(items["answer"])
        self._weights = Ragged(
            space.weights(self._words.values).astype(float), self._words.bounds
        )
        empty_batch = np.empty(0, np.int64), np.empty(0, np.int64), space.basis[:0]
        self._items, self._starts, vectors = map(
            np.concatenate, zip(empty_batch, *space.embed(self._words), strict=True)
        )
        self._vectors = np.ascontiguousarray(vectors.T)

    def leaks(self, batch: pa.RecordBatch) -> Columns:
        """Return the best confirmed match for each (text, item) pair."""
        words = hash_normalised_words(batch["text"])
        best_matches = {}
        for text_index, item_index, start, cosine in self._candidates(words):
            item_length = len(self._words[item_index])
            margin = (
                item_length // 2
                + 2 * HALF_PASSAGE_WORDS
                + len(self._answers[item_index])
            )
            if match := self._confirm(
                item_index,
                words[text_index][
                    max(start - margin, 0) : start + item_length + margin
                ],
            ):
                best_matches[text_index, item_index] = max(
                    best_matches.get((text_index, item_index), ()), (*match, cosine)
                )
        text_indices, item_indices = (
            np.array(list(best_matches), np.int64).reshape(-1, 2).T
        )
        overlap, has_run, has_answer, cosine = (
            np.array(list(best_matches.values())).reshape(-1, 4).T
        )
        keys = (
            batch["doc_id"].take(text_indices),
            batch["row_key"].take(text_indices),
            self._ids.take(item_indices),
        )
        return *keys, cosine, overlap, has_run > 0, has_answer > 0

    def _candidates(self, words: Ragged) -> Iterator[tuple[int, int, int, float]]:
        """Yield (text index, item index, estimated start in the text, highest cosine similarity) per candidate."""
        for text_indices, starts, vectors in self._space.embed(words):
            cosines = (vectors @ self._vectors).ravel()
            hit_indices = np.flatnonzero(cosines >= self._rules.min_cosine)
            text_passages, item_passages = np.divmod(hit_indices, len(self._items))
            candidates = (
                text_indices[text_passages],
                self._items[item_passages],
                starts[text_passages] - self._starts[item_passages],
                cosines[hit_indices],
            )
            group_keys = (
                candidates[2] // (2 * HALF_PASSAGE_WORDS),
                candidates[1],
                candidates[0],
            )
            order = np.lexsort((-candidates[3], *group_keys))
            best_indices = order[
                find_run_offsets(*(key[order] for key in group_keys))[:-1]
            ]
            yield from zip(
                *(column[best_indices].tolist() for column in candidates), strict=True
            )

    def _confirm(
        self, item_index: int, region: np.ndarray
    ) -> tuple[float, bool, bool] | None:
        rules = self._rules
        words = self._words[item_index]
        weights = self._weights[item_index]
        sorted_region = np.sort(region)
        in_region = (
            sorted_region.take(np.searchsorted(sorted_region, words), mode="clip")
            == words
        )
        min_threshold = min(rules.min_overlap, rules.min_overlap_with_answer)
        if (
            weights @ in_region < min_threshold * weights.sum()
            and b"\x01" * rules.min_run not in in_region.tobytes()
        ):
            return None
        overlap = min(
            1.0,
            weighted_lcs(words[in_region], weights[in_region], region) / weights.sum(),
        )
        region_bytes = region.tobytes()
        answer = self._answers[item_index]
        ngrams = (
            words[start : start + rules.min_run]
            for start in range(len(words) - rules.min_run + 1)
        )
        has_run = any(ngram.tobytes() in region_bytes for ngram in ngrams)
        has_answer = (
            answer if len(answer) else words[-_TRAILING_WORDS:]
        ).tobytes() in region_bytes
        is_leak = has_run or overlap >= (
            min_threshold if has_answer else rules.min_overlap
        )
        return (overlap, has_run, has_answer) if is_leak else None


def find_leaks(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    rules: LeakRules = LeakRules(),
    space: LatentSpace | None = None,
    shard_bytes: int = 2**20,
) -> DataFrame:
    """Return one row per document and leaked item, with ``cosine``, ``overlap``, ``has_run`` and ``has_answer``.

    The benchmark has an integer ``item_id``, a ``text`` and an optional ``answer`` column. It is sent to the tasks
    in shards of about ``shard_bytes``, each requiring one pass over the documents. If ``space`` is omitted, it is
    fitted on the documents. Null and empty texts on either side never match.
    """
    space = space or fit_latent_space(docs_df)
    answer_expr = "answer" if "answer" in benchmark_df.columns else "NULL"
    items_df = benchmark_df.selectExpr(
        "bigint(item_id)", "string(text)", f"string({answer_expr}) AS answer"
    )
    n_bytes = (
        items_df.agg(
            F.sum(octet_length(concat_ws("", "text", "answer")) + ROW_BYTES)
        ).first()[0]
        or 1
    )
    n_shards = math.ceil(n_bytes / shard_bytes)
    leak_dfs = []
    for shard_id in range(n_shards):
        shard = (
            items_df.filter(
                pmod(xxhash64(*items_df.columns), lit(n_shards)) == shard_id
            )
            .distinct()
            .toArrow()
        )
        leak_dfs.append(
            materialize(
                map_batches(
                    select_keyed_texts(docs_df),
                    BenchmarkIndex(shard, space, rules).leaks,
                    _LEAK_SCHEMA,
                )
            )
        )
    return union_by_name(leak_dfs)


def flag_contaminated(
    docs_df: DataFrame, benchmark_df: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Return each row's ``doc_id``, a ``contaminated`` flag, and the ``item_id`` and ``overlap`` of its top leak.

    Ties on overlap are broken by the smallest item id. Each row is evaluated on its own text, even if its id is
    null or duplicated. An empty benchmark flags nothing. Other columns are ignored.
    """
    keyed_df = select_keyed_texts(docs_df).select(
        "doc_id", _null_safe_join_id(), "row_key"
    )
    flagged_df = _build_top_leak_lookup(docs_df, benchmark_df, rules).attach(
        keyed_df, _ROW_JOIN_KEYS, "left"
    )
    return flagged_df.selectExpr(
        "doc_id", "overlap IS NOT NULL AS contaminated", "item_id", "overlap"
    )


def drop_contaminated(
    docs_df: DataFrame, benchmark_df: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Drop the rows that :func:`flag_contaminated` would flag, preserving all columns."""
    keyed_df = docs_df.select(
        _null_safe_join_id(),
        row_key(docs_df).alias("row_key"),
        struct(docs_df["*"]).alias("row"),
    )
    return (
        _build_top_leak_lookup(docs_df, benchmark_df, rules)
        .attach(keyed_df, _ROW_JOIN_KEYS, "left")
        .filter("overlap IS NULL")
        .select("row.*")
    )


def _build_top_leak_lookup(
    docs_df: DataFrame, benchmark_df: DataFrame, rules: LeakRules
) -> Lookup:
    return Lookup.of(
        find_leaks(docs_df, benchmark_df, rules)
        .groupBy(_null_safe_join_id(), "row_key")
        .agg(expr("min((-overlap AS rank, item_id, overlap)) AS leak"))
        .select(*_ROW_JOIN_KEYS, "leak.item_id", "leak.overlap")
    )


def _null_safe_join_id() -> Column:
    """Coalesce a null ``doc_id`` to 0 for use as a join key. The row key distinguishes a null id from id 0."""
    return expr("coalesce(bigint(doc_id), 0) AS join_id")
