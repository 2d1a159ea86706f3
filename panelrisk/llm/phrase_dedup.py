"""Word-level passage deduplication with Aho-Corasick automata.

Each shard verifies which passages are repeated across its texts, compiles them into an automaton, and scans its
texts to locate every occurrence. :mod:`panelrisk.llm.repeats` routes each document segment to the only shard whose
passages it can contain, so no document has to be scanned by every automaton.
"""

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame

from panelrisk.llm.arrays import Ragged, concat_ranges
from panelrisk.llm.repeats import DuplicateWindowSearch, remove_duplicate_spans
from panelrisk.llm.symbols import (
    WordBatch,
    dense_ranks,
    window_sort_keys,
    window_starts,
)

# Each word id is encoded as four characters for the automaton. Only the first has its high bit set, which aligns
# matches to word boundaries, and each uses a small alphabet, which keeps the trie nodes small.
_SHIFTS, _MASKS, _FLAGS = np.array(
    [[18, 12, 6, 0], [0x7F, 0x3F, 0x3F, 0x3F], [0x80, 0, 0, 0]], np.int32
)


def remove_repeated_passages(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Remove each word covered by a window of ``min_words`` words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared without normalisation. Duplicates are detected on the original
    input. Returns each row's ``doc_id``, ``n_words``, ``n_removed``, the maximal ``spans`` of removed words, and
    ``text``, the remaining words joined by single spaces.

    A null text has no words. Rows with the same id are not deduplicated against each other, and rows with a null id
    are excluded from matching. Other columns are ignored.
    """
    return remove_duplicate_spans(
        docs, DuplicateWindowSearch(WordBatch, min_words, _flag_duplicate_windows)
    ).selectExpr(
        "doc_id",
        "n_symbols AS n_words",
        "n_removed",
        "spans",
        "rtrim(string(kept)) AS text",
    )


def _flag_duplicate_windows(
    texts: WordBatch, doc_ids: np.ndarray, length: int
) -> np.ndarray:
    words = Ragged(texts.numbered(), texts.bounds)
    windows = window_starts(texts.bounds, length)
    starts, sizes = find_repeated_passages(words, doc_ids, length)
    passage_ids, positions = locate_passages(words, starts, sizes)
    match_doc_ids = doc_ids[words.owners()[positions]]
    min_doc_ids = np.full(len(starts), doc_ids[-1])
    np.minimum.at(min_doc_ids, passage_ids, match_doc_ids)

    in_later_doc = match_doc_ids > min_doc_ids[passage_ids]
    is_duplicate = np.zeros(len(words.values), bool)
    is_duplicate[
        concat_ranges(
            positions[in_later_doc], sizes[passage_ids[in_later_doc]] - length + 1
        )
    ] = True
    return is_duplicate[windows.values]


def find_repeated_passages(
    words: Ragged, doc_ids: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and size of one occurrence of each passage that appears in multiple documents.

    A passage is a maximal run of windows that always occur together. Every occurrence of a repeated window
    therefore lies in an occurrence of exactly one passage.
    """
    windows = window_starts(words.bounds, length)
    window_ids = dense_ranks(window_sort_keys(words.values, length)[windows.values])
    rows = windows.owners()
    next_ids = np.append(np.where(rows[1:] == rows[:-1], window_ids[1:], -1), -1)
    counts = np.bincount(window_ids)
    representatives = np.empty(len(counts), np.int64)
    representatives[window_ids] = np.arange(len(window_ids))

    def varies_by_occurrence(values: np.ndarray) -> np.ndarray:
        return (
            np.bincount(window_ids, values != values[representatives[window_ids]])[
                window_ids
            ]
            > 0
        )

    continues_run = (
        (next_ids >= 0)
        & ~varies_by_occurrence(next_ids)
        & (counts[window_ids] == counts[next_ids])
    )
    ends = np.flatnonzero(~continues_run) + 1
    starts = np.append(0, ends[:-1])
    is_selected = varies_by_occurrence(doc_ids[rows])[starts] & (
        representatives[window_ids[starts]] == starts
    )
    return (
        windows.values[starts[is_selected]],
        (ends - starts)[is_selected] + length - 1,
    )


def locate_passages(
    words: Ragged, starts: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the passage index and word position of every passage occurrence that lies within a single text."""
    if not len(starts):
        return starts, starts
    chars_per_word = len(_SHIFTS)
    encoded = (
        (words.values[:, None] >> _SHIFTS & _MASKS | _FLAGS)
        .astype(np.uint8)
        .tobytes()
        .decode("latin-1")
    )
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for passage_id, (start, size) in enumerate(
        zip(starts.tolist(), sizes.tolist(), strict=True)
    ):
        automaton.add_word(
            encoded[chars_per_word * start : chars_per_word * (start + size)],
            passage_id,
        )
    automaton.make_automaton()

    last_char_idx, passage_ids = np.fromiter(
        automaton.iter(encoded), np.dtype((np.int64, 2))
    ).T
    last_word_idx = last_char_idx // chars_per_word
    rows = words.owners()
    positions = last_word_idx + 1 - sizes[passage_ids]
    within_text = rows[positions] == rows[last_word_idx]
    return passage_ids[within_text], positions[within_text]
