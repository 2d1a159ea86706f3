"""Brute-force reference implementations of the operators, over lists of ``(doc_id, text)``."""

import re
from collections import Counter, defaultdict
from collections.abc import Callable, Sequence
from itertools import combinations, groupby

Row = tuple[int | None, str | None]


def words_of(text: str | None) -> tuple[str, ...]:
    return tuple(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def bytes_of(text: str | None) -> bytes:
    return (text or "").encode()


def remove_duplicate_spans(
    rows: Sequence[Row], tokenize: Callable[[str | None], Sequence], window_size: int
) -> list[tuple]:
    """Remove token windows that also occur in a document with a lower id.

    Return ``(doc_id, tokens, removed_spans, remaining_tokens)`` for each row.
    """
    tokenized_rows = [(doc_id, tokenize(text)) for doc_id, text in rows]
    min_id_by_window = {}
    for doc_id, tokens in sorted(row for row in tokenized_rows if row[0] is not None):
        for start in range(len(tokens) - window_size + 1):
            min_id_by_window.setdefault(tokens[start : start + window_size], doc_id)
    results = []
    for doc_id, tokens in tokenized_rows:
        removal_mask = [False] * len(tokens)
        for start in range(len(tokens) - window_size + 1):
            if (
                doc_id is not None
                and min_id_by_window[tokens[start : start + window_size]] < doc_id
            ):
                removal_mask[start : start + window_size] = [True] * window_size
        removed_runs = [
            list(run)
            for is_removed, run in groupby(range(len(tokens)), removal_mask.__getitem__)
            if is_removed
        ]
        remaining_tokens = [
            token for token, is_removed in zip(tokens, removal_mask) if not is_removed
        ]
        results.append(
            (
                doc_id,
                tokens,
                [(run[0], run[-1] + 1) for run in removed_runs],
                remaining_tokens,
            )
        )
    return results


def get_shingles(text: str | None, width: int) -> set[tuple[bytes, ...]]:
    words = tuple(bytes_of(text).lower().split())
    return {
        words[start : start + width]
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def find_connected_components(edges: Sequence[tuple[int, int]]) -> Callable[[int], int]:
    parents: dict[int, int] = {}

    def find_root(node: int) -> int:
        while node in parents:
            node = parents[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        if low != high:
            parents[high] = low
    return find_root


def find_near_duplicate_groups(
    rows: Sequence[Row], width: int, percent: int
) -> list[tuple]:
    shingle_sets = [get_shingles(text, width) for _, text in rows]
    inverted_index = defaultdict(list)
    for row_index, shingles in enumerate(shingle_sets):
        for shingle in shingles if rows[row_index][0] is not None else ():
            inverted_index[shingle].append(row_index)
    overlaps = Counter(
        pair
        for postings in inverted_index.values()
        for pair in combinations(postings, 2)
    )
    find_root = find_connected_components(
        [
            (rows[a][0], rows[b][0])
            for (a, b), n_shared in overlaps.items()
            if 100 * n_shared
            >= percent * (len(shingle_sets[a]) + len(shingle_sets[b]) - n_shared)
        ]
    )
    return [
        (doc_id, len(shingles), find_root(doc_id))
        for (doc_id, _), shingles in zip(rows, shingle_sets)
    ]


def find_plain_identifiers(text: str) -> list[tuple[str, int, int]]:
    def extract_digits(candidate: str) -> list[int]:
        return [int(digit) for digit in re.findall("[0-9]", candidate)]

    def passes_luhn(candidate: str) -> bool:
        doubled = [0, 2, 4, 6, 8, 1, 3, 5, 7, 9]
        return (
            sum(
                doubled[digit] if i % 2 else digit
                for i, digit in enumerate(extract_digits(candidate)[::-1])
            )
            % 10
            == 0
        )

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda candidate: max(map(int, candidate.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda candidate: 16 <= len(extract_digits(candidate)) <= 19
            and passes_luhn(candidate),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda candidate: 8 <= len(extract_digits(candidate)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def text_statistics(text: str | None) -> tuple[int, ...]:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = [words[start : start + 8] for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def find_verbatim_leaks(
    rows: Sequence[Row], benchmark_items: Sequence[Row]
) -> set[int | None]:
    """Return the ids of rows that contain a benchmark item verbatim, ignoring case and punctuation."""

    def normalise(text: str | None) -> str:
        return f" {' '.join(re.findall(r'[^\W_]+', (text or '').lower()))} "

    normalised_items = [normalise(text) for _, text in benchmark_items if text]
    return {
        doc_id
        for doc_id, text in rows
        if any(map(normalise(text).__contains__, normalised_items))
    }
