"""Language-independent text quality features: length, character classes, word statistics and repetition."""

import string

import numpy as np

from panelrisk.llm.arrays import Ragged
from panelrisk.llm.words import span_hashes, window_hashes, word_hashes, word_spans

_CHARACTER_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "line_breaks": "\n",
    "full_stops": ".",
    "commas": ",;:",
    "exclamations": "!?",
    "bars": "|\t",
    "symbols": "#*$%&^~",
    "brackets": "<>{}[]()",
    "operators": "=+/\\_@",
}
_CLASS_OF_BYTE = np.array(
    [
        next(
            (
                class_id
                for class_id, chars in enumerate(_CHARACTER_CLASSES.values(), 1)
                if chr(byte) in chars
            ),
            0,
        )
        for byte in range(256)
    ],
    np.uint8,
)
_SHORT_TEXT_THRESHOLDS = (5, 20, 50)
_RATIO_FEATURES = (
    *_CHARACTER_CLASSES,
    "short_words",
    "long_words",
    "doubled_words",
    "repeated_words",
    "repeated_phrases",
    "repeated_lines",
)
FEATURES = (
    "log_words",
    "log_word_length",
    *(f"short_of_{threshold}_words" for threshold in _SHORT_TEXT_THRESHOLDS),
    *_RATIO_FEATURES,
    *(f"root_{name}" for name in _RATIO_FEATURES),
)


def text_features(texts: Ragged) -> np.ndarray:
    """Return one row of :data:`FEATURES` per text. All ratio features are 0 for an empty text."""
    starts, lengths = word_spans(texts)
    words = Ragged(span_hashes(texts.values, starts.values, lengths), starts.bounds)
    lines = word_hashes(texts, texts.values != ord("\n"))
    text_indices = words.owners()
    n_words = np.maximum(words.lengths, 1)
    words_left = words.bounds[text_indices + 1] - np.arange(len(text_indices))

    classes = _CLASS_OF_BYTE[texts.values]
    n_bytes = np.maximum(texts.lengths, 1)
    ratios = np.column_stack(
        [
            *(
                texts.count(classes == i + 1) / n_bytes
                for i in range(len(_CHARACTER_CLASSES))
            ),
            words.count(lengths <= 3) / n_words,
            words.count(lengths >= 20) / n_words,
            words.count((words.values == np.roll(words.values, -1)) & (words_left > 1))
            / n_words,
            _count_duplicate_hashes(words.values, text_indices, len(texts)) / n_words,
            _count_duplicate_hashes(
                window_hashes(words.values, 5)[words_left >= 5],
                text_indices[words_left >= 5],
                len(texts),
            )
            / n_words,
            _count_duplicate_hashes(lines.values, lines.owners(), len(texts))
            / np.maximum(lines.lengths, 1),
        ]
    )
    log_words = np.log1p(words.lengths)
    shortfalls = [
        np.maximum(np.log1p(threshold) - log_words, 0)
        for threshold in _SHORT_TEXT_THRESHOLDS
    ]
    mean_word_length = np.bincount(text_indices, lengths, len(texts)) / n_words
    return np.column_stack(
        [log_words, np.log1p(mean_word_length), *shortfalls, ratios, np.sqrt(ratios)]
    )


def _count_duplicate_hashes(
    hashes: np.ndarray, text_indices: np.ndarray, n_texts: int
) -> np.ndarray:
    """Count the hashes in each text that duplicate an earlier one, comparing only the top 44 bits."""
    keys = np.sort((text_indices.astype(np.uint64) << 44) | (hashes >> 20))
    return np.bincount(
        (keys[1:][keys[1:] == keys[:-1]] >> 44).astype(np.int64), minlength=n_texts
    )
