"""Language identification with a byte-level convolutional network."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, xxhash64

from panelrisk.errors import ConfigurationError
from panelrisk.llm.arrays import Ragged, concat_ranges
from panelrisk.llm.convnet import (
    PADDING_BYTE,
    WINDOW_BYTES,
    ByteConvNet,
    split_into_windows,
    train_network,
)
from panelrisk.llm.execution import Columns, map_batches, with_text_columns
from panelrisk.llm.words import ascii_lower, mix_bits

UNDETERMINED = "und"
_LETTER_RE = regex.compile(r"\p{L}")
_MAX_LANGUAGES = 1_000


@dataclass(frozen=True)
class LanguageModel:
    """A classifier and the language label of each class. ``network`` is None if there are no languages."""

    languages: tuple[str, ...]
    network: ByteConvNet | None

    def predict(self, texts: pa.Array) -> Columns:
        """Return each text's most likely language and its mean probability over windows, weighted by letter count."""
        if self.network is None:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        windows, text_indices = split_into_windows(
            ascii_lower(Ragged.from_arrow(texts))
        )
        letter_counts = (
            (windows - ord("a") < 26) | ((windows >= 0x80) & (windows != PADDING_BYTE))
        ).sum(axis=1)
        scores = np.zeros((len(texts), len(self.languages)))
        np.add.at(
            scores,
            text_indices,
            self.network.probabilities(windows) * letter_counts[:, None],
        )
        has_letter = np.array(
            [_LETTER_RE.search(text) is not None for text in texts.to_pylist()]
        )
        return (
            np.where(
                has_letter,
                np.array(self.languages)[scores.argmax(axis=1)],
                UNDETERMINED,
            ),
            np.divide(
                scores.max(axis=1),
                scores.sum(axis=1),
                out=np.zeros(len(texts)),
                where=has_letter,
            ),
        )


def fit_language_model(
    labelled_df: DataFrame, max_windows: int = 40_000, steps: int = 800
) -> LanguageModel:
    """Train a language classifier on rows with a non-null ``lang`` and at least one letter in ``text``.

    Training uses at most ``max_windows`` windows, split equally across languages. They are sampled by hash from all
    parts of the texts, so the model does not depend on partitioning. Increase ``max_windows`` and ``steps`` as the
    number of languages grows. With no valid training rows, the model labels every text as undetermined.
    """
    valid_df = labelled_df.select(col("lang").cast("string"), "text").filter(
        r"lang IS NOT NULL AND text RLIKE r'\p{L}'"
    )
    seeded_df = valid_df.withColumn("seed", xxhash64("text"))
    language_stats = (
        seeded_df.groupBy("lang")
        .agg(count("*"), F.min("seed"))
        .orderBy("lang")
        .take(_MAX_LANGUAGES + 1)
    )
    if len(language_stats) > min(_MAX_LANGUAGES, max_windows):
        raise ConfigurationError(
            f"lang has over {min(_MAX_LANGUAGES, max_windows)} different values"
        )
    if not language_stats:
        return LanguageModel((), None)
    languages, n_texts, min_seeds = zip(*language_stats, strict=True)
    sample_df = _sample_windows(
        seeded_df,
        languages,
        max_windows / len(languages) / np.array(n_texts),
        min_seeds,
    )
    training_table = sample_df.orderBy("draw", "class").limit(max_windows).toArrow()
    windows = Ragged.from_arrow(training_table["window"]).values.reshape(
        -1, WINDOW_BYTES
    )
    return LanguageModel(
        languages,
        train_network(
            windows, training_table["class"].to_numpy(), len(languages), steps
        ),
    )


def identify_languages(docs_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``lang_score`` (0 to 1), predicted from the full ``text`` and no other column.

    Texts that are null or contain no letters get ``und`` with score 0. Ties are broken alphabetically. All rows
    and columns are preserved, except that existing columns with these two names are replaced.
    """
    return with_text_columns(
        docs_df, model.predict, "lang_pred string, lang_score double"
    )


def filter_by_language_score(
    docs_df: DataFrame, model: LanguageModel, min_score: float = 0.4
) -> DataFrame:
    """Keep the rows, unmodified, for which :func:`identify_languages` detects a language with ``min_score`` or more."""

    def filter_batch(batch: pa.RecordBatch) -> Columns:
        _, scores = model.predict(batch["text"].fill_null(""))
        return batch.filter((scores > 0) & (scores >= min_score)).columns

    return map_batches(docs_df, filter_batch, docs_df.schema)


def _sample_windows(
    seeded_df: DataFrame,
    languages: tuple[str, ...],
    windows_per_text: np.ndarray,
    min_seeds: tuple[int, ...],
) -> DataFrame:
    """Sample about ``windows_per_text`` windows (set per language) from each text, each with a hash as its sort key."""

    def sample_batch(batch: pa.RecordBatch) -> Columns:
        labels = pc.index_in(batch["lang"], pa.array(languages)).to_numpy()
        seeds = batch["seed"].to_numpy()
        # Round each text's quota up or down by hash. Duplicates share a hash and could all round down to zero,
        # so always include one text per language.
        quotas = np.maximum(
            np.floor(windows_per_text[labels] + mix_bits(seeds) / 2.0**64),
            np.isin(seeds, min_seeds),
        )
        sampled_rows = np.flatnonzero(quotas)
        windows, text_indices = split_into_windows(
            ascii_lower(Ragged.from_arrow(batch["text"].take(sampled_rows)))
        )
        row_indices = sampled_rows[text_indices]
        window_positions = concat_ranges(0, np.bincount(text_indices))
        sort_keys = mix_bits(seeds[row_indices] + window_positions + 1)
        sample_indices = np.lexsort((sort_keys, row_indices))[
            window_positions < quotas[row_indices]
        ]
        sampled_windows = Ragged(
            windows[sample_indices].ravel(),
            np.arange(len(sample_indices) + 1) * WINDOW_BYTES,
        ).to_arrow()
        return (
            labels[row_indices[sample_indices]],
            sampled_windows,
            sort_keys[sample_indices].view(np.int64),
        )

    return map_batches(seeded_df, sample_batch, "class int, window binary, draw long")
