"""Document quality ranking learned from pairwise preferences (Bradley and Terry, 1952).

A document's strength is linear in its features, and the probability that it is preferred to another is the logistic
function of the difference in strength. The steps are :func:`extract_document_features`, :func:`fit_ranker`,
:meth:`Ranker.score` and :func:`flag_top_ranked`; :func:`rank_by_labels` runs the pipeline from labelled examples.
"""

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    exp,
    expr,
    floor,
    lit,
    pmod,
    when,
    xxhash64,
)

from panelrisk.errors import ConfigurationError
from panelrisk.functions.sqltext import weighted_sum
from panelrisk.llm.arrays import Ragged
from panelrisk.llm.execution import (
    Columns,
    select_ids_and_texts,
    map_batches,
    stored,
    workspace,
)
from panelrisk.llm.logistic import fit_logistic
from panelrisk.llm.quality_features import FEATURES, text_features
from panelrisk.operators.joins import find_hot_keys, salted_join
from panelrisk.runtime import materialize

_LABELS_PER_BUCKET = 256
_SEARCH_BINS = 4_096


@dataclass(frozen=True)
class Ranker:
    """Feature weights, plus the linear calibration that maps a strength to the log-odds of a good document."""

    weights: tuple[float, ...]
    slope: float = 1.0
    intercept: float = 0.0

    def score(self, features_df: DataFrame) -> DataFrame:
        """Replace ``features`` with ``strength`` and ``score``, which increases with strength from 0 to 1."""
        strength = expr(
            weighted_sum(
                self.weights, (f"features[{i}]" for i in range(len(self.weights)))
            )
        )
        score = 1 / (1 + exp(-self.slope * col("strength") - self.intercept))
        return (
            features_df.withColumn("strength", strength)
            .withColumn("score", score)
            .drop("features")
        )


def extract_document_features(docs: DataFrame) -> DataFrame:
    """Return each document's ``doc_id`` and the ``features`` computed from its full text."""

    def extract_batch_features(batch: pa.RecordBatch) -> Columns:
        features = text_features(Ragged.from_arrow(batch["text"]))
        return batch["doc_id"], pa.ListArray.from_arrays(
            np.arange(len(batch) + 1) * len(FEATURES), features.ravel()
        )

    return map_batches(
        select_ids_and_texts(docs),
        extract_batch_features,
        "doc_id long, features array<double>",
    )


def build_preference_pairs(labels: DataFrame, partners: int = 4) -> DataFrame:
    """Build (``winner``, ``loser``) preference pairs from ``doc_id`` and the boolean ``good`` label.

    Documents are hashed into small buckets, where each is paired with about ``partners`` documents of the other
    class. The number of pairs therefore grows linearly with the number of labels.
    """
    n_buckets = max(1, labels.count() // _LABELS_PER_BUCKET)
    return (
        labels.groupBy(pmod(xxhash64("doc_id"), lit(n_buckets)))
        .agg(
            expr("sort_array(collect_set(doc_id) FILTER (WHERE good)) AS winners"),
            expr("sort_array(collect_set(doc_id) FILTER (WHERE NOT good)) AS losers"),
        )
        .filter("size(winners) > 0 AND size(losers) > 0")
        .selectExpr(
            "*",
            "explode(sequence(0, greatest(size(winners), size(losers)) - 1)) AS place",
        )
        .selectExpr(
            "*",
            f"explode(sequence(1, least({partners:d}, size(winners), size(losers)))) AS turn",
        )
        .selectExpr(
            "winners[place % size(winners)] AS winner",
            "losers[(place + turn) % size(losers)] AS loser",
        )
    )


def fit_ranker(
    features_df: DataFrame, pairs: DataFrame, penalty: float = 1e-3
) -> Ranker:
    """Minimise the logistic loss on the feature differences of all pairs, with a ridge ``penalty``.

    Pairs that reference a document missing from ``features_df`` are dropped. With no pairs, all strengths are 0.
    """
    with workspace(features_df.sparkSession) as store:
        pairs = store(pairs.select("winner", "loser"))
        doc_ids = pairs.selectExpr("explode(array(winner, loser)) AS doc_id").distinct()
        train_df = store(
            features_df.join(doc_ids, "doc_id")
            .groupBy("doc_id")
            .agg(F.min("features").alias("features"))
        )
        pair_features = pairs
        for side in pairs.columns:
            side_features = train_df.toDF(side, f"of_{side}")
            pair_features = salted_join(
                pair_features,
                side_features,
                [side],
                hot_left=find_hot_keys(pairs, [side]),
            )
        differences = pair_features.selectExpr(
            "zip_with(of_winner, of_loser, (a, b) -> a - b) AS inputs", "1D AS target"
        )
        # The variance floor prevents a near-constant training feature from getting a huge weight.
        variances = train_df.selectExpr(
            *(f"greatest(var_pop(features[{i}]), 1e-4)" for i in range(len(FEATURES)))
        )
        return Ranker(
            tuple(
                fit_logistic(
                    store(differences), penalty * np.array(variances.first())
                ).tolist()
            )
        )


def calibrate(ranker: Ranker, features_df: DataFrame, labels: DataFrame) -> Ranker:
    """Calibrate the score to the probability of ``good`` using Platt scaling (Platt, 1999)."""
    train_df = materialize(
        ranker.score(features_df).join(labels, "doc_id").select("strength", "good")
    )
    n_good, n_bad, mean = train_df.selectExpr(
        "count_if(good)", "count_if(NOT good)", "avg(strength)"
    ).first()
    if not n_good or not n_bad:
        return replace(
            ranker, slope=0.0, intercept=math.log((n_good + 1) / (n_bad + 1))
        )
    target = when(col("good"), (n_good + 1) / (n_good + 2)).otherwise(1 / (n_bad + 2))
    examples = train_df.select(
        array(col("strength") - mean, lit(1.0)).alias("inputs"), target.alias("target")
    )
    slope, centred_intercept = fit_logistic(examples, np.full(2, 1e-9)).tolist()
    return replace(
        ranker,
        slope=max(slope, 0.0),
        intercept=centred_intercept - max(slope, 0.0) * mean,
    )


def flag_top_ranked(scored_df: DataFrame, drop_fraction: float) -> DataFrame:
    """Add ``kept``, true where ``strength`` is at least its exact global ``drop_fraction`` quantile. Ties are kept."""
    if not 0 <= drop_fraction <= 1:
        raise ConfigurationError("the share to drop must lie between 0 and 1")
    strength = col("strength")
    agg_exprs = F.min(strength), F.max(strength), count(strength)
    low, high, n_rows = scored_df.agg(*agg_exprs).first()
    rank = min(int(drop_fraction * n_rows), n_rows - 1)
    # Each pass builds an equal-width histogram of the remaining range and narrows to the bin containing the rank.
    while low != high:
        bin_idx = floor((strength - low) / (high - low) * _SEARCH_BINS)
        bins = scored_df.filter(strength.between(low, high)).groupBy(bin_idx)
        for _, low, high, n_rows in sorted(bins.agg(*agg_exprs).collect()):
            if rank < n_rows:
                break
            rank -= n_rows
    return scored_df.withColumn("kept", strength >= lit(low))


def rank_by_labels(
    docs: DataFrame, labels: DataFrame, drop_fraction: float | None = None
) -> DataFrame:
    """Train a ranker on ``labels`` and return ``doc_id``, ``strength``, ``score`` and ``kept`` for every row.

    ``labels`` has the columns ``doc_id`` and ``quality`` (0 or 1). ``drop_fraction`` defaults to the fraction of
    negative labels. Scores depend only on the text, and null text is scored as an empty string. Null labels and
    ids with conflicting labels are excluded from training. With fewer than two classes, all rows get the same
    score and are kept. Rows with a null or duplicate id are scored normally, and other columns are ignored.
    """
    features_df = stored(extract_document_features(docs))
    labels = materialize(
        labels.select(col("doc_id").cast("long"), (col("quality") > 0).alias("good"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.min("good").alias("good"), F.max("good").alias("ever_good"))
        .filter("good = ever_good")
        .select("doc_id", "good")
    )
    if drop_fraction is None:
        drop_fraction = labels.selectExpr("avg(int(NOT good))").first()[0] or 0.0
    ranker = calibrate(
        fit_ranker(features_df, build_preference_pairs(labels)), features_df, labels
    )
    return flag_top_ranked(ranker.score(features_df), drop_fraction)
