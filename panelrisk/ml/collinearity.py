"""Correlation-based feature selection to remove collinear features."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from panelrisk.ml.moments import correlation_matrix

COLLINEARITY_THRESHOLD = 0.75
# Compare correlations at this many decimals to ignore floating-point noise from summation order.
_ROUNDING_DIGITS = 12


class FeatureSelectionResult(NamedTuple):
    """Whether a feature was selected, and the statistics behind the decision."""

    feature: str
    target_corr: float
    group_size: int
    kept: bool


def screen_collinear_features(
    df: DataFrame,
    feature_cols: Sequence[str],
    target_col: str,
    threshold: float = COLLINEARITY_THRESHOLD,
) -> list[FeatureSelectionResult]:
    """Select the feature most correlated with the target from each group of collinear features.

    A feature's group contains itself and every feature whose absolute correlation with it is at least
    ``threshold``. A feature is dropped unless it ranks first in every group it belongs to. Ties are broken in
    favour of the earlier feature.
    """
    abs_corr = np.abs(
        np.nan_to_num(correlation_matrix(df, feature_cols, target_col)[0])
    )
    target_corr = abs_corr[-1, :-1]
    groups = (abs_corr[:-1, :-1].round(_ROUNDING_DIGITS) >= threshold) | np.eye(
        len(feature_cols), dtype=bool
    )
    best_in_group = np.where(groups, target_corr.round(_ROUNDING_DIGITS), -1).argmax(
        axis=1
    )
    return [
        FeatureSelectionResult(
            name,
            float(target_corr[i]),
            int(groups[i].sum()),
            bool((best_in_group[groups[i]] == i).all()),
        )
        for i, name in enumerate(feature_cols)
    ]
