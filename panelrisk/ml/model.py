"""The closure model pipeline: fitted preprocessing and a classifier, applied, saved and loaded together."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from panelrisk.errors import ConfigurationError, TooFewRowsError
from panelrisk.functions.draws import DEFAULT_SEED
from panelrisk.ml.classifiers import Classifier
from panelrisk.ml.collinearity import COLLINEARITY_THRESHOLD, screen_collinear_features
from panelrisk.ml.encoding import fit_encoder
from panelrisk.ml.imputation import FillMissing
from panelrisk.ml.oversampling import num_synthetic_rows, smote
from panelrisk.ml.stage import Stage
from panelrisk.ml.training import TrainingSet, count_classes
from panelrisk.operators.labels import get_status_columns
from panelrisk.runtime import materialize_as_parquet
from panelrisk.schema import COMPANY_MONTH_KEY, LABEL, MODEL_FEATURES
from panelrisk.sources.files import Folder

_MODEL_FILENAME = "model.json"


def _apply_stages(stages: Sequence[Stage], df: DataFrame) -> DataFrame:
    for stage in stages:
        df = stage.transform(df)
    return df


@dataclass(frozen=True)
class ClosureModel:
    """An imputer, categorical encoders and a scorer, all fitted from the same ``n_rows`` non-synthetic rows."""

    fill: FillMissing
    encoders: tuple[Stage, ...]
    scorer: Stage
    n_rows: int

    @property
    def columns(self) -> tuple[str, ...]:
        """The model's numeric and categorical input columns."""
        return self.fill.columns

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``n_filled``, ``score`` and ``prediction`` to every row, without refitting any stage."""
        return _apply_stages([self.fill, *self.encoders, self.scorer], df)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to the directory ``path``, which must not already contain a model."""
        stages = [
            {"kind": type(stage).__name__, "state": stage.store(f"{path}/stage_{i}")}
            for i, stage in enumerate([self.fill, *self.encoders, self.scorer])
        ]
        Folder(spark, path).publish_json(
            _MODEL_FILENAME, {"stages": stages, "n_rows": self.n_rows}
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ClosureModel":
        """Load a model from the directory ``path``."""
        metadata = Folder(spark, path).read_json(_MODEL_FILENAME)
        imputer, *encoders, scorer = (
            Stage.kinds[stage["kind"]].restore(
                spark, stage["state"], f"{path}/stage_{i}"
            )
            for i, stage in enumerate(metadata["stages"])
        )
        return cls(imputer, tuple(encoders), scorer, metadata["n_rows"])


class PreprocessedData(NamedTuple):
    """Fitted preprocessing stages and the resulting training set, reusable across classifiers."""

    fill: FillMissing
    encoders: tuple[Stage, ...]
    training: TrainingSet
    real_rows: int

    def inputs_of(self, df: DataFrame) -> DataFrame:
        """Apply the fitted imputer and encoders to new data."""
        return _apply_stages([self.fill, *self.encoders], df)

    def fit(self, classifier: Classifier) -> ClosureModel:
        """Fit the classifier and return it with the preprocessing stages as a complete model."""
        return ClosureModel(
            self.fill, self.encoders, classifier.fit(self.training), self.real_rows
        )


@dataclass(frozen=True)
class PreprocessingConfig:
    """Settings for preprocessing training data: imputation, encoding, feature selection and class balancing.

    Attributes:
        features: Numeric input columns.
        categories: Categorical string columns to encode.
        target: The 0/1 column to predict.
        collinearity: Correlation threshold at which only the best of the correlated features is kept. ``None`` keeps all.
        balance: Whether to oversample the minority class with SMOTE. Scoring data is never resampled.
        slack: Values above 1 allow approximate nearest neighbours during oversampling.
        seed: Random seed for every step, including the classifier.
        min_class_rows: Minimum number of rows required in each class for fitting.
    """

    features: tuple[str, ...] = MODEL_FEATURES
    categories: tuple[str, ...] = ()
    target: str = LABEL
    collinearity: float | None = COLLINEARITY_THRESHOLD
    balance: bool = True
    slack: float = 1.0
    seed: int = DEFAULT_SEED
    min_class_rows: int = 2

    def __post_init__(self) -> None:
        input_cols = {*self.features, *self.categories}
        disallowed_cols = input_cols & {
            *COMPANY_MONTH_KEY,
            LABEL,
            self.target,
            *get_status_columns(input_cols),
        }
        disallowed_cols |= set(self.features) & {
            "industry",
            "credit_grade",
            "credit_class",
        }
        if disallowed_cols:
            raise ConfigurationError(
                f"these columns cannot be features: {', '.join(sorted(disallowed_cols))}"
            )

    def fit(self, train_df: DataFrame) -> PreprocessedData:
        """Fit every preprocessing step using only ``train_df``."""
        # Rebalance and materialize: many passes follow, and filtering a large scan to a few months leaves most partitions empty.
        columns = [*COMPANY_MONTH_KEY, *self.features, *self.categories, self.target]
        train_df = materialize_as_parquet(train_df.select(*columns).hint("rebalance"))
        class_counts = count_classes(train_df, self.target)
        if min(class_counts) < max(1, self.min_class_rows):
            raise TooFewRowsError(
                f"too few training rows: {class_counts[0]} of class 0 and {class_counts[1]} of class 1"
            )

        imputer = FillMissing.fit(train_df, self.features, self.categories)
        df = imputer.transform(train_df)
        encoders = tuple(fit_encoder(df, name, self.target) for name in self.categories)
        if self.collinearity is not None:
            results = screen_collinear_features(
                df, self.features, self.target, self.collinearity
            )
            imputer = replace(
                imputer,
                means={
                    result.feature: imputer.means[result.feature]
                    for result in results
                    if result.kept
                },
            )
        input_cols = [
            *imputer.means,
            *(name for encoder in encoders for name in encoder.outputs),
        ]

        df, n_rows = _apply_stages(encoders, df).select(
            *COMPANY_MONTH_KEY, *input_cols, self.target
        ), sum(class_counts)
        if self.balance:
            balanced_df = smote(
                df,
                input_cols,
                self.target,
                seed=self.seed,
                slack=self.slack,
                sizes=class_counts,
            )
            df, n_rows = materialize_as_parquet(
                balanced_df.select(*df.columns)
            ), n_rows + num_synthetic_rows(class_counts)
        return PreprocessedData(
            imputer,
            encoders,
            TrainingSet(df, input_cols, self.target, n_rows, self.seed),
            sum(class_counts),
        )


# Skips collinearity filtering and oversampling.
MINIMAL_PREPROCESSING = PreprocessingConfig(collinearity=None, balance=False)
