"""Missing-value imputation using means and modes from the training data."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, coalesce, desc, isnotnull, isnull, lit

from panelrisk.functions.missing import count_not_finite, finite_or_null
from panelrisk.ml.stage import Stage
from panelrisk.schema import require_columns


@dataclass(frozen=True)
class FillMissing(Stage):
    """Imputes non-finite features and null categories, recording the count per row in ``n_filled``.

    If a column had no valid training values, its fill value is ``None`` and its missing values become null.
    """

    means: dict[str, float | None]
    modes: dict[str, str | None]

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        features: Sequence[str],
        categories: Sequence[str] = (),
    ) -> "FillMissing":
        """Compute each feature's mean over finite values and each categorical column's mode (smallest on a tie)."""
        finite_df = train_df.withColumns(
            {name: finite_or_null(name) for name in features}
        )
        [means] = finite_df.select(*map(avg, features)).collect()
        return cls(
            dict(zip(features, means)),
            {name: _mode(train_df, name) for name in categories},
        )

    @property
    def columns(self) -> tuple[str, ...]:
        """The required input columns."""
        return (*self.means, *self.modes)

    def transform(self, df: DataFrame) -> DataFrame:
        require_columns(df, self.columns, "the input of the model")
        n_filled = sum(
            (isnull(name).cast("int") for name in self.modes),
            count_not_finite(self.means),
        )
        imputed_features = {
            name: coalesce(finite_or_null(name), lit(mean))
            for name, mean in self.means.items()
        }
        imputed_categories = {
            name: coalesce(name, lit(mode)) for name, mode in self.modes.items()
        }
        return df.withColumn("n_filled", n_filled).withColumns(
            imputed_features | imputed_categories
        )


def _mode(df: DataFrame, column: str) -> str | None:
    counts_df = df.filter(isnotnull(column)).groupBy(column).count()
    mode_row = counts_df.orderBy(desc("count"), column).first()
    return mode_row[column] if mode_row else None
