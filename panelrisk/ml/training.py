"""Training sets and feature vector helpers for classifiers."""

import math
from collections.abc import Callable, Sequence
from threading import RLock
from typing import Any, TypeVar

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit, xxhash64

from panelrisk.errors import ConfigurationError
from panelrisk.functions.sqltext import quoted
from panelrisk.ml.moments import Moments, class_moments
from panelrisk.operators.positions import with_row_number
from panelrisk.runtime import materialize, choose_num_tasks
from panelrisk.schema import COMPANY_MONTH_KEY

T = TypeVar("T")

_ROWS_PER_SORTED_TASK = 100_000


def to_feature_array(columns: Sequence[str]) -> Column:
    """Assemble the columns into an unscaled array of doubles named ``point``."""
    return expr(
        f"array({', '.join(f'double({quoted(name)})' for name in columns)}) AS point"
    )


def to_feature_vector(columns: Sequence[str]) -> Column:
    """Assemble the columns into an unscaled MLlib vector."""
    return array_to_vector(to_feature_array(columns))


def count_classes(rows: DataFrame, target: str) -> tuple[int, int]:
    """Count the rows in class 0 and class 1. Raise ``ConfigurationError`` for any other target value."""
    label_col = quoted(target)
    [(total, *class_counts)] = rows.selectExpr(
        "count(*)", f"count_if({label_col} = 0)", f"count_if({label_col} = 1)"
    ).collect()
    if sum(class_counts) != total:
        raise ConfigurationError(f"the target {target} holds values other than 0 and 1")
    return class_counts[0], class_counts[1]


class TrainingSet:
    """Preprocessed training data with finite ``inputs`` and a 0/1 ``target``, shared across classifiers."""

    def __init__(
        self,
        rows: DataFrame,
        inputs: Sequence[str],
        target: str,
        n_rows: int,
        seed: int,
    ) -> None:
        self.rows = rows
        self.inputs = list(inputs)
        self.target = target
        self.n_rows = n_rows
        self.seed = seed
        self._forms: dict[str, Any] = {}
        self._lock = RLock()

    def moments(self) -> tuple[Moments, Moments]:
        """Return the moments of the inputs for class 0 and class 1."""
        return self._once(
            "moments", lambda: class_moments(self.rows, self.inputs, self.target)
        )

    def numbered(self) -> DataFrame:
        """Return the rows with a ``row_no`` ordered by company, month, target and inputs; synthetic rows sort last."""
        sort_cols = [*COMPANY_MONTH_KEY, self.target, *self.inputs]
        return self._once(
            "numbered", lambda: with_row_number(self.rows, sort_cols, self.n_rows)
        )

    def vectors(self) -> DataFrame:
        """Return MLlib ``features`` and ``label`` columns, for estimators that are insensitive to row order."""
        return self._as_vectors(
            self.rows.coalesce(
                choose_num_tasks(self.rows.sparkSession, self.n_rows, light=True)
            )
        )

    def draw(self) -> Column:
        """Return a 64-bit hash of the seed and all columns, aliased as ``draw``."""
        return xxhash64(lit(self.seed), *map(quoted, self.rows.columns)).alias("draw")

    def ordered_vectors(self) -> DataFrame:
        """Return the distinct vectors with their ``count``, partitioned and sorted deterministically by content.

        Use this for estimators that are sensitive to floating-point summation order.
        """

        def build_ordered_vectors() -> DataFrame:
            columns = list(map(quoted, [*self.inputs, self.target]))
            counts_df = self.rows.groupBy(*columns).count()
            partitioned_df = counts_df.repartition(
                math.ceil(self.n_rows / _ROWS_PER_SORTED_TASK), *columns
            )
            return materialize(
                self._as_vectors(partitioned_df.sortWithinPartitions(*columns), "count")
            )

        return self._once("ordered vectors", build_ordered_vectors)

    def _as_vectors(self, rows: DataFrame, *passthrough_cols: str) -> DataFrame:
        label_col = expr(f"double({quoted(self.target)}) AS label")
        return rows.select(
            to_feature_vector(self.inputs).alias("features"),
            label_col,
            *passthrough_cols,
        )

    def _once(self, cache_key: str, build: Callable[[], T]) -> T:
        with self._lock:
            if cache_key not in self._forms:
                self._forms[cache_key] = build()
            return self._forms[cache_key]
