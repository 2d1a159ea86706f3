"""Categorical encoders: one-hot encoding for low-cardinality columns, target encoding for high-cardinality ones."""

from dataclasses import dataclass
from typing import Any, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    expr,
    isnotnull,
    lit,
    nullif,
)

from panelrisk.functions.sqltext import quoted
from panelrisk.ml.stage import Stage
from panelrisk.operators.joins import Lookup

MAX_ONE_HOT_LEVELS = 25


@dataclass(frozen=True)
class OneHot(Stage):
    """One-hot encoder that adds a 0/1 column per level, in byte order. Unseen categories encode as all zeros."""

    column: str
    levels: list[str]

    @property
    def outputs(self) -> list[str]:
        """The output column names."""
        return [f"{self.column}_is_{slot}" for slot in range(1, len(self.levels) + 1)]

    def transform(self, df: DataFrame) -> DataFrame:
        indicator_cols = {
            name: expr(f"double(_slot <=> {slot})")
            for slot, name in enumerate(self.outputs, start=1)
        }
        return (
            df.withColumn("_slot", self._slot())
            .withColumns(indicator_cols)
            .drop("_slot")
        )

    def explain(self, df: DataFrame) -> DataFrame:
        """Add ``scheme``, ``slot`` and ``encoded`` columns describing how each row is encoded."""
        annotated_df = df.withColumns({"scheme": lit("one_hot"), "slot": self._slot()})
        return annotated_df.withColumn("encoded", expr("double(slot IS NOT NULL)"))

    def _slot(self) -> Column:
        position = array_position(
            lit(self.levels).cast("array<string>"), col(self.column)
        )
        return nullif(position, lit(0)).cast("int")


@dataclass(frozen=True)
class TargetRate(Stage):
    """Target encoder that adds each level's mean training target. Unseen categories get the global mean.

    Cardinality is unbounded, so the rates are kept in a lookup table.
    """

    column: str
    overall: float
    rates: Lookup

    @property
    def outputs(self) -> list[str]:
        """The name of the single output column."""
        return [f"{self.column}_rate"]

    def transform(self, df: DataFrame) -> DataFrame:
        [output_col] = self.outputs
        rates_df = self.rates.rows.selectExpr(
            quoted(self.column), f"n_closed / n_rows AS {quoted(output_col)}"
        )
        encoded_df = self.rates._replace(rows=rates_df).attach(
            df, [self.column], "left"
        )
        return encoded_df.fillna({output_col: self.overall}).select(
            *df.columns, output_col
        )

    def explain(self, df: DataFrame) -> DataFrame:
        """Add ``scheme``, ``slot`` and ``encoded`` columns describing how each row is encoded."""
        annotated_df = df.withColumns(
            {"scheme": lit("target"), "slot": expr("int(NULL)")}
        )
        return self.transform(annotated_df).withColumnRenamed(
            self.outputs[0], "encoded"
        )

    def store(self, path: str) -> dict[str, Any]:
        self.rates.rows.write.parquet(path)
        return {"column": self.column, "overall": self.overall}

    @classmethod
    def restore(cls, spark: SparkSession, state: dict[str, Any], path: str) -> Self:
        return cls(**state, rates=Lookup.of(spark.read.parquet(path)))


def fit_encoder(
    train_df: DataFrame, column: str, target: str, max_levels: int = MAX_ONE_HOT_LEVELS
) -> OneHot | TargetRate:
    """Fit a one-hot encoder to a string column, or a target encoder if its cardinality exceeds ``max_levels``."""
    level_stats = Lookup.of(
        train_df.filter(isnotnull(column))
        .groupBy(column)
        .agg(count("*").alias("n_rows"), F.sum(target).alias("n_closed"))
    )
    [(n_levels, global_mean)] = level_stats.rows.selectExpr(
        "count(*)", "sum(n_closed) / sum(n_rows)"
    ).collect()
    if n_levels > max_levels:
        return TargetRate(column, global_mean, level_stats)
    return OneHot(
        column, sorted(level for (level,) in level_stats.rows.select(column).collect())
    )
