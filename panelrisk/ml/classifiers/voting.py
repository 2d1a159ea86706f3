"""K-nearest neighbours (k-NN) classification by majority vote."""

from dataclasses import dataclass
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, monotonically_increasing_id

from panelrisk.functions.sqltext import quoted
from panelrisk.ml.stage import Stage, with_score
from panelrisk.ml.training import TrainingSet, to_feature_array
from panelrisk.operators.neighbours import find_nearest_neighbours
from panelrisk.runtime import materialize


@dataclass(frozen=True)
class NeighbourVote(Stage):
    """Scores each row by the fraction of its nearest neighbours labelled closed.

    Also adds ``radius``, the distance to the farthest of those neighbours. Each training row's label is packed
    into the lowest bit of its ``row_no``, which avoids a join to look up labels.
    This stage requires shuffles, so it cannot be applied to a streaming DataFrame.
    """

    inputs: list[str]
    k: int
    slack: float
    voters: DataFrame

    def transform(self, df: DataFrame) -> DataFrame:
        df = materialize(df.withColumn("query_id", monotonically_increasing_id()))
        votes_df = (
            find_nearest_neighbours(
                df.select("query_id", to_feature_array(self.inputs)),
                self.voters,
                self.k,
                self.slack,
            )
            .groupBy("query_id")
            .agg(expr("avg(row_no & 1) AS _vote"), expr("max(distance) AS radius"))
        )
        return with_score(df.join(votes_df, "query_id"), col("_vote"), 0.5).drop(
            "query_id", "_vote"
        )

    def store(self, path: str) -> dict[str, Any]:
        self.voters.write.parquet(path)
        return {"inputs": self.inputs, "k": self.k, "slack": self.slack}

    @classmethod
    def restore(cls, spark: SparkSession, state: dict[str, Any], path: str) -> Self:
        return cls(**state, voters=spark.read.parquet(path))


@dataclass(frozen=True)
class NearestNeighbours:
    """K-nearest neighbours classifier. Distance ties are broken by company and month, in ascending order.

    A ``slack`` above 1 enables a cheaper approximate search, which may return neighbours up to ``slack`` times
    as far away as the exact ones.
    """

    k: int = 5
    slack: float = 1.0

    def fit(self, training_set: TrainingSet) -> NeighbourVote:
        row_no_with_label = expr(
            f"row_no * 2 + int({quoted(training_set.target)}) AS row_no"
        )
        reference_df = training_set.numbered().select(
            row_no_with_label, to_feature_array(training_set.inputs)
        )
        return NeighbourVote(training_set.inputs, self.k, self.slack, reference_df)
