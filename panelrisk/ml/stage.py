"""Base class for the fitted pipeline stages of a closure model."""

from abc import ABC, abstractmethod
from dataclasses import asdict
from typing import Any, ClassVar, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr


class Stage(ABC):
    """A fitted pipeline stage. Subclasses are dataclasses whose fields are the serialized state by default."""

    kinds: ClassVar[dict[str, type["Stage"]]] = {}

    def __init_subclass__(cls) -> None:
        Stage.kinds[cls.__name__] = cls

    @abstractmethod
    def transform(self, df: DataFrame) -> DataFrame:
        """Apply the stage without dropping any rows."""

    def store(self, path: str) -> dict[str, Any]:
        """Return the JSON-serializable state. State that grows with the data is written under ``path`` instead."""
        return asdict(self)

    @classmethod
    def restore(cls, spark: SparkSession, state: dict[str, Any], path: str) -> Self:
        """Rebuild a stage from the state saved by :meth:`store`."""
        return cls(**state)


def with_score(df: DataFrame, score: Column, threshold: float) -> DataFrame:
    """Add ``score`` and a binary ``prediction`` that is 1 where the score is strictly above the threshold."""
    return df.withColumn("score", score).withColumn(
        "prediction", expr(f"int(score > {threshold!r}D)")
    )
