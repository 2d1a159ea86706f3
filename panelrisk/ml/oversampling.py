"""Class balancing by synthetic minority oversampling (SMOTE; Chawla, Bowyer, Hall and Kegelmeyer, 2002)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, row_number

from panelrisk.functions.draws import DEFAULT_SEED, seeded_uniform, seeded_randint
from panelrisk.functions.sqltext import quoted
from panelrisk.ml.training import to_feature_array, count_classes
from panelrisk.operators.joins import find_hot_keys, salted_join
from panelrisk.operators.neighbours import find_nearest_neighbours
from panelrisk.operators.positions import with_row_number
from panelrisk.runtime import materialize
from panelrisk.schema import COMPANY_MONTH_KEY, LABEL

DEFAULT_K_NEIGHBOURS = 5


def minority_class(sizes: tuple[int, int]) -> int:
    """Return the class with fewer rows, or class 1 on a tie."""
    return int(sizes[1] <= sizes[0])


def _index_minority_rows(
    train_df: DataFrame, features: Sequence[str], target: str, sizes: tuple[int, int]
) -> DataFrame:
    sort_cols = [*COMPANY_MONTH_KEY, *features]
    indexed_df = with_row_number(
        train_df.filter(col(target) == minority_class(sizes)).select(*sort_cols),
        sort_cols,
        min(sizes),
    )
    return indexed_df.select("row_no", *COMPANY_MONTH_KEY, to_feature_array(features))


def _knn_self_join(points_df: DataFrame, k: int, slack: float) -> DataFrame:
    """Find each indexed point's ``k`` nearest neighbours, querying ``k + 1`` so the self-match can be dropped."""
    neighbours_df = find_nearest_neighbours(
        points_df.selectExpr("row_no AS query_id", "point"), points_df, k + 1, slack
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy("distance", "row_no")
    )
    return (
        neighbours_df.filter("row_no != query_id")
        .withColumn("place", rank)
        .filter(f"place <= {k:d}")
        .selectExpr("query_id AS row_no", "place", "row_no AS neighbour_no", "distance")
    )


def minority_neighbours(
    train_df: DataFrame,
    features: Sequence[str],
    target: str = LABEL,
    k: int = DEFAULT_K_NEIGHBOURS,
    slack: float = 1.0,
) -> DataFrame:
    """Index minority rows by company, month and features, and join each to its nearest minority neighbours."""
    minority_df = _index_minority_rows(
        train_df, features, target, count_classes(train_df, target)
    )
    return minority_df.drop("point").join(
        _knn_self_join(minority_df, k, slack), "row_no"
    )


def num_synthetic_rows(sizes: tuple[int, int]) -> int:
    """Return the number of rows needed to balance the classes, or 0 without two minority rows to interpolate between."""
    return max(sizes) - min(sizes) if min(sizes) >= 2 else 0


def smote(
    train_df: DataFrame,
    features: Sequence[str],
    target: str = LABEL,
    k: int = DEFAULT_K_NEIGHBOURS,
    seed: int = DEFAULT_SEED,
    slack: float = 1.0,
    sizes: tuple[int, int] | None = None,
) -> DataFrame:
    """Return the training rows plus enough synthetic minority rows to balance the classes.

    Each synthetic row is interpolated at fraction ``gap`` from minority row ``base_no`` to ``neighbour_no``,
    one of its ``k`` nearest neighbours. The result is deterministic for a given seed, regardless of row order.
    A ``slack`` above 1 allows approximate neighbours. Pass ``sizes`` to avoid recounting the classes.
    """
    sizes = sizes or count_classes(train_df, target)
    original_df = train_df.selectExpr(
        "false AS is_synthetic",
        *map(quoted, [*COMPANY_MONTH_KEY, target]),
        "bigint(NULL) AS base_no",
        "bigint(NULL) AS neighbour_no",
        "double(NULL) AS gap",
        *map(quoted, features),
    )
    if not num_synthetic_rows(sizes):
        return original_df

    minority_label = minority_class(sizes)
    minority_df = _index_minority_rows(train_df, features, target, sizes)
    samples_df = train_df.sparkSession.range(num_synthetic_rows(sizes)).select(
        seeded_randint(seed, "base", "id", sizes[minority_label]).alias("row_no"),
        seeded_randint(
            seed, "neighbour", "id", min(k, sizes[minority_label] - 1)
        ).alias("place"),
        seeded_uniform(seed, "gap", "id").alias("gap"),
    )
    interpolation_exprs = [
        f"base[{i}] + gap * (other[{i}] - base[{i}]) AS {quoted(name)}"
        for i, name in enumerate(features)
    ]
    pairs_df = materialize(
        samples_df.join(
            _knn_self_join(minority_df, k, slack).drop("distance"), ["row_no", "place"]
        )
    )
    neighbours_df = minority_df.selectExpr("row_no AS neighbour_no", "point AS other")
    # Salt the join to handle skew: rows with identical features share the same few neighbours.
    synthetic_df = (
        salted_join(
            pairs_df,
            neighbours_df,
            ["neighbour_no"],
            "inner",
            find_hot_keys(pairs_df, ["neighbour_no"]),
        )
        .join(minority_df.selectExpr("row_no", "point AS base"), "row_no")
        .selectExpr(
            "true AS is_synthetic",
            f"{minority_label} AS {quoted(target)}",
            "row_no AS base_no",
            "neighbour_no",
            "gap",
            *interpolation_exprs,
        )
    )
    return original_df.unionByName(synthetic_df, allowMissingColumns=True)
