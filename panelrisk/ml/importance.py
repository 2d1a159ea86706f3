"""Permutation importance: the drop in recall when a single input column is permuted."""

import math
import random
from statistics import fmean, pstdev
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from panelrisk.errors import ConfigurationError, TooFewRowsError
from panelrisk.functions.draws import DEFAULT_SEED, seeded_uniform
from panelrisk.functions.sqltext import quoted
from panelrisk.ml.model import ClosureModel
from panelrisk.ml.training import count_classes
from panelrisk.operators.positions import with_row_number
from panelrisk.schema import LABEL

DEFAULT_REPEATS = 20
IMPORTANCE_SCHEMA = "feature string, place int, importance_mean double, importance_std double, base_recall double, n_closed long"


class FeatureImportance(NamedTuple):
    """Mean and population standard deviation of the drop in recall across one feature's permutations."""

    feature: str
    place: int
    importance_mean: float
    importance_std: float
    base_recall: float
    n_closed: int


def _with_random_position(df: DataFrame, n_rows: int, seed: int) -> DataFrame:
    """Add a zero-based ``position`` in a random order that depends only on the seed and the row contents."""
    random_key_df = df.withColumn("draw", seeded_uniform(seed, "order", struct("*")))
    return with_row_number(
        random_key_df, ["draw", *df.columns], n_rows, "position", start=0
    ).drop("draw")


def _build_permutation_exprs(n_rows: int, repeats: int, seed: int) -> list[str]:
    """Build one SQL permutation expression per repeat from a random stride coprime to ``n_rows`` and a random offset."""
    rng = random.Random(seed)
    # Cap the stride so that stride * position cannot overflow 64 bits.
    max_stride = min(n_rows, 2**62 // n_rows)
    exprs = []
    while len(exprs) < repeats:
        stride = rng.randint(1, max_stride)
        if math.gcd(stride, n_rows) == 1:
            exprs.append(
                f"pmod(position * {stride}L + {rng.randrange(n_rows)}L, {n_rows}L)"
            )
    return exprs


def permutation_importance(
    model: ClosureModel,
    df: DataFrame,
    target: str = LABEL,
    repeats: int = DEFAULT_REPEATS,
    seed: int = DEFAULT_SEED,
) -> list[FeatureImportance]:
    """Rank the model's inputs by descending importance, breaking ties by name. The model is not refitted.

    All permutations are scored in one job. Recall depends only on positive (closed) rows, so each one
    is joined to one donor row per repeat, sampled from the full dataset. It is then scored once per
    input, with that input replaced by the donor's value.
    """
    if repeats < 1:
        raise ConfigurationError("importance needs at least one shuffle")
    input_cols = model.columns
    n_open, n_closed = count_classes(df, target)
    if not n_closed:
        raise TooFewRowsError("recall is undefined without a row of class 1")
    indexed_df = _with_random_position(
        df.select(*input_cols, target), n_open + n_closed, seed
    )
    closed_df = indexed_df.filter(col(target) == 1)
    baseline_tp = model.transform(closed_df).filter("prediction = 1").count()

    donors_df = indexed_df.select(
        col("position").alias("donor_position"), struct(*input_cols).alias("donor")
    )
    permutations_sql = ", ".join(
        _build_permutation_exprs(n_open + n_closed, repeats, seed)
    )
    swap_exprs = [
        f"if(swapped = {i}, donor.{name}, {name}) AS {name}"
        for i, name in enumerate(map(quoted, input_cols))
    ]
    permuted_df = (
        closed_df.selectExpr(
            "*", f"posexplode(array({permutations_sql})) AS (repeat, donor_position)"
        )
        .join(donors_df, "donor_position")
        .selectExpr("*", f"explode(sequence(0, {len(input_cols) - 1})) AS swapped")
        .selectExpr("swapped", "repeat", *swap_exprs)
    )
    tp_drops: dict[str, list[int]] = {name: [] for name in input_cols}
    for i, _, permuted_tp in (
        model.transform(permuted_df)
        .groupBy("swapped", "repeat")
        .sum("prediction")
        .collect()
    ):
        tp_drops[input_cols[i]].append(baseline_tp - permuted_tp)
    ranked = sorted(tp_drops.items(), key=lambda item: (-sum(item[1]), item[0]))
    return [
        FeatureImportance(
            name,
            rank,
            fmean(drops) / n_closed,
            pstdev(drops) / n_closed,
            baseline_tp / n_closed,
            n_closed,
        )
        for rank, (name, drops) in enumerate(ranked, start=1)
    ]
