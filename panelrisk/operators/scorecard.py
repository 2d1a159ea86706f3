"""The stability scorecard: grades from fixed bin edges, and points refitted on each year's first quarter.

A fitted scorecard has about a hundred values per year, regardless of panel size. It is applied
as a projection, so scoring needs no join or shuffle and also supports streaming DataFrames.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    first,
    format_string,
    last,
    lit,
    max_by,
    min_by,
    raise_error,
    row_number,
)

from panelrisk.errors import ConfigurationError, ScorecardError
from panelrisk.functions.grades import grade_by_edges, raw_grade
from panelrisk.functions.months import year_of
from panelrisk.functions.sqltext import quoted
from panelrisk.operators.datasets import (
    filter_calibration_rows,
    filter_eligible_rows,
    filter_scorable_rows,
)
from panelrisk.operators.distribution import compute_distribution
from panelrisk.operators.quantiles import compute_exact_edges
from panelrisk.runtime import materialize
from panelrisk.schema import LABEL, SCORING_FEATURES, grade_column, points_column

MAX_SCORE = 100
_YEAR_FEATURE_KEY = ["yr", "feature"]

Edges = Mapping[str, Sequence[float]]


@dataclass(frozen=True)
class ScorecardSpec:
    """Configuration for fitting a scorecard.

    Attributes:
        features: The features to grade.
        base_year: The year whose first quarter determines the bin edges for all years.
        raw_graded: Count features whose points are calibrated on the raw value instead of its grade.
            Their points are still looked up by grade at scoring time.
        strict: Raise if the lowest and highest grades have equal closure rates or a grade has no points.
            Otherwise points increase with the grade on a tie, and an unseen grade scores 0.
    """

    features: tuple[str, ...] = SCORING_FEATURES
    base_year: int = 2022
    raw_graded: tuple[str, ...] = ("site_count",)
    strict: bool = False

    def __post_init__(self) -> None:
        if not 1 <= len(set(self.features)) == len(self.features) <= MAX_SCORE:
            raise ConfigurationError(
                f"a scorecard needs 1 to {MAX_SCORE} different features"
            )

    @property
    def bins(self) -> int:
        """The maximum points per feature, which is also its maximum number of grades."""
        return round(MAX_SCORE / len(self.features))

    def check_suits(self, edges: Edges) -> None:
        """Stop if saved edges were fitted for other features."""
        if set(edges) != set(self.features):
            raise ConfigurationError(
                f"the saved edges belong to other features: {', '.join(edges)}"
            )


@dataclass(frozen=True)
class Scorecard:
    """Bin edges keyed by feature, and points keyed by year, feature and grade."""

    edges: Edges
    points: Mapping[tuple[int, str, int], int]

    @classmethod
    def from_table(cls, edges: Edges, points: DataFrame) -> "Scorecard":
        """Build a scorecard from bin edges and a table of points by year, feature and grade."""
        # Raw counts have unbounded cardinality, so collect only the grades that scoring can look up.
        reachable = points.filter(
            col("grade").between(1, max(map(len, edges.values())) + 1)
        )
        return cls(
            edges,
            {
                (row.yr, row.feature, row.grade): row.points
                for row in reachable.collect()
            },
        )

    @property
    def features(self) -> tuple[str, ...]:
        """The graded features, in order."""
        return tuple(self.edges)

    @property
    def years(self) -> list[int]:
        """The years with fitted points."""
        return sorted({year for year, _, _ in self.points})

    def score(self, dataset: DataFrame, strict: bool = False) -> DataFrame:
        """Return the scorable rows with each feature's grade and points, and total points as ``final_score``."""
        year_index = expr(
            f"int(array_position(array({', '.join(map(str, self.years)) or -1}), yr))"
        )
        points = {
            points_column(name): self._points(name, strict) for name in self.features
        }
        return (
            with_grades(filter_scorable_rows(dataset, self.features), self.edges)
            .withColumn("year_slot", year_index)
            .withColumns(points)
            .withColumn("final_score", expr(" + ".join(map(quoted, points))))
            .drop("year_slot")
        )

    def _points(self, feature: str, strict: bool) -> Column:
        """Look up a feature's points in a literal array, padded with leading nulls for years without points."""
        grade_col = grade_column(feature)
        n_grades = len(self.edges[feature]) + 1
        points_sql = ", ".join(
            str(self.points.get((year, feature, grade), "int(NULL)"))
            for year in (None, *self.years)
            for grade in range(1, n_grades + 1)
        )
        points = expr(
            f"get(array({points_sql}), year_slot * {n_grades} + {quoted(grade_col)} - 1)"
        )
        if not strict:
            return coalesce(points, lit(0))
        error_message = format_string(
            "grade %s of %s has no points in %s", grade_col, lit(feature), "yr"
        )
        # The 0 is unreachable; it makes the column non-nullable so joins on the score need no null check.
        return coalesce(points, raise_error(error_message), lit(0))


def fit_edges(dataset: DataFrame, spec: ScorecardSpec = ScorecardSpec()) -> Edges:
    """Fit each feature's equal-frequency bin edges on the base year's calibration rows."""
    calibration_df = filter_calibration_rows(dataset, spec.features, [spec.base_year])
    edges = {
        result.feature: result.edges
        for result in compute_exact_edges(calibration_df, spec.features, spec.bins)
    }
    return {name: edges.get(name, ()) for name in spec.features}


def with_grades(
    df: DataFrame, edges: Edges, raw_graded: Sequence[str] = ()
) -> DataFrame:
    """Add the calendar year ``yr`` and each feature's grade."""
    grades = {
        grade_column(name): (
            raw_grade(name)
            if name in raw_graded
            else grade_by_edges(name, feature_edges)
        )
        for name, feature_edges in edges.items()
    }
    return df.withColumns({"yr": year_of(), **grades})


def _unpivot_grades(
    df: DataFrame,
    edges: Edges,
    id_columns: Sequence[str],
    raw_graded: Sequence[str] = (),
) -> DataFrame:
    """Unpivot grades to one row per input row and feature, so one aggregation covers all features."""
    grades = [f"{quoted(grade_column(name))} AS {quoted(name)}" for name in edges]
    graded = with_grades(df, edges, raw_graded).selectExpr(*id_columns, *grades)
    return graded.unpivot(list(id_columns), list(edges), "feature", "grade")


def compute_grade_distribution(dataset: DataFrame, edges: Edges) -> DataFrame:
    """Compute the count and proportion of eligible rows in each grade, per month and feature."""
    grades = _unpivot_grades(filter_eligible_rows(dataset, edges), edges, ["ym"])
    return compute_distribution(grades, ["ym", "feature"], "grade").drop("group_rows")


def compute_event_rates(
    dataset: DataFrame,
    edges: Edges,
    spec: ScorecardSpec = ScorecardSpec(),
    years: Iterable[int] | None = None,
) -> DataFrame:
    """Compute the row count, closure count and closure rate per grade in each year's calibration quarter."""
    return with_closure_rate(
        _unpivot_grades(
            filter_calibration_rows(dataset, edges, years),
            edges,
            ["yr", LABEL],
            spec.raw_graded,
        )
        .groupBy(*_YEAR_FEATURE_KEY, "grade")
        .agg(count("*").alias("n_rows"), F.sum(LABEL).alias("n_closed"))
    )


def with_closure_rate(counts: DataFrame) -> DataFrame:
    """Add ``closure_rate`` to counts of rows and closures."""
    return counts.withColumn("closure_rate", expr("n_closed / n_rows"))


def infer_directions(rates: DataFrame) -> DataFrame:
    """Infer per year and feature whether points rise or fall with grade, using only the lowest and highest grades."""
    direction_sql = (
        "CASE WHEN first_rate > last_rate THEN 'rising' "
        "WHEN first_rate < last_rate THEN 'falling' ELSE 'tie' END"
    )
    return (
        rates.groupBy(*_YEAR_FEATURE_KEY)
        .agg(
            count("*").cast("int").alias("n_grades"),
            min_by("closure_rate", "grade").alias("first_rate"),
            max_by("closure_rate", "grade").alias("last_rate"),
        )
        .withColumn("direction", expr(direction_sql))
    )


def assign_points(rates: DataFrame, spec: ScorecardSpec = ScorecardSpec()) -> DataFrame:
    """Assign evenly spaced points to observed grades, increasing towards the end with the lower closure rate."""
    if spec.strict:
        rates = materialize(rates)
        ties = (
            infer_directions(rates)
            .filter("direction = 'tie'")
            .select(*_YEAR_FEATURE_KEY)
            .collect()
        )
        if ties:
            tie_details = ", ".join(
                f"{feature} in {year}" for year, feature in sorted(ties)
            )
            raise ScorecardError(
                f"the end grades have equal closure rates: {tie_details}"
            )
    grade_window = Window.partitionBy(*_YEAR_FEATURE_KEY).orderBy("grade")
    full_window = grade_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = rates.withColumns(
        {
            "place": row_number().over(grade_window),
            "n_grades": count("*").over(full_window),
            "falling": first("closure_rate").over(full_window)
            < last("closure_rate").over(full_window),
        }
    )
    points_sql = f"int(({spec.bins} div n_grades) * if(falling, n_grades + 1 - place, place)) AS points"
    return ranked.selectExpr(*_YEAR_FEATURE_KEY, "grade", points_sql)


def fit_scorecard(
    dataset: DataFrame,
    spec: ScorecardSpec = ScorecardSpec(),
    years: Iterable[int] | None = None,
    saved: Scorecard | None = None,
) -> Scorecard:
    """Fit bin edges, then points for ``years`` (default: all). Edges and points in ``saved`` are preserved."""
    saved = saved or Scorecard(fit_edges(dataset, spec), {})
    spec.check_suits(saved.edges)
    rates = compute_event_rates(
        dataset,
        saved.edges,
        spec,
        None if years is None else set(years) - set(saved.years),
    )
    points = assign_points(rates.filter(~col("yr").isin(saved.years)), spec)
    return Scorecard(
        saved.edges,
        {**Scorecard.from_table(saved.edges, points).points, **saved.points},
    )


def check_scorecard(
    dataset: DataFrame, edges: Edges, spec: ScorecardSpec = ScorecardSpec()
) -> DataFrame:
    """Check each year and feature for strict-mode failures: tied closure rates or scorable rows in unseen grades."""
    rates = materialize(compute_event_rates(dataset, edges, spec))
    unseen_counts = (
        _unpivot_grades(filter_scorable_rows(dataset, edges), edges, ["yr"])
        .groupBy(*_YEAR_FEATURE_KEY, "grade")
        .count()
        .join(rates, [*_YEAR_FEATURE_KEY, "grade"], "left_anti")
        .groupBy(*_YEAR_FEATURE_KEY)
        .agg(F.sum("count").alias("unseen_rows"))
    )
    return (
        infer_directions(rates)
        .join(unseen_counts, _YEAR_FEATURE_KEY, "left")
        .fillna({"unseen_rows": 0})
        .withColumn("passes", expr("direction != 'tie' AND unseen_rows = 0"))
    )
