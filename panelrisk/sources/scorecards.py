"""Persist a fitted scorecard for later scoring runs."""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from panelrisk.operators.scorecard import Edges, Scorecard, ScorecardSpec
from panelrisk.runtime import materialize
from panelrisk.sources.files import Folder
from panelrisk.sources.inputs import get_distinct_years
from panelrisk.sources.versioned import VersionedParquet

_EDGES_FILE = "edges.json"


class ScorecardStore:
    """A folder holding write-once bin edges and their spec, plus a points table partitioned by year."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._folder = Folder(spark, path)
        self._points = VersionedParquet(spark, f"{self._folder.path}/points", "yr")

    def has_edges(self) -> bool:
        """Return whether bin edges have been saved."""
        return self._folder.exists(_EDGES_FILE)

    def save_edges(self, edges: Edges, spec: ScorecardSpec) -> None:
        """Save the bin edges and their spec. Raise if edges already exist, because stored points depend on them."""
        self._folder.publish_json(
            _EDGES_FILE, {"edges": dict(edges), "spec": asdict(spec)}
        )

    def edges(self) -> Edges:
        """Load the saved bin edges."""
        return {
            feature: tuple(edges)
            for feature, edges in self._folder.read_json(_EDGES_FILE)["edges"].items()
        }

    def spec(self) -> ScorecardSpec:
        """Load the scorecard's calibration spec."""
        saved = self._folder.read_json(_EDGES_FILE)["spec"]
        return ScorecardSpec(
            tuple(saved["features"]),
            saved["base_year"],
            tuple(saved["raw_graded"]),
            saved["strict"],
        )

    def save_points(self, points: DataFrame) -> None:
        """Save a points table, overwriting the partitions for the years it contains."""
        points = materialize(points)
        self._points.ensure(points.schema)
        self._points.replace_partitions(points, get_distinct_years(points))

    def points(self) -> DataFrame:
        """Read the stored points for all years."""
        return self._points.read()

    def scorecard(self) -> Scorecard:
        """Build a scorecard from the saved bin edges and any stored points."""
        edges = self.edges()
        return (
            Scorecard.from_table(edges, self.points())
            if self._points.exists()
            else Scorecard(edges, {})
        )
