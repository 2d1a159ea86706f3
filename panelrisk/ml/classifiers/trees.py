"""Tree classifiers: boosted trees, forests and the single tree."""

import math
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass, replace

from panelrisk.errors import ConfigurationError
from panelrisk.ml.training import TrainingSet
from panelrisk.ml.trees.boosting import BoostedScorer, fit_boosted_trees
from panelrisk.ml.trees.forest import ForestScorer, fit_forest


@dataclass(frozen=True)
class BoostedTrees:
    """Gradient boosting under logistic loss, from the training rows' log-odds, with an L2 penalty of 1 on leaves.

    Attributes:
        trees: The number of trees, added one after another.
        depth: The greatest depth of a tree.
        rate: The learning rate, which applies to every tree.
        row_share: The random share of the rows that each tree learns from.
        feature_share: The random share of the inputs that each tree may use.
        leaf_weight: The least sum of ``p * (1 - p)`` over the rows of a leaf.
        cut_points: The most places at which an input can be cut.
    """

    trees: int = 100
    depth: int = 6
    rate: float = 0.3
    row_share: float = 1.0
    feature_share: float = 1.0
    leaf_weight: float = 1
    cut_points: int = 63

    def __post_init__(self) -> None:
        if (
            min(self.trees, self.depth, self.cut_points) < 1
            or not 0 < self.row_share <= 1 >= self.feature_share > 0
        ):
            raise ConfigurationError(
                "trees, depth and cut points must be at least 1, and shares lie in (0, 1]"
            )

    @property
    def family(self) -> "BoostedTrees":
        """The same for all settings that differ only in their trees."""
        return replace(self, trees=1)

    def fit(self, training: TrainingSet) -> BoostedScorer:
        return fit_boosted_grid(training, [self])[self]


def fit_boosted_grid(
    training: TrainingSet, classifiers: Iterable[BoostedTrees]
) -> dict[BoostedTrees, BoostedScorer]:
    """Fit several settings in the same jobs. Those that differ only in their trees are read off the longest run."""
    return fit_boosted_grid_per_dataset([training], classifiers)[0]


def fit_boosted_grid_per_dataset(
    trainings: Sequence[TrainingSet], classifiers: Iterable[BoostedTrees]
) -> list[dict[BoostedTrees, BoostedScorer]]:
    """What :func:`boost_together` gives for each of some training sets, such as folds, which share their jobs too."""
    classifiers = sorted(classifiers, key=lambda each: each.trees)
    longest = {each.family: asdict(each) for each in classifiers}
    runs = [{} for _ in trainings]
    for cut_points in {settings.pop("cut_points") for settings in longest.values()}:
        # The slowest runs start first.
        families = sorted(
            (each for each in longest if each.cut_points == cut_points),
            key=lambda each: -each.depth,
        )
        for own, models in zip(
            runs,
            fit_boosted_trees(
                trainings, [longest[each] for each in families], cut_points + 1
            ),
        ):
            own.update(zip(families, models, strict=True))
    return [
        {each: own[each.family].first_trees(each.trees) for each in classifiers}
        for own in runs
    ]


@dataclass(frozen=True)
class Forest:
    """The average of Gini trees that each try a random square root of the inputs per split.

    Attributes:
        bootstrap: Whether every tree learns from its own resample. Equal rows are drawn together.
        trees: The number of trees.
        depth: The greatest depth. Without one, trees grow until their leaves are pure.
        cut_points: A node with more distinct rows than this chooses its cut on a sample of that size.
    """

    bootstrap: bool = True
    trees: int = 100
    depth: int | None = None
    cut_points: int = 100_000

    def fit(self, training: TrainingSet) -> ForestScorer:
        depth = training.n_rows if self.depth is None else self.depth
        n_tried = math.isqrt(len(training.inputs))
        return fit_forest(
            training, self.trees, depth, n_tried, self.bootstrap, self.cut_points
        )


@dataclass(frozen=True)
class DecisionTree:
    """One Gini tree, grown until its leaves are pure or reach ``depth``. See :class:`Forest` for ``cut_points``."""

    depth: int = 30
    cut_points: int = 100_000

    def fit(self, training: TrainingSet) -> ForestScorer:
        return fit_forest(
            training, 1, self.depth, len(training.inputs), False, self.cut_points
        )
