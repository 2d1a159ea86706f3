"""Boosted tree and Gini forest training. Models depend on the data and seed, not on core count or partitioning."""

from pyspark import cloudpickle

from panelrisk.ml.trees import histograms, nodes

# Pickle these modules by value so they ship with each task and executors do not need this package installed.
cloudpickle.register_pickle_by_value(histograms)
cloudpickle.register_pickle_by_value(nodes)
