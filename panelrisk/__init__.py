"""Stability scores and closure predictions for monthly company panels, on Apache Spark."""

__version__ = "0.1.0"
