"""Closure risk models: training data preparation, classifiers, validation, tuning and explainability."""
