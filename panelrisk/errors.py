"""Exceptions for expected job failures. Each message states the cause."""


class PanelRiskError(Exception):
    """Base class for all panelrisk exceptions."""


class ConfigurationError(PanelRiskError, ValueError):
    """A parameter or session setting is invalid."""


class MissingInputError(PanelRiskError):
    """A required table, year or column is missing."""


class InvalidStatusError(PanelRiskError):
    """Ingestion in strict mode found a non-numeric status value."""


class ScorecardError(PanelRiskError):
    """Calibration in strict mode could not determine a feature's risk direction from its grades."""


class WriteRejectedError(PanelRiskError):
    """A write was rejected, leaving the target unchanged."""


class TooFewRowsError(PanelRiskError):
    """A class has too few training rows to fit a model."""
