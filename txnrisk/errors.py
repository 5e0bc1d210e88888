"""Exceptions for user-correctable failures, each raised with an actionable message."""


class TxnRiskError(Exception):
    """Base class for all txnrisk errors."""


class MissingInputError(TxnRiskError):
    """A required table, file, model or alert store does not exist."""


class NotEnoughDataError(TxnRiskError):
    """The data has too few rows, or is too imbalanced, for the requested operation."""


class NotConvergedError(TxnRiskError):
    """Training did not converge, so there is no model to use or save."""
