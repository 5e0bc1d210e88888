"""Train, apply and evaluate fraud models for card payments on Apache Spark."""

import sys

from pyspark import cloudpickle

from txnrisk.errors import MissingInputError, NotEnoughDataError, TxnRiskError
from txnrisk.model import Model, Penalty, Scaler

__all__ = [
    "MissingInputError",
    "Model",
    "NotEnoughDataError",
    "Penalty",
    "Scaler",
    "TxnRiskError",
]

# Pickle the few functions that run in Python workers by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
