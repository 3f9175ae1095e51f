"""Anomaly detection for business and operational metrics on Apache Spark."""

import sys

from pyspark import cloudpickle

from spikewatch.jobs.cycle import Cycle
from spikewatch.session import build_session
from spikewatch.settings import (
    UNLIMITED,
    BatchSettings,
    Stage,
    daily_batch,
    hourly_batch,
)
from spikewatch.sources.warehouse import Warehouse

__all__ = [
    "UNLIMITED",
    "BatchSettings",
    "Cycle",
    "Stage",
    "Warehouse",
    "build_session",
    "daily_batch",
    "hourly_batch",
]
__version__ = "0.1.0"

# Pickle the few functions that run inside tasks by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
