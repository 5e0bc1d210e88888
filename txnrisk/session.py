"""Spark session setup for command-line jobs."""

from __future__ import annotations

import os
import sys
from collections.abc import Callable

from pyspark.sql import SparkSession

from txnrisk.errors import TxnRiskError
from txnrisk.workspace import cleanup_temp_folders

JOB_SETTINGS = {
    # Loopback TCP to a Python worker can stall when the buffers fill in both directions; Unix sockets avoid this.
    "spark.python.unix.domain.socket.enabled": os.name == "posix",
    # Capturing the Python call site costs several JVM calls per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": False,
}


def run_job(name: str, job: Callable[[SparkSession], object]) -> int:
    """Run a job, clean up its intermediate tables and return its exit code. The master is set by `spark-submit`."""
    builder = SparkSession.builder.appName(f"txnrisk {name}").config(map=JOB_SETTINGS)
    spark = SparkSession.getActiveSession() or builder.getOrCreate()
    try:
        job(spark)
    except TxnRiskError as error:
        print(error, file=sys.stderr)
        return 1
    finally:
        cleanup_temp_folders(spark)
    return 0
