"""Helpers for running the library in tests."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pandas as pd
import pytest
from pyspark import Accumulator
from pyspark.sql import DataFrame

from txnrisk.cli import main


def run_concurrently(
    func: Callable[[str], object], names: Iterable[str]
) -> dict[str, Future]:
    """Call `func` for each name concurrently, since one small Spark job leaves most cores idle.

    Return one future per name, so each test receives its own result or exception.
    """
    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(func, name) for name in names}


def run(command: str, **options) -> int:
    """Run a CLI command and return its exit code."""
    return main(
        [
            command,
            *(
                arg
                for name, value in options.items()
                for arg in (f"--{name}", str(value))
            ),
        ]
    )


def read_csv(folder: Path) -> pd.DataFrame:
    return pd.concat(
        [
            pd.read_csv(path, float_precision="round_trip")
            for path in sorted(folder.rglob("*.csv"))
        ]
    )


def with_read_counter(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return a pass-through DataFrame and an accumulator incremented for every row read from it."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read
