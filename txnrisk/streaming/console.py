"""Console sink for streaming alerts."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import count, islice

from pyspark.sql import DataFrame

from txnrisk.sources.alert_store import ALERT_COLUMNS, to_file_columns
from txnrisk.sources.batch_log import BatchId
from txnrisk.workspace import write_file

ALERTS_PER_PAGE = 10_000


@dataclass(frozen=True)
class Console:
    """Prints all alerts as paginated CSV with a header per page, optionally copying the output to a `transcript` folder.

    Spark's built-in console sink truncates its output but still collects the whole batch. This sink fetches one
    partition at a time. A batch replayed after a restart is printed again.
    """

    transcript: str | None = None

    def show(self, alerts: DataFrame, batch_id: BatchId) -> None:
        rows = to_file_columns(alerts).toLocalIterator(prefetchPartitions=True)
        lines = (
            ",".join("" if value is None else repr(value) for value in row)
            for row in rows
        )
        for page_no in count():
            page = list(islice(lines, ALERTS_PER_PAGE))
            text = "\n".join([",".join(ALERT_COLUMNS.values()), *page, ""])
            print(text, end="", flush=True)
            if self.transcript:
                write_file(
                    alerts.sparkSession,
                    f"{self.transcript}/{batch_id.stream}-{batch_id.number}-{page_no}.csv",
                    text,
                )
            if len(page) < ALERTS_PER_PAGE:
                return
