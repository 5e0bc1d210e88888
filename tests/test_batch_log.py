"""Test that compacting a stream's small output files never loses or duplicates rows."""

import pytest

from txnrisk.sources import batch_log
from txnrisk.sources.alert_store import AlertStore
from txnrisk.sources.batch_log import BatchId, BatchLog
from txnrisk.workspace import small_table


@pytest.fixture(autouse=True)
def merging_in_pairs(monkeypatch):
    monkeypatch.setattr(batch_log, "SEGMENTS_PER_MERGE", 2)


def append(log: BatchLog, *batch_numbers: int) -> None:
    for batch_number in batch_numbers:
        log.append(
            small_table(log.spark, [(batch_number, 1, 1)], log.schema),
            BatchId("s", batch_number),
        )


def test_stream_batches_are_compacted_as_plain_csv(spark, tmp_path):
    store = AlertStore(spark, str(tmp_path))
    log = store.stream_log("stream")
    append(log, 0, 1, 2, 3, 5, 6, 7)
    log.append(small_table(spark, [], log.schema), BatchId("s", 8), is_empty=True)
    folders = sorted(path.name for path in tmp_path.glob("alerts/*/*"))
    assert folders == ["delivery=s_0_to_3", "delivery=s_5_to_6", "delivery=s_7_to_7"]
    assert [path.read_text().splitlines()[0] for path in tmp_path.rglob("*.csv")] == [
        "Time,Amount,Prediction"
    ] * 3
    assert sorted(row.time_s for row in store.read().collect()) == [0, 1, 2, 3, 5, 6, 7]


@pytest.mark.parametrize("merge_finished", [False, True])
def test_restart_after_compaction_crash_preserves_rows_and_deletes_only_its_own_segments(
    spark, tmp_path, monkeypatch, merge_finished
):
    def open_log() -> BatchLog:
        return BatchLog(spark, f"{tmp_path}/batch=", "number long, a long, b long")

    def crash(*_):
        raise OSError("made-up failure")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up"):
        patch.setattr(batch_log, "hadoop_path", crash)
        append(open_log(), 0, 1, 2)
    if not merge_finished:
        (tmp_path / "batch=s_0_to_1" / "_SUCCESS").unlink()
    paths_after_crash = set(tmp_path.iterdir())
    append(open_log(), 2, 3, 4)
    append(open_log(), 4)
    assert paths_after_crash < set(tmp_path.iterdir())
    assert sorted(row.number for row in open_log().read().collect()) == [0, 1, 2, 3, 4]
    assert open_log().read(without=BatchId("s", 4)).count() == 4
