"""Table appends that are safe with concurrent writers.

Spark's append mode stages the files of all jobs in one shared folder, which the first job to finish commits or deletes
entirely. Here each job gets its own staging folder, prefixed with an underscore so that readers ignore it.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from txnrisk.errors import TxnRiskError
from txnrisk.workspace import exists, hadoop_path, write_file


def _delete_temp_path(spark: SparkSession, path: str) -> None:
    file_system, fs_path = hadoop_path(spark, path)
    file_system.delete(fs_path, True)


def append_files(df: DataFrame, path: str) -> None:
    """Append rows to a Parquet table. All files are staged first, then each is moved into place atomically."""
    spark = df.sparkSession
    staging_dir = f"{path.rstrip('/')}/_incoming-{uuid.uuid4().hex}"
    file_system, staging_path = hadoop_path(spark, staging_dir)
    try:
        df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
        ).parquet(staging_dir)
        staged_files = file_system.listStatusIterator(staging_path)
        while staged_files.hasNext():
            file = staged_files.next().getPath()
            if not file_system.rename(
                file, staging_path.getParent().suffix(f"/{file.getName()}")
            ):
                raise TxnRiskError(f"{file.getName()} could not be added to {path}.")
    finally:
        _delete_temp_path(spark, staging_dir)


def _try_claim_number(spark: SparkSession, folder: str, number: int) -> bool:
    """Try to claim a number by renaming a temporary folder to it, and return whether the claim succeeded.

    If another job claimed the number first, the rename only nests the temporary folder inside the existing claim.
    """
    token = uuid.uuid4().hex
    claim_dir = f"{folder}/{number}"
    file_system, temp_path = hadoop_path(spark, f"{folder}/bid-{token}")
    write_file(spark, f"{folder}/bid-{token}/{token}", "")
    if not file_system.rename(
        temp_path, hadoop_path(spark, claim_dir)[1]
    ) and not exists(spark, claim_dir):
        raise TxnRiskError(f"{claim_dir} could not be made.")
    for parent in (folder, claim_dir):
        _delete_temp_path(spark, f"{parent}/bid-{token}")
    return exists(spark, f"{claim_dir}/{token}")


@contextmanager
def claimed_number(spark: SparkSession, folder: str, least: int) -> Iterator[int]:
    """Claim and yield the lowest available number >= `least`, releasing it if the block raises.

    Claims are stored in `folder`, and are exclusive on file systems with atomic directory renames, such as HDFS.
    """
    number = next(
        number for number in count(least) if _try_claim_number(spark, folder, number)
    )
    try:
        yield number
    except Exception:
        _delete_temp_path(spark, f"{folder}/{number}")
        raise
