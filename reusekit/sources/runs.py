"""Tables with a partition for each run."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame


def write_run(rows: DataFrame, path: str, run_id: str) -> str:
    """Store a run's rows in its own partition, in place of what an earlier try left there.

    Rows of other runs stay. A run without rows leaves an empty partition. Returns the
    partition's path.
    """
    partition = os.path.join(path, f"run_id={run_id}")
    rows.drop("run_id").write.mode("overwrite").parquet(partition)
    return partition
