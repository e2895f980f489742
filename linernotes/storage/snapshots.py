"""Human-readable snapshots of a job's stages, for debugging which step produced a bad value."""

from collections.abc import Mapping
from datetime import UTC, datetime

from pyspark.sql import DataFrame

from linernotes.concurrency import run_concurrently_by_key


def snapshot_stages(
    stages: Mapping[str, DataFrame], root: str, run_id: str | None = None
) -> str:
    """Write each stage as JSON Lines to ``root/run_id/<stage>`` and return the run directory.

    The run id defaults to the current UTC time, so that no run overwrites another.
    """
    run_dir = f"{root}/{run_id or datetime.now(UTC).strftime('%Y%m%dT%H%M%S.%fZ')}"
    spark = next(iter(stages.values())).sparkSession
    run_concurrently_by_key(
        spark,
        stages,
        lambda stage: stages[stage].write.json(
            f"{run_dir}/{stage}", ignoreNullFields=False
        ),
    )
    return run_dir
