"""Run named pipeline stages in order, checkpointing progress so that an interrupted run can resume."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from itertools import takewhile

from pyspark.sql import SparkSession

from cinelake.sources import storage

logger = logging.getLogger(__name__)

StageMetrics = dict[str, float | None]
Stage = Callable[[], StageMetrics]


def run_stages(
    spark: SparkSession,
    workspace: str,
    stages: Mapping[str, Stage],
    restart_from: str | None = None,
) -> dict[str, StageMetrics]:
    """Run stages in order, stopping at the first failure, and return the metrics of each stage.

    Completed stages are checkpointed in ``progress.json``. An interrupted run resumes after them,
    and a completed run starts over. Pass ``restart_from`` to rerun from an earlier stage instead.
    """
    if restart_from is not None and restart_from not in stages:
        raise ValueError(
            f"no stage is called {restart_from!r}; the stages are {list(stages)}"
        )
    progress_file = f"{workspace}/progress.json"
    checkpoint = (
        storage.read_json(spark, progress_file)
        if storage.exists(spark, progress_file)
        else {}
    )
    if restart_from is None and checkpoint.keys() >= stages.keys():
        checkpoint = {}
    completed = {
        name: checkpoint[name]
        for name in takewhile(
            lambda name: name in checkpoint and name != restart_from, stages
        )
    }
    storage.write_json(spark, progress_file, completed)
    for name, stage in stages.items():
        if name not in completed:
            logger.info("Running stage %s in %s", name, workspace)
            completed[name] = stage()
            storage.write_json(spark, progress_file, completed)
    return completed
