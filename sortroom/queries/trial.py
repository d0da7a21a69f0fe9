"""Scratch workspace, fixed timestamps and shared model for queries that run jobs."""

import hashlib
from contextlib import suppress
from datetime import UTC, datetime
from functools import lru_cache

from pyspark.sql import SparkSession

from sortroom.common import filesystem
from sortroom.common.scratch import get_application_folder, new_scratch_path
from sortroom.operators.classifier import NotEnoughLabelsError
from sortroom.plans.training import train
from sortroom.run import Run
from sortroom.sources.models import ModelStore
from sortroom.sources.tables import get_table_path
from sortroom.workspace import Workspace

# The run timestamp and holdout cutoff are fixed to make results reproducible.
RUN_TIME = datetime(2026, 1, 1, tzinfo=UTC)
HOLDOUT_START = datetime(2025, 11, 1, tzinfo=UTC)


def create_trial_run() -> Run:
    """Create a run with the fixed `RUN_TIME` timestamp."""
    return Run(time=RUN_TIME)


def create_trial_workspace(
    spark: SparkSession, data_dir: str, model_store: ModelStore | None = None
) -> Workspace:
    """Create a scratch workspace seeded from the tables in `data_dir`."""
    return Workspace(spark, new_scratch_path(spark, "workspace"), data_dir, model_store)


def get_shared_model_store(spark: SparkSession, data_dir: str) -> ModelStore:
    """Return this application's model store for `data_dir`. Changed inputs get a new store."""
    paths = [get_table_path(data_dir, name) for name in ("emails", "stop_words")]
    fingerprints = "\n".join(
        filesystem.get_path_fingerprint(spark, path) for path in paths
    )
    digest = hashlib.sha256(fingerprints.encode()).hexdigest()
    return _get_model_store(spark, f"{get_application_folder(spark)}/model-{digest}")


def create_trained_workspace(spark: SparkSession, data_dir: str) -> Workspace:
    """Create a trial workspace with the shared model for `data_dir`, training it if needed.

    If there are too few labels, no model is saved and each job handles the missing model itself.
    """
    workspace = create_trial_workspace(
        spark, data_dir, get_shared_model_store(spark, data_dir)
    )
    if not workspace.models.exists():
        with suppress(NotEnoughLabelsError):
            train(workspace, create_trial_run())
    return workspace


@lru_cache(maxsize=1)
def _get_model_store(spark: SparkSession, path: str) -> ModelStore:
    return ModelStore(spark, path)
