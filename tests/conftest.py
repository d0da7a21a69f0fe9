import os
from pathlib import Path

import pytest

from sortroom.common import scaling
from sortroom.operators import mailbox
from sortroom.plans.training import train
from sortroom.session import build_session
from sortroom.workspace import Workspace
from tests.helpers import seed, settings

NO_BROADCAST_OR_COALESCE_CONFIG = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "8g",
            # Use a large UTC offset to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Auckland",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(scope="session")
def data_dir():
    """Return the path to a sample mailbox of a few thousand emails, including dirty data."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def small_data_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture
def workspace(spark, tmp_path):
    """Return an empty workspace. Use `helpers.seed` on `tmp_path` to set its initial tables."""
    return Workspace(spark, str(tmp_path / "workspace"), str(tmp_path))


@pytest.fixture
def nothing_is_small(spark, monkeypatch):
    """Force the salted and shuffle joins used for large tables."""
    monkeypatch.setattr(scaling, "MAX_BROADCAST_ROWS", -1)
    monkeypatch.setattr(scaling, "SURELY_SMALL_BYTES", -1)
    monkeypatch.setattr(mailbox, "MAX_INLINE_LABELS", 0)
    with settings(spark, NO_BROADCAST_OR_COALESCE_CONFIG):
        yield


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain
