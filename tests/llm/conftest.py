import pyarrow.parquet as pq
import pytest

from sortroom.common import scaling
from tests.helpers import settings


@pytest.fixture(scope="session")
def corpus(data_dir):
    """Return the rows of the sample `documents` table."""
    return pq.read_table(f"{data_dir}/documents.parquet").to_pylist()


@pytest.fixture
def no_broadcasts(spark, monkeypatch):
    """Force the salted and shuffle joins used for a large corpus."""
    monkeypatch.setattr(scaling, "fits_broadcast", lambda df: False)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield
