import os
import tempfile

import pytest
from pyspark.sql import SparkSession

TABLES = (
    "firms", "departments", "recruiters", "source_channels", "requisitions", "applicants", "applications",
    "portal_events", "screen_scores", "roster_rows", "time_entries", "item_orders",
)


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("staffline-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="staffline-test-"))
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return f"{data_root()}/sf0.01"


@pytest.fixture(scope="session")
def odd() -> str:
    path = f"{data_root()}/odd"
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_root().rstrip("/")), "odd")
    return path


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="staffline-run-")
