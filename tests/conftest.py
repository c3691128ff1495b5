import os
import tempfile

import pytest

from tagmart.session import create_session


def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (no default on purpose)."""
    return os.environ["TEST_DATA_DIR"]


def source_dir(scale: str = "sf0.01") -> str:
    return os.path.join(data_root(), scale)


def odd_dir() -> str:
    """The small copy of the tables with NULLs, repeated rows and keys."""
    return os.path.join(data_root(), "odd")


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="tagmart-tests-")
    session = create_session(
        "local[4]", app_name="tagmart-tests", shuffle_partitions=4,
        extra_conf={"spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
                    "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    # Jobs store tables under the cluster's checkpoint folder; tests supply
    # their own when the session has none.
    if not session.conf.get("spark.checkpoint.dir", None) and \
            not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()
