import os

import pytest

from hearthline.session import build_session
from tests.odd_rows import make_edge_case_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_dir / "shared"),
            "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
            # A large UTC offset plus daylight saving time exposes any dependence on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Chatham",
            # Expose any dependence on the JVM's default charset, which is ASCII on a machine without a locale.
            "spark.driver.extraJavaOptions": "-Dfile.encoding=US-ASCII",
            "spark.driver.memory": "3g",
            # On a local filesystem, the default manager spawns several processes per streaming checkpoint file.
            "spark.sql.streaming.checkpointFileManagerClass": (
                "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
            ),
            "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


def _get_sample_dir(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds the sample tables in {name}.",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


@pytest.fixture(scope="session")
def sample_dir():
    return _get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir():
    return _get_sample_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "odd", "empty"])
def data_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture(scope="module")
def selected_jobs(request):
    """Return the distinct ``job`` values of the module's selected tests, so a fixture can batch only those jobs."""
    tests = [
        test
        for test in request.session.items
        if test.module is request.module and "job" in test.fixturenames
    ]
    return list(dict.fromkeys(test.callspec.params["job"] for test in tests))
