import os
from contextlib import contextmanager
from itertools import count

import pytest

from ledgerclose.session import build_session, temporary_settings
from ledgerclose.sources.folders import Folder
from tests.support.awkward import generate_edge_case_tables
from tests.support.books import write_books


@pytest.fixture(scope="session")
def spark():
    """Create a session in a time zone with DST, to catch results that depend on the time zone."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        "spark.sql.session.timeZone": "Europe/Berlin",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_books():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_books(spark, tmp_path_factory):
    return write_books(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_books(spark, tmp_path_factory):
    return write_books(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def books(spark, tmp_path):
    """Return a factory that writes the given tables to a new folder and returns its path."""
    counter = count()
    return lambda **tables: write_books(tmp_path / f"books-{next(counter)}", **tables)


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def written(spark, output):
    """Return a function that reads an output dataset as plain Parquet, like an external reader."""
    return lambda name: spark.read.parquet(f"{output}/{name}")


@pytest.fixture
def as_if_large(spark):
    """Simulate large tables: disable auto-broadcast and coalescing, and lower skew thresholds."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    }
    with temporary_settings(spark, settings):
        yield


@pytest.fixture
def stop_at(monkeypatch):
    """Return a context manager that injects and expects a crash after a dataset is written."""

    @contextmanager
    def fail_after_write(path_suffix):
        original_write = Folder.write

        def write_then_fail(folder, name, *args, **kwargs):
            result = original_write(folder, name, *args, **kwargs)
            if f"{folder.path}/{name}".endswith(path_suffix):
                raise RuntimeError("stopped by the test")
            return result

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped by the test"
        ):
            patch.setattr(Folder, "write", write_then_fail)
            yield

    return fail_after_write
