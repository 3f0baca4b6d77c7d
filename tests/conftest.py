"""Shared fixtures: a local Spark session and the test tables folder."""

from __future__ import annotations

import os
import tempfile

import pytest

from lakeshelf.session import build_session

os.environ.setdefault("TZ", "UTC")


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", "lakeshelf-tests", 4)
    # Tests run locally; a fresh folder stands in for the shared checkpoint folder.
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="lakeshelf-test-"))
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def tables(data_root) -> str:
    """The sf0.01 tables: large enough to hit the odd rows, small enough to be quick."""
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def small_tables(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture
def counted(spark):
    """A function that gives a table's rows and an accumulator of how many rows Spark has computed for it."""
    def watch(df):
        seen = spark.sparkContext.accumulator(0)

        def tally(batches):
            for batch in batches:
                seen.add(batch.num_rows)
                yield batch

        return df.mapInArrow(tally, df.schema), seen
    return watch
