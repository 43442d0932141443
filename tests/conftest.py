import os
from pathlib import Path

import pytest

from stratolake.operators.sizing import GROUP_ROWS_SETTING
from stratolake.plans.lake import Lake
from stratolake.session import build_session
from stratolake.sources.locations import Location
from tests.awkward_data import write_edge_case_tables
from tests.support import DataFolder, settings


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            # Use a zone with DST to catch expressions that depend on the session time zone.
            "spark.sql.session.timeZone": "Australia/Sydney",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> DataFolder:
    """Small synthetic tables with many edge-case rows."""
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_dir)
    return DataFolder(data_dir)


@pytest.fixture(scope="session")
def sample() -> DataFolder:
    """The provided sample tables at the medium scale factor (sf0.01)."""
    return DataFolder(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(params=["awkward", "sample"])
def data(request) -> DataFolder:
    return request.getfixturevalue(request.param)


@pytest.fixture
def folder(spark, tmp_path) -> Location:
    return Location(spark, tmp_path)


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def bundling(spark, awkward):
    """Set the group row limit to the largest edge-case city-day size and use tiny Arrow batches."""
    all_readings = "(FROM raw_readings UNION ALL FROM next_readings)"
    sizes = awkward.rows(
        f"SELECT count(*) AS size FROM {all_readings} GROUP BY city, timestamp::DATE"
    )
    limit = max(row["size"] for row in sizes)
    overrides = {
        GROUP_ROWS_SETTING: limit,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 7,
    }
    with settings(spark, overrides):
        yield limit
