from __future__ import annotations

import pytest

from blotter.session import build_session
from tests.odd_rows import generate_edge_case_tables
from tests.support import LARGE_DATA_SETTINGS, configured, sample_dir, write_data_dir

# Use a time zone with daylight saving to expose local timestamps that are wrongly treated as instants.
TIME_ZONE = "America/New_York"


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": TIME_ZONE,
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": f"-Duser.timezone={TIME_ZONE}",
        "spark.ui.showConsoleProgress": "false",
    }
    # Retry failed tasks, as a cluster would.
    session = build_session("local[*, 2]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def large(spark):
    """Yield the Spark session configured to plan queries as it would for large tables."""
    with configured(spark, LARGE_DATA_SETTINGS):
        yield spark


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_data_dir(
        tmp_path_factory.mktemp("odd"), generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_data_dir(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session", params=["sf0.1", "odd", "empty"])
def any_dir(request, odd_dir, empty_dir):
    return {"odd": odd_dir, "empty": empty_dir}.get(request.param) or sample_dir(
        request.param
    )
