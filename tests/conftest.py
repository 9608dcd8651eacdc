import os

import pytest

from tests import awkward_data
from tideledger.operators import joins
from tideledger.session import build_session, temporary_settings

SIZES = ("small_tables", "small_changes", "large_changes")

# Maps each parametrized query-test fixture to its (command-line option, default, choices).
OPTIONS = {
    "data_dir": (
        "--data",
        "awkward",
        "awkward[:seed], empty, a folder in TEST_DATA_DIR",
    ),
    "chosen_size": ("--sizes", SIZES[0], ", ".join(SIZES)),
}


def pytest_addoption(parser):
    for option, default, choices in OPTIONS.values():
        parser.addoption(
            option,
            default=default,
            help=f"for the query tests, comma-separated: {choices}",
        )


def pytest_generate_tests(metafunc):
    for fixture, (option, default, _) in OPTIONS.items():
        if fixture in metafunc.fixturenames:
            values = metafunc.config.getoption(option, default).split(",")
            metafunc.parametrize(fixture, values, indirect=True)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        # Use a large, fractional-hour UTC offset to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Chatham",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("tideledger-tests", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


def force_plans_for_size(size, spark, monkeypatch):
    """Force the query plans that the library would choose for inputs of the given size."""
    if size != "small_tables":
        monkeypatch.setattr(joins, "estimated_bytes", lambda df: 2**50)
    no_broadcast_settings = {
        joins.BROADCAST_LIMIT_SETTING: "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    return temporary_settings(
        spark, no_broadcast_settings if size == "large_changes" else {}
    )


@pytest.fixture(params=SIZES)
def any_size(request, spark, monkeypatch):
    with force_plans_for_size(request.param, spark, monkeypatch):
        yield


@pytest.fixture
def chosen_size(request, spark, monkeypatch):
    with force_plans_for_size(request.param, spark, monkeypatch):
        yield


@pytest.fixture(scope="session")
def data_dir(request, tmp_path_factory):
    """Return a directory containing all input datasets."""
    name, _, seed = request.param.partition(":")
    if name == "awkward":
        return awkward_data.write_random_data_sets(
            tmp_path_factory.mktemp(name), int(seed or 0)
        )
    if name == "empty":
        return awkward_data.write_data_sets(tmp_path_factory.mktemp(name))
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def sample_dir():
    """Return the directory of realistic sample datasets (100 hosts and a few thousand trips)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
