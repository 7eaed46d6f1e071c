"""Shared fixtures: the Spark session and the datasets used to test queries."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from flowlake.lake.warehouse import Warehouse
from flowlake.session import build_local_session
from tests.support.awkward import make_edge_case_tables
from tests.support.tables import write_tables


def pytest_addoption(parser):
    parser.addoption(
        "--datasets",
        default="sf0.01,awkward",
        help="folders under TEST_DATA_DIR, or the generated 'awkward', 'awkward-SEED' and 'empty'",
    )
    parser.addoption(
        "--large-paths",
        action="store_true",
        help="take the code paths that are otherwise chosen only for larger inputs",
    )


def pytest_generate_tests(metafunc):
    if "data_dir" in metafunc.fixturenames:
        names = metafunc.config.getoption("datasets").split(",")
        metafunc.parametrize("data_dir", names, indirect=True)


@pytest.fixture(scope="session", autouse=True)
def thresholds(request):
    with pytest.MonkeyPatch.context() as patch:
        if request.config.getoption("large_paths"):
            patch.setattr("flowlake.operators.change_filter.POLLS_PER_WINDOW", 0)
        yield


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # Results must not depend on the session time zone. This one has a half-hour offset and DST.
        "spark.sql.session.timeZone": "Australia/Lord_Howe",
    }
    session = build_local_session(4, settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def dataset(tmp_path_factory):
    """Return a function that resolves a dataset's directory, generating it on first use if needed."""
    generated_dir = tmp_path_factory.mktemp("datasets")

    def get_dataset_dir(name: str) -> str:
        kind, _, seed = name.partition("-")
        if kind not in ("awkward", "empty"):
            if "TEST_DATA_DIR" not in os.environ:
                pytest.skip("TEST_DATA_DIR doesn't name the sample tables")
            return str(Path(os.environ["TEST_DATA_DIR"]) / name)
        if not (generated_dir / name).exists():
            write_tables(
                generated_dir / name,
                make_edge_case_tables(int(seed or 0)) if kind == "awkward" else {},
            )
        return str(generated_dir / name)

    return get_dataset_dir


@pytest.fixture
def data_dir(request, dataset):
    return dataset(request.param)


@pytest.fixture
def awkward(dataset):
    return dataset("awkward")


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))
