import os
from concurrent.futures import ProcessPoolExecutor
from multiprocessing import get_context
from pathlib import Path

import pytest

from shelfcast.session import build_session
from shelfcast.sources.shop import Shop
from tests import shops
from tests.full_size_model import answer_all


@pytest.fixture(scope="session")
def spark():
    # Use a time zone far from UTC to expose results that depend on the session time zone.
    settings = {
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
    }
    # Retry failed tasks once, since a cluster would also retry them.
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def full_size_model(sample_dir):
    """Yield a future of the 400-tree model's results. Training takes minutes on few cores, so use a subprocess."""
    with ProcessPoolExecutor(1, get_context("spawn")) as pool:
        yield pool.submit(answer_all, sample_dir)


@pytest.fixture(scope="session", autouse=True)
def start_training_early(request):
    if any("full_size_model" in test.fixturenames for test in request.session.items):
        request.getfixturevalue("full_size_model")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return shops.write_shop(
        tmp_path_factory.mktemp("awkward"), **shops.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return shops.write_shop(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def make_shop(spark, tmp_path_factory):
    """Return a factory that builds a shop from a few rows, with one customer, category and product by default."""

    def make(**tables) -> Shop:
        return Shop(
            spark,
            shops.write_shop(
                tmp_path_factory.mktemp("shop"), **{**shops.BASE_TABLES, **tables}
            ),
        )

    return make


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of one test."""
    original_settings = {}

    def override_settings(settings: dict) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original_settings.items():
        spark.conf.set(name, value)
