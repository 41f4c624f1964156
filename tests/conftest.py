import itertools
import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from rollbook.session import GROUP_ROWS_SETTING, build_session
from rollbook.sources.files import HadoopFileSystem
from tests.support.odd_data import EdgeCaseDataGenerator
from tests.support.tables import write_all_deliveries


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.ui.explainMode": "simple",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def set_conf(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Yield a function that overrides Spark session settings for the duration of a test."""
    original_values = {}

    def override_conf(name: str, value: object) -> None:
        original_values.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, str(value))

    yield override_conf
    for name, value in original_values.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture(scope="session")
def sample_data() -> str:
    """Return the directory containing the sample input tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_all_deliveries(
        tmp_path_factory.mktemp("odd"), **EdgeCaseDataGenerator(seed=1).tables()
    )


@pytest.fixture(params=["sample_data", "odd_data"])
def any_data(
    request: pytest.FixtureRequest, set_conf: Callable[[str, object], None]
) -> str:
    """Parametrize over both datasets. Edge-case data uses a small group size to split hot keys."""
    if request.param == "odd_data":
        set_conf(GROUP_ROWS_SETTING, 25)
    return request.getfixturevalue(request.param)


@pytest.fixture
def store_dir(tmp_path: Path) -> str:
    return str(tmp_path / "store")


@pytest.fixture
def delivered(tmp_path_factory: pytest.TempPathFactory) -> Callable[..., str]:
    """Return a factory that writes tables, passed by name, to a new data directory."""
    return lambda **tables: write_all_deliveries(
        tmp_path_factory.mktemp("data"), **tables
    )


@pytest.fixture
def stop_at_commit(monkeypatch: pytest.MonkeyPatch) -> Callable[..., None]:
    """Inject a one-time failure into the n-th commit from now, just before or after publishing."""
    original_create_text = HadoopFileSystem.create_text

    def inject_failure(number: int, published: bool = False) -> None:
        commit_counter = itertools.count(1)

        def create_text_or_fail(fs: HadoopFileSystem, path: str, text: str) -> None:
            should_fail = next(commit_counter) == number
            if published or not should_fail:
                original_create_text(fs, path, text)
            if should_fail:
                raise OSError("stopped by the test")

        monkeypatch.setattr(HadoopFileSystem, "create_text", create_text_or_fail)

    return inject_failure
