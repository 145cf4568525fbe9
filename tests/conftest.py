from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import DataFrame, SparkSession

from payloom.session import build_session
from payloom.sources.tables import read_table
from tests.support import add_rows


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a local session in a time zone far from UTC, with DST, to expose time zone dependencies."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.driver.memory": "4g",
        # Tests run thousands of tiny tasks, so avoid zeroing large memory pages and launching file listing jobs.
        "spark.buffer.pageSize": "1m",
        "spark.sql.codegen.aggregate.fastHashMap.capacityBit": "10",
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def table(spark, tmp_path_factory) -> Callable[[str, list[dict]], DataFrame]:
    """Return a factory that builds a known table from its name and rows."""

    def build_table(name: str, rows: list[dict]) -> DataFrame:
        return read_table(
            spark, add_rows(tmp_path_factory.mktemp("table"), name, rows), name
        )

    return build_table


@pytest.fixture
def configure(spark) -> Iterator[Callable[[dict[str, str]], None]]:
    """Override session settings for the duration of one test."""
    original_settings: dict[str, str | None] = {}

    def override_settings(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
