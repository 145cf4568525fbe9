import re
from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from tests.support import physical_plan


@pytest.fixture(autouse=True)
def small_shuffles(configure) -> None:
    """Use fewer shuffle partitions, since the test datasets are small."""
    configure({"spark.sql.shuffle.partitions": "4"})


@pytest.fixture
def natively(monkeypatch) -> Callable[[DataFrame], DataFrame]:
    """Return a pass-through check that rejects Python UDFs and cross joins. Also apply it to temporary tables."""
    original_write = DataFrameWriter.parquet

    def assert_native_plan(df: DataFrame) -> DataFrame:
        assert not re.search(
            "Python|Pandas|Arrow|Cartesian|NestedLoop", physical_plan(df)
        )
        return df

    def check_and_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        assert_native_plan(writer._df)
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", check_and_write)
    return assert_native_plan
