"""Shared fixtures, including the Spark session and the input data directories."""

import os
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quayside.operators.ordered import HOT_KEY_ROWS_CONF
from quayside.queries.workspace import new_database
from quayside.session import build_session, session_settings
from quayside.sinks.files import FileDataset
from tests.support import odd_inputs


def pytest_addoption(parser):
    parser.addoption(
        "--inputs",
        help="other inputs to check the queries on: handmade, empty, or folders under TEST_DATA_DIR, joined by commas",
    )


def pytest_generate_tests(metafunc):
    if "data_dir" in metafunc.fixturenames:
        inputs_option = metafunc.config.getoption("inputs", None)
        metafunc.parametrize(
            "data_dir",
            inputs_option.split(",") if inputs_option else metafunc.module.INPUTS,
            indirect=True,
        )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    scratch_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "tests",
        {
            "spark.master": "local[*,2]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(scratch_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(scratch_dir / "shared"))
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def built_inputs(tmp_path_factory, sample_root):
    root = tmp_path_factory.mktemp("inputs")
    tables = odd_inputs.tables()
    odd_inputs.write(tables, root / "handmade", like=sample_root / "sf0.001")
    odd_inputs.write(
        dict.fromkeys(tables, []), root / "empty", like=sample_root / "sf0.001"
    )
    return root


@pytest.fixture
def data_dir(request, spark, built_inputs, sample_root):
    """Yield an input directory. ``handmade`` uses a non-UTC time zone and treats every repeated key as a hot key."""
    generated_dir = built_inputs / request.param
    edge_case_settings = {
        "spark.sql.session.timeZone": "America/St_Johns",
        HOT_KEY_ROWS_CONF: "2",
    }
    with session_settings(
        spark, edge_case_settings if request.param == "handmade" else {}
    ):
        yield str(
            generated_dir if generated_dir.exists() else sample_root / request.param
        )


@pytest.fixture
def files(spark, tmp_path):
    return FileDataset(spark, str(tmp_path / "dataset"))


@pytest.fixture
def database(spark):
    with new_database(spark, "dataset") as dataset:
        yield dataset


@pytest.fixture(params=["files", "database"])
def dataset(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def small_workers(spark, monkeypatch):
    """Fail any job that sends a Python worker an Arrow batch larger than 4 MB."""
    spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
    dataframe_class = type(spark.range(0))
    original_arrow_udf = F.arrow_udf
    original_map_in_arrow = dataframe_class.mapInArrow

    def check_batch_size(batch):
        if batch.nbytes > 4 * 1024**2:
            raise MemoryError(f"a batch of {batch.nbytes} bytes")
        return batch

    def checked_arrow_udf(func, return_type):
        def wrapper(values: pa.Array) -> pa.Array:
            return func(check_batch_size(values))

        return original_arrow_udf(wrapper, return_type)

    def checked_map_in_arrow(df, func, schema):
        return original_map_in_arrow(
            df, lambda batches: func(map(check_batch_size, batches)), schema
        )

    monkeypatch.setattr(F, "arrow_udf", checked_arrow_udf)
    monkeypatch.setattr(dataframe_class, "mapInArrow", checked_map_in_arrow)
