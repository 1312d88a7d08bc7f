from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from contextlib import ExitStack
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from tallyhouse.schemas import GAME_MESSAGES
from tallyhouse.session import build_session
from tallyhouse.sources.tables import table_path
from tests.awkward_tables import write_edge_case_tables
from tests.building import changed_settings, write_parquet


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.driver.memory": "4g",
        "spark.executorEnv.PYTHONPATH": str(Path(__file__).resolve().parents[1]),
        # The tests run many tiny jobs, for which the C2 JIT compiler costs more than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configure(spark) -> Iterator[Callable[[str, str], None]]:
    """Yield a function that overrides a session setting until the end of the test."""
    with ExitStack() as stack:
        yield lambda key, value: stack.enter_context(
            changed_settings(spark, {key: value})
        )


@pytest.fixture
def nothing_is_small(configure) -> None:
    """Disable automatic broadcast joins to simulate cluster-scale tables."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR doesn't name the folder of the sample tables")
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    output_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(output_dir)
    return str(output_dir)


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def in_three_files(tmp_path_factory) -> Callable[[str], str]:
    """Return a function that copies messages to a new directory as three files for batched replay."""

    def split_messages(data_dir: str) -> str:
        messages = pq.read_table(table_path(data_dir, GAME_MESSAGES)).to_pylist()
        archive_dir = str(tmp_path_factory.mktemp("archive"))
        for file_index in range(3):
            path = f"{table_path(archive_dir, GAME_MESSAGES)}/{file_index}.parquet"
            write_parquet(path, GAME_MESSAGES, messages[file_index::3])
        return archive_dir

    return split_messages


@pytest.fixture
def folder(tmp_path) -> str:
    return str(tmp_path)
