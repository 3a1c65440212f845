"""Spark session and data directory fixtures shared by all tests."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tablelens.plans.limits import BROADCAST_BYTES_SETTING, TASK_ROWS_SETTING
from tablelens.session import build_session
from tablelens.sources.catalog import ScriptTables, create_table
from tests.awkward_tables import build_edge_case_tables, write_tables
from tests.support import make_df


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Create a local session in a time zone with DST; results must not depend on the time zone."""
    # On tiny tables the JVM's optimizing JIT compiler costs more time than it saves.
    jvm_options = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
    os.environ.setdefault("SPARK_SUBMIT_OPTS", jvm_options)
    session = build_session(
        "tablelens-tests",
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.sql.ui.retainedExecutions": "10",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def crowded(spark: SparkSession) -> SparkSession:
    """Create a session that forces large-data plans: no broadcasts and a low task row limit."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(BROADCAST_BYTES_SETTING, "0")
    session.conf.set(TASK_ROWS_SETTING, "20")
    return session


@pytest.fixture(params=["spark", "crowded"])
def either(request: pytest.FixtureRequest) -> SparkSession:
    """Parametrize a test over the small-data and large-data query plans."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), build_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def store_scripts(spark: SparkSession, tmp_path: Path) -> Callable[..., ScriptTables]:
    """Return a factory that writes metadata and history rows to a new pair of catalog tables."""

    def create_script_tables(
        metadata: list[tuple], history: list[tuple] = ()
    ) -> ScriptTables:
        tables = ScriptTables(
            f"scripts_{uuid.uuid4().hex}", f"attempts_{uuid.uuid4().hex}"
        )
        for name, df in (
            (tables.metadata, make_df(spark, "sql_metadata", metadata)),
            (tables.history, make_df(spark, "execution_history", history)),
        ):
            create_table(df.coalesce(1), name, str(tmp_path / "stored tables" / name))
        return tables

    return create_script_tables
