"""Shared fixtures for the Spark session and the test data directories."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import made_up
from twinsift.sizing import ROWS_PER_TASK_SETTING


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        # The tests run thousands of tiny queries, for which the optimising JIT compiler costs more than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        # Skip checksum files to speed up writing the many small temporary tables.
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "UTC",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    session = (
        SparkSession.builder.master("local[*]").config(map=spark_conf).getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def rows_per_task(spark):
    """Yield a setter for rows per task. Low values trigger the large-table code paths: many ranges, salts and blocks."""
    yield lambda num_rows: spark.conf.set(ROWS_PER_TASK_SETTING, str(num_rows))
    spark.conf.unset(ROWS_PER_TASK_SETTING)


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return made_up.write_tables(
        tmp_path_factory.mktemp("odd"), made_up.generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return made_up.write_tables(
        tmp_path_factory.mktemp("empty"), dict.fromkeys(made_up.SCHEMAS, [])
    )
