"""Shared fixtures: one local Spark session and the sample-data folders."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

RAW_EVENTS_SCHEMA = (
    "timestamp bigint, uid bigint, campaign bigint, conversion int, conversion_timestamp bigint, "
    "conversion_id bigint, attribution int, click int, click_pos int, click_nb int, cost double, cpo double, "
    "time_since_last_click bigint, cat1 bigint, cat2 bigint, cat3 bigint, cat4 bigint, cat5 bigint, "
    "cat6 bigint, cat7 bigint, cat8 bigint, cat9 bigint"
)


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[*]")
        .appName("touchline-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "8g")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="touchline-tests-"))
    yield session


@pytest.fixture(scope="session")
def data_dir() -> str:
    """The folder holding sf0.001, sf0.01 and sf0.1 (and the odd-rows sample)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch(spark):
    """A fresh warehouse root for one test, so tests never share published tables."""
    root = tempfile.mkdtemp(prefix="touchline-wh-")
    spark.conf.set("touchline.warehouse.dir", root)
    yield root
    spark.conf.unset("touchline.warehouse.dir")


def events(spark, rows: list[dict]):
    """Raw clickstream rows; unspecified columns are NULL."""
    names = [f.split()[0] for f in RAW_EVENTS_SCHEMA.split(", ")]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], RAW_EVENTS_SCHEMA)
