"""Shared fixtures: one local Spark session and the folders of the test extracts.

TEST_DATA_DIR names the folder that holds the extracts sf0.001, sf0.01, sf0.1
and odd (a small extract with nulls, repeated rows and repeated keys).
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    run = tempfile.mkdtemp(prefix="tracelake-tests-")
    session = (SparkSession.builder.master("local[*]")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.checkpoint.dir", os.path.join(run, "checkpoints"))
               .config("tracelake.output.dir", os.path.join(run, "out"))
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def run_dir():
    return tempfile.mkdtemp(prefix="tracelake-run-")
