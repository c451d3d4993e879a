"""Streaming jobs must end with the batch answer, and rerunning must change nothing."""

import datetime as dt
import os
import tempfile

import pytest
from shoplens.workspace import job_dir


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.fixture(scope="module")
def feed(data_root):
    return os.path.join(data_root, "odd")


def test_work_folder_is_the_same_in_every_session(spark):
    folder = job_dir(spark, "job", "s3a://shop/tables")
    current = spark.sparkContext.getCheckpointDir()
    spark.sparkContext.setCheckpointDir(current.rsplit("/", 1)[0])  # as a new session does
    assert spark.sparkContext.getCheckpointDir() != current
    assert job_dir(spark, "job", "s3a://shop/tables/") == folder
