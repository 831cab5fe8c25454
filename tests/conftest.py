"""Shared fixtures for the Spark session and test datasets."""

import os

import pytest

from millrace.session import create_local_session
from tests import awkward_tables
from tests.support import CASES, PLAN_CONFS, Tables, settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    test_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.shuffle.partitions": "3",
        # Without checksum files, Hadoop starts half as many processes to set permissions.
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    }
    session = create_local_session(memory="6g", settings=test_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture(params=PLAN_CONFS)
def any_plan(request, spark):
    """Run a test with the default limits and with overrides that force each alternative plan."""
    with settings(spark, PLAN_CONFS[request.param]):
        yield


@pytest.fixture(scope="session")
def sample(spark):
    """Generated tables with realistic data."""
    return Tables(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory):
    """Small tables that cover edge cases."""
    return Tables.write(
        spark, tmp_path_factory.mktemp("awkward"), awkward_tables.build()
    )


@pytest.fixture(scope="session")
def empty(spark, tmp_path_factory):
    """Empty tables, except for the header row of the wide CSV."""
    header = {"survey_lines": [(1, "caseid,telfs,tesex,teage,t010101")]}
    return Tables.write(spark, tmp_path_factory.mktemp("empty"), header)


@pytest.fixture(params=["sample", "awkward", "empty"])
def tables(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(params=CASES, ids="-".join)
def case(request, spark):
    """Each dataset with the default plans, plus the edge-case dataset with the alternative plans."""
    dataset, plan = request.param
    with settings(spark, PLAN_CONFS[plan]):
        yield request.getfixturevalue(dataset)
