from __future__ import annotations

import pytest

from roastledger import SalesAnalysis, build_session
from roastledger.session import session_conf
from roastledger.sources import folders
from roastledger.sources.scratch import spool
from tests import awkward
from tests.support import get_test_data_dir


@pytest.fixture(scope="session")
def spark():
    conf = {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "6g"}
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def as_if_large(spark):
    """Exercise the large-data code paths by disabling broadcast joins and partition coalescing."""
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_conf(spark, conf):
        yield


@pytest.fixture
def interrupt(monkeypatch):
    """Run an action and interrupt it after its files are written but before they are committed."""

    def raise_interrupt(*_):
        raise KeyboardInterrupt

    def run(action, *args):
        with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
            patch.setattr(folders, "_rename", raise_interrupt)
            action(*args)

    return run


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("awkward")
    awkward.write_inputs(folder)
    return str(folder)


@pytest.fixture(scope="session")
def sample(spark) -> SalesAnalysis:
    """Return an analysis of the mid-sized sample dataset with its fact table materialized."""
    analysis = SalesAnalysis.from_folder(spark, get_test_data_dir("sf0.01"))
    return analysis.using(fact=spool(analysis.fact))
