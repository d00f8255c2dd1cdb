from __future__ import annotations

import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


@pytest.fixture(scope="session")
def spark():
    from forecourt.session import build_session

    s = build_session(master="local[4]", app_name="forecourt-tests", shuffle_partitions=8)
    sc = s.sparkContext
    if not (sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="forecourt-ckpt-"))
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def small_root():
    from compare import table_root

    return table_root("sf0.001")


@pytest.fixture(scope="session")
def odd_root():
    from compare import table_root

    return table_root("odd")
