from types import SimpleNamespace

import pytest

from stockroom.session import work_root


def session(master, checkpoint, warehouse):
    """The parts of a session that name its folders."""
    conf = {"spark.checkpoint.dir": checkpoint, "spark.sql.warehouse.dir": warehouse}
    return SimpleNamespace(sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
                           conf=SimpleNamespace(get=lambda name, *_: conf[name]))


def test_work_lies_where_executors_reach_it():
    assert work_root(session("yarn", "hdfs://a/ck/", "file:/w"), "x") == "hdfs://a/ck/stockroom/x"
    assert work_root(session("yarn", None, "hdfs://a/w"), "x") == "hdfs://a/w/stockroom/x"
    assert work_root(session("local[4]", None, "file:/w"), "x") == "file:/w/stockroom/x"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        work_root(session("yarn", None, "file:/w"), "x")
