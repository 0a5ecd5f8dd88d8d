"""The checkpoint root comes from the session; a local session without one gets its own folder."""

from __future__ import annotations

from rivulet.session import checkpoint_root, run_folder


def test_root_is_read_from_the_session(spark):
    root = checkpoint_root(spark)
    assert root == spark.sparkContext.getConf().get("spark.checkpoint.dir").rstrip("/")
    a, b = run_folder(spark, "job"), run_folder(spark, "job")
    assert a != b and a.startswith(root + "/job-")


class _Conf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)


class _Context:
    def __init__(self, master):
        self.master = master
        self.folder = None

    def getConf(self):
        return _Conf({})

    def getCheckpointDir(self):
        return self.folder

    def setCheckpointDir(self, path):
        self.folder = path + "/ctx"


class _Session:
    def __init__(self, master):
        self.conf = _Conf({})
        self.sparkContext = _Context(master)


def test_local_fallback_and_cluster_refusal():
    import pytest

    local = _Session("local[2]")
    first = checkpoint_root(local)
    assert first.endswith("/ctx") and checkpoint_root(local) == first
    with pytest.raises(RuntimeError):
        checkpoint_root(_Session("yarn"))
