"""Where jobs keep intermediate tables: the session's shared checkpoint folder."""

from __future__ import annotations

import pytest

from plantline.session import shared_dir


class _Conf:
    def __init__(self, values: dict[str, str]):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)


class _Context:
    def __init__(self, master: str, configured: dict[str, str]):
        self.master = master
        self._conf = _Conf(configured)
        self.checkpoint_dir = None

    def getCheckpointDir(self):
        return self.checkpoint_dir

    def setCheckpointDir(self, path):
        self.checkpoint_dir = path

    def getConf(self):
        return self._conf


class _Session:
    """Stands in for a session so that cluster masters can be tried without a cluster."""

    def __init__(self, master: str, configured: dict[str, str] | None = None):
        self.sparkContext = _Context(master, configured or {})
        self.conf = _Conf({})


def test_cluster_session_without_shared_folder_is_refused():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_dir(_Session("yarn"))


def test_cluster_session_uses_the_configured_folder():
    session = _Session("spark://head:7077", {"spark.checkpoint.dir": "hdfs://shared/ckpt"})
    assert shared_dir(session) == "hdfs://shared/ckpt"


def test_local_session_gets_a_private_folder():
    session = _Session("local[2]")
    path = shared_dir(session)
    assert path and session.sparkContext.getCheckpointDir() == path
