"""The shared work folder is taken from the session; a session that names none is an error."""

import pytest

from funnelcast import session as fs


class _Conf:
    def __init__(self, values):
        self.values = dict(values)

    def get(self, key, default=None):
        return self.values.get(key, default)


class _Context:
    def __init__(self, folder=None):
        self.folder = folder

    def getCheckpointDir(self):
        return self.folder


class _Session:
    def __init__(self, values, folder=None):
        self.conf = _Conf(values)
        self.sparkContext = _Context(folder)


def test_work_root_uses_the_configured_folder():
    s = _Session({fs.CHECKPOINT_DIR_KEY: "/shared/checkpoints/"})
    assert fs.work_root(s) == "/shared/checkpoints"
    assert fs.fresh_path(s, "x") != fs.fresh_path(s, "x")


def test_work_root_uses_the_folder_set_on_the_context():
    assert fs.work_root(_Session({}, "/shared/set-later")) == "/shared/set-later"


def test_work_root_without_a_shared_folder_is_an_error():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        fs.work_root(_Session({}))
