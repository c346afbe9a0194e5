"""Where jobs keep their files when the session names no shared folder."""

from __future__ import annotations

import pytest

from carepulse.session import new_run_dir, shared_dir


class _Conf:
    def get(self, key, default=None):
        return default


class _Context:
    def __init__(self, master):
        self.master = master
        self.folder = None

    def getCheckpointDir(self):
        return self.folder

    def setCheckpointDir(self, folder):
        self.folder = folder


class _Session:
    """A stand-in for a session whose options name no checkpoint folder."""

    def __init__(self, master):
        self.conf = _Conf()
        self.sparkContext = _Context(master)


def test_local_session_gets_one_folder_on_its_context():
    session = _Session("local[2]")
    first = shared_dir(session)
    assert session.sparkContext.folder == first
    assert shared_dir(session) == first
    assert new_run_dir(session, "job").startswith(first + "/job-")


def test_cluster_session_without_a_folder_is_refused():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_dir(_Session("yarn"))
