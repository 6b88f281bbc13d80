"""Where jobs may write when a session names no shared folder."""

from types import SimpleNamespace

import pytest

from complaintlake.session import shared_root


@pytest.mark.parametrize("master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"])
def test_a_cluster_needs_a_shared_folder(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    session = SimpleNamespace(conf={}, sparkContext=context)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_root(session)


def test_a_local_session_gets_a_folder(spark):
    assert shared_root(spark)
