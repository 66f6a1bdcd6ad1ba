import os
import tempfile

import pytest

from wardstat.session import local_session


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="wardstat-tests-")
    session = local_session(
        cores=8, shuffle_partitions=8, checkpoint_dir=os.path.join(work, "ck"), max_partition_bytes=1 << 20
    )
    yield session
    session.stop()
