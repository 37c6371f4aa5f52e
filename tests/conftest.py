import tempfile

import pytest

from palimpsest.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[8]",
        app_name="palimpsest-tests",
        **{"spark.sql.shuffle.partitions": "8", "spark.default.parallelism": "8"},
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        folder = tempfile.mkdtemp(prefix="run-")
        session.conf.set("spark.checkpoint.dir", folder)
        session.sparkContext.setCheckpointDir(folder)
    yield session
    session.stop()
