import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(__file__))


@pytest.fixture(scope="session")
def spark():
    from millrace.session import build_session
    s = build_session(master="local[4]", shuffle_partitions=4)
    yield s
    s.stop()


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


def objects_frame(spark, files: dict[str, str | None], sizes: dict[str, int] | None = None):
    """bucket_objects and object_lines frames for in-memory files.

    files maps a key to its text (None: listed but without lines).  Lines are
    split at '\\n' and keep any '\\r', as the object store tables do.
    """
    import datetime as dt
    ts = dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc)
    sizes = sizes or {}
    objs, lines = [], []
    for i, (key, text) in enumerate(files.items()):
        size = sizes.get(key, len(text.encode()) if text else 0)
        objs.append((key, size, ts + dt.timedelta(minutes=i), f"{i:032x}"))
        if text:
            body = text[:-1] if text.endswith("\n") else text
            for n, line in enumerate(body.split("\n"), start=1):
                lines.append((key, n, line))
    o = spark.createDataFrame(objs, "object_key STRING, size_bytes BIGINT, last_modified TIMESTAMP, etag STRING")
    ln = spark.createDataFrame(lines, "object_key STRING, line_no INT, line_text STRING")
    return o, ln
