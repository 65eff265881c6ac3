import datetime as dt
import os
import sys
import tempfile

import pytest
from pyspark.sql import SparkSession

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[*]")
        .appName("parley-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        folder = tempfile.mkdtemp(prefix="parley-test-")
        session.sparkContext.setCheckpointDir(folder)
        try:
            session.conf.set("spark.checkpoint.dir", folder)
        except Exception:
            pass
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="parley-run-")


def export_rows(spark, texts, encoding="utf-8", start_id=1):
    """A made-up exports DataFrame, one file per text, all received on one day."""
    rows = []
    for i, t in enumerate(texts):
        content = t if isinstance(t, (bytes, bytearray)) else t.encode(encoding)
        rows.append((start_id + i, f"chat_{start_id + i}", f"chat {start_id + i}.txt",
                     dt.datetime(2024, 5, 1, 12, 0) + dt.timedelta(minutes=i), bytearray(content)))
    return spark.createDataFrame(
        rows, "export_id long, chat_id string, file_name string, received_at timestamp_ntz, content binary")


def message_rows(spark, rows):
    """A made-up message-store DataFrame from (chat_id, msg_seq, ts, author, message) tuples."""
    full = [tuple(r) + (dt.datetime(2024, 6, 1),) if len(r) == 5 else tuple(r) for r in rows]
    return spark.createDataFrame(
        full, "chat_id string, msg_seq long, ts timestamp_ntz, author string, message string, "
              "loaded_at timestamp_ntz")
