import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from wxfines.session import RECOMMENDED_CONF


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[*]")
        .appName("wxfines-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="wxfines-test-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


LINES_SCHEMA = "seq long, received timestamp, file string, line_no int, line string"
T0 = dt.datetime(2024, 1, 1, 0, 0, 0)


def feed(spark, lines, file="f.csv", header="H", start_seq=1, received=None):
    """A feed table from data lines: a header row (line 0) followed by the lines in order."""
    rows = []
    seq = start_seq
    for i, text in enumerate([header, *lines]):
        when = received[i] if received else T0 + dt.timedelta(seconds=seq)
        rows.append((seq, when, file, i, text))
        seq += 1
    return spark.createDataFrame(rows, LINES_SCHEMA)


def gazetteer(spark, lines):
    return spark.createDataFrame([(x,) for x in lines], "line string")
