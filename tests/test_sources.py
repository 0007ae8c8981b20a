"""Feed directories read as numbered lines, and sinks written back."""

import os
import tempfile

from wxfines.sources.feeds import read_feed_dir, scan_feed_lines
from wxfines.sources.sinks import publish


# File contents in this module are made up for the test.


def _write(folder, name, lines, newline="\n"):
    with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
        f.write(newline.join(lines) + newline)


def test_read_feed_dir_numbers_lines_per_file_across_splits(spark):
    folder = tempfile.mkdtemp(prefix="wx-feed-")
    files = {
        "multas_a.csv": ["HEADER"] + [f"LEVE;CALLE {i};1;1;2024" for i in range(1, 3001)],
        "multas_b.csv": ["HEADER", "x;1", "", "x;3"],
        "multas_c.csv": ["HEADER"],
    }
    for name, lines in files.items():
        _write(folder, name, lines, newline="\r\n" if name.endswith("b.csv") else "\n")
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        got = sorted((r.file, r.line_no, r.line) for r in read_feed_dir(spark, folder).collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    expected = sorted(
        (name, i, text + ("\r" if name.endswith("b.csv") else ""))
        for name, lines in files.items() for i, text in enumerate(lines)
    )
    assert got == expected


def test_missing_feed_dir_is_empty(spark):
    assert read_feed_dir(spark, "/nonexistent/feed/dir").count() == 0


def test_scan_feed_lines_drops_headers_and_repeats(spark):
    folder = tempfile.mkdtemp(prefix="wx-feed-")
    _write(folder, "f.csv", ["H", "a", "b"])
    lines = read_feed_dir(spark, folder)
    twice = lines.unionByName(lines)
    assert sorted(tuple(r) for r in scan_feed_lines(twice).collect()) == [("f.csv", 1, "a"), ("f.csv", 2, "b")]


def test_publish_to_folder_round_trips(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="wx-sink-"), "records")
    records = spark.createDataFrame([("k1", "v1", 2), ("k1", "v0", 1), ("k2", "w", 3)], "key string, value string, seq long")
    publish(records, out, order_by=["seq"])
    back = spark.read.parquet(out).collect()
    assert sorted((r.key, r.value) for r in back) == [("k1", "v0"), ("k1", "v1"), ("k2", "w")]
