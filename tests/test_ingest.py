"""Text files taken in as a feed table while they arrive."""

import os

from wxfines.operators.fines import parse_fines
from wxfines.sources.tables import read_table
from wxfines.streaming.ingest import start_ingest

# File contents in this module are made up for the test.
DATA_LINE = "LEVE;CALLE SOL 4;5;1;2024;9.30;80;SI;0;P;H;0;0"


def _arrive(folder, name, content, when):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(content)
    os.utime(path, (when, when))


def test_files_are_taken_in_once_and_in_order_of_arrival(spark, tmp_path):
    folder, out = str(tmp_path / "in"), str(tmp_path / "feeds")
    os.mkdir(folder)
    table, progress = os.path.join(out, "fine_lines.parquet"), str(tmp_path / "progress")

    def run():
        start_ingest(spark, folder, table, progress, glob="*.csv").awaitTermination()
        return [tuple(r) for r in read_table(spark, out, "fine_lines").select("file", "line_no", "line", "received").orderBy("seq").collect()]

    many = [f"{DATA_LINE};{i}" for i in range(3000)]
    _arrive(folder, "b+1 ñ%20.csv", "H\r\n" + DATA_LINE + "\r\n\r\nx\ry\n", 1_700_000_000)
    _arrive(folder, "a.csv", "\n".join(["H", *many]), 1_700_000_100)
    _arrive(folder, "empty.csv", "", 1_700_000_050)
    _arrive(folder, "other.txt", "not a feed file\n", 1_700_000_000)
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8192")
    try:
        first = run()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    expected = [("b+1 ñ%20.csv", i, line) for i, line in enumerate(["H", DATA_LINE, "", "x", "y"])]
    expected += [("a.csv", i, line) for i, line in enumerate(["H", *many])]
    assert [r[:3] for r in first] == expected

    # A restart adds only what is new; a file that is older than those before it still comes after them.
    assert run() == first
    _arrive(folder, "0.csv", "H\n", 1_600_000_000)
    second = run()
    assert second[:-1] == first and second[-1] == ("0.csv", 0, "H", first[-1][3])
    assert parse_fines(read_table(spark, out, "fine_lines")).where("error is null").count() == 3001
