"""Streams and reports see every file of a table, also files added later."""

import os

from conftest import feed, gazetteer

from wxfines.plans import queries

# Made up for the tests.
FINES = ["LEVE;CALLE MAYOR 3;1;1;2024;10.15;90;SI;0;POLICIA;ESTACIONAR;;"] * 3
WEATHER = [f"S1;28001;2024;1;{day};CENTRO;10 C;2 C;60 %;20 km/h;8 km/h;0.4" for day in (1, 2, 3)]
STREETS = ["1;1;CALLE;MAYOR;NUM;3;;1;CENTRO;1;0,0;0,0;28001"]


def write(df, path, files):
    df.repartition(files).write.parquet(path)


def store(spark, base, files):
    write(feed(spark, WEATHER), os.path.join(base, "weather_lines.parquet"), files)
    write(feed(spark, FINES, start_seq=100), os.path.join(base, "fine_lines.parquet"), files)
    write(gazetteer(spark, STREETS), os.path.join(base, "gazetteer_lines.parquet"), 1)
    return str(base)


def test_reports_see_files_added_to_a_table(spark, tmp_path):
    d = store(spark, tmp_path, 1)
    assert queries.severity_summary(spark, d).collect()[0]["fines"] == 3
    more = feed(spark, FINES, start_seq=200, file="g.csv")
    more.write.mode("append").parquet(os.path.join(d, "fine_lines.parquet"))
    assert queries.severity_summary(spark, d).collect()[0]["fines"] == 6
