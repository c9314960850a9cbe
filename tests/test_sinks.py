"""Readers and the CSV decision lists."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from memberlink.plans import jobs
from memberlink.sources import sinks
from memberlink.sources.tables import read_source_table, scan_tenants
from tests.conftest import data_dir
from tests.duck import spark_rows


def test_csv_lists_round_trip_exactly(spark, tmp_path):
    run = jobs.run(spark, data_dir("sf0.001"))
    lists = run.decision_lists()
    folders = sinks.write_decisions(lists, str(tmp_path / "out"))
    for name, df in lists.items():
        back = sinks.read_csv_text(spark, folders[name])
        assert back.columns == df.columns, "a header row of the column names, no row numbers"
        as_text = df.select([F.coalesce(F.col(c).cast("string"), F.lit("NA")).alias(c) for c in df.columns])
        assert spark_rows(back) == spark_rows(as_text)


def test_csv_keeps_spaces_and_writes_na(spark, tmp_path):
    df = spark.createDataFrame([(1, "  padded  ", None)], "link_id bigint, ssn string, zip string")
    path = str(tmp_path / "one")
    sinks.write_csv(df, path)
    sinks.write_csv(df, path)  # a rerun replaces the earlier files
    rows = sinks.read_csv_text(spark, path).collect()
    assert [tuple(r) for r in rows] == [("1", "  padded  ", "NA")]


def test_source_readers(spark):
    root = data_dir("sf0.001")
    coverage = read_source_table(spark, root, "coverage", "CEDAR_ODS")
    assert {r[0] for r in coverage.select("source_id").distinct().collect()} <= {"CEDAR_ODS"}
    assert read_source_table(spark, root, "coverage", "NO_SUCH_ODS").count() == 0
    sources = {r[0] for r in scan_tenants(spark, root, "member_archive").select("source_id").distinct().collect()}
    assert sources and all(s.endswith("_ODS") for s in sources)


def test_jdbc_sources_are_stacked_with_declared_types(spark, tmp_path):
    # An embedded in-memory Derby database stands in for a tenant database; no server is started.
    from memberlink.sources.tables import scan_jdbc_tenants
    url = f"jdbc:derby:memory:{os.path.basename(str(tmp_path))};create=true"
    rows = spark.createDataFrame([(7, "4321")], "member_sk bigint, hicn string")
    try:
        rows.write.format("jdbc").option("url", url).option("dbtable", "member_hicn").save()
    except Exception as exc:  # the Derby driver is not on every classpath
        import pytest
        pytest.skip(f"embedded Derby unavailable: {type(exc).__name__}")
    stacked = scan_jdbc_tenants(spark, {"ALDER_ODS": url}, "member_hicn")
    assert [tuple(r) for r in stacked.collect()] == [("ALDER_ODS", 7, "4321")]


def test_values_with_line_breaks_stay_one_row(spark, tmp_path):
    rows = [(1, 2, "two\nlines"), (3, 4, "plain")]  # made up for the test
    sinks.write_decisions({"merge": spark.createDataFrame(rows, "link_id long, match_id long, phone string")}, str(tmp_path))
    got = sinks.read_decisions(spark, {"merge": str(tmp_path / "merge")})
    assert sorted(map(tuple, got.collect())) == [("merge", 1, 2), ("merge", 3, 4)]
