"""A run over tenant databases reads each of them in ranges and equals a run over extracted tables."""

from __future__ import annotations

import pytest

from memberlink.__main__ import main
from memberlink.plans import jobs
from memberlink.schemas import TABLE_SCHEMAS
from memberlink.sources import tables
from tests.conftest import data_dir


def test_every_tenant_table_has_a_key_to_split_by():
    columns = {name: tables.range_column(name) for name, schema in TABLE_SCHEMAS.items() if "source_id" in schema.fieldNames()}
    assert columns["claim"] == columns["claim_line"] == "claim_sk"
    assert columns["provider"] == "provider_sk" and columns["rx_claim"] == "rx_claim_sk"
    assert {columns[name] for name in ("member_archive", "member_master", "coverage")} == {"member_sk"}


@pytest.fixture
def asked(monkeypatch):
    """Stands in for the databases: rows come from the extract, and every read is noted."""
    root, reads = data_dir("sf0.001"), []

    def bounds(spark, url, table, column, properties=None):
        return None if url.endswith("BIRCH_ODS") else (1, 900)

    def read(spark, url, table, source_id, properties=None, *split):
        reads.append((source_id, table, split))
        assert url == f"jdbc:made-up:{source_id}"
        return tables.read_source_table(spark, root, table, source_id)

    monkeypatch.setattr(tables, "key_bounds", bounds)
    monkeypatch.setattr(tables, "read_jdbc_source", read)
    return reads


def test_run_over_databases_equals_run_over_extract(spark, asked):
    root = data_dir("sf0.001")
    found = tables.read_table(spark, root, "member_archive").select("source_id").distinct().collect()
    databases = {name: f"jdbc:made-up:{name}" for name, in found}
    run = jobs.run_over_databases(spark, root, databases, as_of=jobs.AS_OF)
    got, want = run.merge, jobs.run(spark, root).merge
    assert got.columns == want.columns and got.count() == want.count() > 0
    assert got.exceptAll(want).count() == 0
    assert {source for source, *_ in asked} == {name for name in databases if name.endswith("_ODS")}
    assert ("CEDAR_ODS", "claim", ("claim_sk", 1, 900, 8)) in asked and ("BIRCH_ODS", "claim", ()) in asked


def test_command_line_reads_the_named_databases(spark, asked, tmp_path):
    listed = tmp_path / "databases.json"
    listed.write_text('{"CEDAR_ODS": "jdbc:made-up:CEDAR_ODS", "CEDAR_ODS_BAK": "jdbc:made-up:CEDAR_ODS_BAK"}')
    counts = main(["--tables", data_dir("sf0.001"), "--out", str(tmp_path / "out"), "--databases", str(listed), "--as-of", "2026-10-01 12:00:00"])
    assert sum(counts.values()) > 0
    assert {source for source, *_ in asked} == {"CEDAR_ODS"}
