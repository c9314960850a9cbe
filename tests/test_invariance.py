"""Row order, file layout and archive rows loaded twice never change a result."""

from __future__ import annotations

import os

import pytest

from memberlink.plans import jobs
from memberlink.policy import AS_WRITTEN, GUARDED
from memberlink.schemas import TABLE_SCHEMAS
from tests import scenario
from tests.duck import spark_rows

FRAMES = ["variants", "first_evidence", "second_evidence", "outcomes", "evidence_all", "merge", "ignore",
          "delete", "unresolved", "rx_report"]


@pytest.fixture(scope="module")
def roots(spark, tmp_path_factory):
    built = scenario.build()
    base = tmp_path_factory.mktemp("invariance")
    plain = built.write(spark, str(base / "plain"))
    shuffled = str(base / "shuffled")
    for name, rows in built.rows.items():
        rows = list(reversed(rows))
        if name == "member_archive":
            rows = rows + rows  # every archive version loaded twice
        (spark.createDataFrame(rows, TABLE_SCHEMAS[name]).repartition(3)
         .write.parquet(os.path.join(shuffled, f"{name}.parquet")))
    return plain, shuffled


@pytest.mark.parametrize("policy", [AS_WRITTEN, GUARDED], ids=["as_written", "guarded"])
def test_same_results(spark, roots, policy):
    plain, shuffled = (jobs.run(spark, root, policy) for root in roots)
    for frame in FRAMES:
        assert spark_rows(getattr(plain, frame)) == spark_rows(getattr(shuffled, frame)), frame
