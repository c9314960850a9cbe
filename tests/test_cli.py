"""The command line writes every output of a run and reports the outcome counts."""

from __future__ import annotations

import os

from memberlink.__main__ import main
from tests.conftest import data_dir


def test_guarded_run_from_the_command_line(spark, tmp_path):
    out = str(tmp_path / "out")
    counts = main(["--tables", data_dir("sf0.001"), "--out", out, "--guarded"])
    assert sorted(os.listdir(out)) == ["delete", "ignore", "merge", "no_activity", "outcomes", "queue_rejects", "rx_report",
                                       "unresolved"]
    pairs = spark.read.parquet(os.path.join(data_dir("sf0.001"), "candidate_pair.parquet"))
    person = spark.read.parquet(os.path.join(data_dir("sf0.001"), "person.parquet")).select("person_id")
    queued = (pairs.join(person.withColumnRenamed("person_id", "linked_person_id"), "linked_person_id", "left_semi")
              .join(person.withColumnRenamed("person_id", "matched_person_id"), "matched_person_id", "left_semi"))
    # Under the guarded policy every adjudicable queue row gets exactly one outcome.
    assert sum(counts.values()) == queued.count()
