"""Streamed inputs end at the batch results, across a stop and restart."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from memberlink.plans import jobs
from memberlink.policy import AS_WRITTEN, GUARDED
from memberlink.session import cut_lineage
from memberlink.sources.tables import Tables
from memberlink.streaming import claims as claim_stream
from memberlink.streaming import outcomes as outcome_stream
from memberlink.streaming import queue as queue_stream
from tests import scenario
from tests.conftest import data_dir, table_folders
from tests.duck import spark_rows


def _split(table_path: str, folder: str, parts: int) -> list[str]:
    """Write the rows of one Parquet table as ``parts`` files, in shuffled order."""
    table = pq.read_table(table_path)
    order = list(range(table.num_rows))[::-1]
    table = table.take(order)
    os.makedirs(folder, exist_ok=True)
    paths = []
    size = -(-table.num_rows // parts)
    for i in range(parts):
        path = os.path.join(folder, f"part-{i}.parquet")
        pq.write_table(table.slice(i * size, size), path)
        paths.append(path)
    return paths


def test_first_pass_stream_resumes_after_restart(spark, tmp_path):
    root = data_dir("sf0.001")
    run = jobs.run(spark, root)
    staged = tmp_path / "staged"
    landing = tmp_path / "landing"
    landing.mkdir()
    files = _split(os.path.join(root, "candidate_pair.parquet"), str(staged), 3)
    sink, checkpoint = str(tmp_path / "sink"), str(tmp_path / "checkpoint")

    def start():
        stream = queue_stream.read_queue_stream(spark, str(landing), files_per_batch=1)
        query = queue_stream.start_first_pass_stream(stream, run.t.person, run.variants, AS_WRITTEN,
                                                     sink, checkpoint)
        query.awaitTermination()

    os.rename(files[0], landing / "a.parquet")
    start()
    os.rename(files[1], landing / "b.parquet")
    os.rename(files[2], landing / "c.parquet")
    start()  # the restarted query reads only the new files
    got = queue_stream.read_first_pass_sink(spark, sink)
    assert spark_rows(got) == spark_rows(run.first_evidence)


def test_claim_count_stream_resumes_after_restart(spark, tmp_path):
    root = data_dir("sf0.001")
    t = Tables(spark, root)
    landing = tmp_path / "landing"
    landing.mkdir()
    files = _split(os.path.join(root, "claim_line.parquet"), str(tmp_path / "staged"), 4)
    sink, checkpoint = str(tmp_path / "sink"), str(tmp_path / "checkpoint")

    def start():
        lines = claim_stream.read_claim_line_stream(spark, str(landing), files_per_batch=1).filter(
            F.col("source_id").like(AS_WRITTEN.source_pattern))
        counts = claim_stream.streaming_claim_counts(lines, t.claim, t.provider, jobs.AS_OF)
        claim_stream.start_claim_count_stream(counts, sink, checkpoint).awaitTermination()

    for i, path in enumerate(files[:2]):
        os.rename(path, landing / f"{i}.parquet")
    start()
    for i, path in enumerate(files[2:], start=2):
        os.rename(path, landing / f"{i}.parquet")
    start()
    got = claim_stream.read_claim_counts(spark, sink)
    assert spark_rows(got) == spark_rows(jobs.claim_provider_counts(spark, root))


@pytest.mark.parametrize("root", table_folders())
def test_stream_jobs_equal_batch(spark, root):
    assert spark_rows(jobs.stream_first_pass_matches(spark, root)) == spark_rows(jobs.first_pass_matches(spark, root))
    assert spark_rows(jobs.stream_claim_provider_counts(spark, root)) == spark_rows(
        jobs.claim_provider_counts(spark, root))


def test_streams_read_tables_stored_as_part_files(spark, tmp_path):
    root = data_dir("sf0.001")
    for entry in os.listdir(root):
        if entry in ("candidate_pair.parquet", "claim_line.parquet"):
            _split(os.path.join(root, entry), str(tmp_path / entry), 3)
        else:
            os.symlink(os.path.join(root, entry), tmp_path / entry)
    parts = str(tmp_path)
    assert spark_rows(jobs.stream_first_pass_matches(spark, parts)) == spark_rows(jobs.first_pass_matches(spark, root))
    assert spark_rows(jobs.stream_claim_provider_counts(spark, parts)) == spark_rows(jobs.claim_provider_counts(spark, root))


def test_claim_counts_of_an_empty_stream_are_an_empty_table(spark, tmp_path):
    root = data_dir("sf0.001")
    t = Tables(spark, root)
    (tmp_path / "landing").mkdir()
    lines = claim_stream.read_claim_line_stream(spark, str(tmp_path / "landing"))
    counts = claim_stream.streaming_claim_counts(lines, t.claim, t.provider, jobs.AS_OF)
    claim_stream.start_claim_count_stream(counts, str(tmp_path / "sink"), str(tmp_path / "checkpoint")).awaitTermination()
    assert claim_stream.read_claim_counts(spark, str(tmp_path / "sink")).isEmpty()


def _outcomes(df) -> dict[tuple, str]:
    rows = df.collect()
    found = {(row.link_id, row.match_id): row.outcome for row in rows}
    assert len(found) == len(rows)
    return found


def test_outcomes_follow_the_claim_lines_that_arrived(spark, tmp_path):
    root = scenario.build().write(spark, str(tmp_path / "tables"))
    lines = spark.read.parquet(os.path.join(root, "claim_line.parquet")).orderBy("line_no", "claim_sk").toArrow()
    run = jobs.run(spark, root, GUARDED)
    claims, without_claims = cut_lineage(run.claims_of_open_pairs()), cut_lineage(run.outcomes_without_claims())
    sink, landing, seen = str(tmp_path / "sink"), tmp_path / "landing", set()
    landing.mkdir()
    for arrived in (0, lines.num_rows // 2, lines.num_rows):
        # A restarted stream reads only the new file, and ends where a whole run over all lines so far would.
        done = sum(pq.read_metadata(path).num_rows for path in landing.iterdir())
        if arrived:
            pq.write_table(lines.slice(done, arrived - done), landing / f"{arrived}.parquet")
        stream = claim_stream.read_claim_line_stream(spark, str(landing))
        counts = outcome_stream.streaming_pair_counts(stream, claims)
        outcome_stream.start_outcome_stream(counts, GUARDED, sink, str(tmp_path / "checkpoint")).awaitTermination()
        got = _outcomes(outcome_stream.current_outcomes(spark, without_claims, sink))
        so_far = tmp_path / f"tables-{arrived}"
        so_far.mkdir()
        for entry in os.listdir(root):
            if entry != "claim_line.parquet":
                os.symlink(os.path.join(root, entry), so_far / entry)
        pq.write_table(lines.slice(0, arrived), so_far / "claim_line.parquet")
        assert got == _outcomes(jobs.run(spark, str(so_far), GUARDED).outcomes)
        seen.add(tuple(sorted(got.items())))
    assert len(seen) == 3
    assert {pair[0]: {outcome} for pair, outcome in got.items()} == scenario.GUARDED_OUTCOMES


@pytest.mark.parametrize("root", table_folders())
def test_streamed_outcomes_equal_a_whole_run(spark, root):
    assert _outcomes(jobs.stream_pair_outcomes(spark, root)) == _outcomes(jobs.run(spark, root, GUARDED).outcomes)


def test_outcomes_are_not_streamed_where_pairs_can_have_two(spark):
    with pytest.raises(ValueError, match="kept current"):
        outcome_stream.start_outcome_stream(spark.range(1), AS_WRITTEN, "", "")
