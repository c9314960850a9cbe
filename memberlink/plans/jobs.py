"""Ready-made jobs over a folder of tables: each takes ``(spark, root)``.

``root`` holds one Parquet table per name (``member_archive.parquet`` and so
on). Tenant tables are limited to sources whose name ends in ``_ODS``, and the
run time is 2026-10-01 12:00:00 unless a job says otherwise.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from memberlink.operators import audits, reports, rules
from memberlink.plans.adjudicate import Adjudication
from memberlink.policy import AS_WRITTEN, DEFAULT_AS_OF, GUARDED, Policy
from memberlink.session import cut_lineage, fresh_path
from memberlink.sources import sinks
from memberlink.sources.tables import AllTables, PartlyWrittenTables, Tables, TenantDatabases, read_source_table as _read_source, scan_tenants as _scan
from memberlink.streaming import claims as claim_stream
from memberlink.streaming import outcomes as outcome_stream
from memberlink.streaming import queue as queue_stream

AS_OF = DEFAULT_AS_OF


def run(spark: SparkSession, root: str, policy: Policy = AS_WRITTEN,
        as_of: dt.datetime = AS_OF, keys_only: bool = False) -> Adjudication:
    """A lazily planned run over the tables in ``root``; with ``keys_only``, its pairs carry no demographics."""
    return Adjudication(Tables(spark, root, policy.source_pattern), as_of, policy, keys_only=keys_only)


def run_with_onboarded(spark: SparkSession, root: str, policy: Policy = AS_WRITTEN,
                       as_of: dt.datetime | None = None) -> Adjudication:
    """A run that also covers the databases onboarded last; without ``as_of`` it takes the current time."""
    return Adjudication(AllTables(spark, root, policy.source_pattern), as_of or dt.datetime.now(), policy)


def run_over_databases(spark: SparkSession, root: str, databases: Mapping[str, str], policy: Policy = AS_WRITTEN,
                       as_of: dt.datetime | None = None) -> Adjudication:
    """A run that reads tenant tables from ``databases``, JDBC addresses by source, and the person index from ``root``."""
    return Adjudication(TenantDatabases(spark, root, databases, policy.source_pattern), as_of or dt.datetime.now(), policy)


# Sources and extracts -------------------------------------------------------
def read_source_table(spark: SparkSession, root: str) -> DataFrame:
    """The coverage table of one source database, exactly as stored."""
    return _read_source(spark, root, "coverage", "CEDAR_ODS")


def scan_tenants(spark: SparkSession, root: str) -> DataFrame:
    """The archive rows of every live source database, stacked."""
    return _scan(spark, root, "member_archive")


def member_history(spark: SparkSession, root: str) -> DataFrame:
    return run(spark, root).history


def member_variants(spark: SparkSession, root: str) -> DataFrame:
    return run(spark, root).plain_variants


def phonetic_dictionary(spark: SparkSession, root: str) -> DataFrame:
    return run(spark, root).dictionary


def with_phonetic_codes(spark: SparkSession, root: str) -> DataFrame:
    return run(spark, root).variants


def candidate_pairs(spark: SparkSession, root: str) -> DataFrame:
    return run(spark, root).pairs


def queue_rejects(spark: SparkSession, root: str) -> DataFrame:
    return run(spark, root).queue_rejects


def claim_provider_counts(spark: SparkSession, root: str) -> DataFrame:
    return run(spark, root).claim_counts


def attach_claim_demographics(spark: SparkSession, root: str) -> DataFrame:
    return run(spark, root).claim_facts


def pcp_attributions(spark: SparkSession, root: str) -> DataFrame:
    return run(spark, root).pcp


def active_medicare_members(spark: SparkSession, root: str) -> DataFrame:
    return run(spark, root).medicare


def active_primary_coverage(spark: SparkSession, root: str) -> DataFrame:
    return run(spark, root).primary_coverage


def rx_prescribers(spark: SparkSession, root: str) -> DataFrame:
    return run(spark, root).rx


def pair_side_variants(spark: SparkSession, root: str) -> DataFrame:
    """Every queued pair expanded by every coded variant of each of its members."""
    r = run(spark, root)
    variants = r.queued_variants.distinct()
    sides = [rules.attach_side(r.pairs, variants, side).withColumn("side", F.lit(side))
             for side in (1, 2)]
    cols = ["link_id", "match_id", "side", "tenant_id", "member_sk", "last_name", "first_name",
            "dob", "gender", "subscriber_sk", "ssn", "master_id", "email", "phone", "zip", "hicn",
            "last_code", "first_code"]
    return sides[0].select(*cols).unionByName(sides[1].select(*cols))


# Exact rules ------------------------------------------------------------------
def _rule(spark: SparkSession, root: str, reason: str) -> DataFrame:
    r = run(spark, root)
    return rules.match_rule(r.pairs, r.queued_variants, reason, r.policy)


def match_ssn(spark: SparkSession, root: str) -> DataFrame:
    return _rule(spark, root, "ssn")


def match_phone(spark: SparkSession, root: str) -> DataFrame:
    return _rule(spark, root, "phone")


def match_email(spark: SparkSession, root: str) -> DataFrame:
    return _rule(spark, root, "email")


def match_subscriber(spark: SparkSession, root: str) -> DataFrame:
    return _rule(spark, root, "subscriber")


def match_hicn(spark: SparkSession, root: str) -> DataFrame:
    return _rule(spark, root, "hicn")


def match_zip(spark: SparkSession, root: str) -> DataFrame:
    return _rule(spark, root, "zip")


def first_pass_matches(spark: SparkSession, root: str) -> DataFrame:
    return run(spark, root).first_evidence


def first_pass_matches_guarded(spark: SparkSession, root: str) -> DataFrame:
    return run(spark, root, GUARDED).first_evidence


def summarise_evidence(spark: SparkSession, root: str) -> DataFrame:
    return reports.summarise_evidence(run(spark, root).first_evidence)


def first_pass_report(spark: SparkSession, root: str) -> DataFrame:
    return run(spark, root).first_report


def propagate_attributes(spark: SparkSession, root: str) -> DataFrame:
    return run(spark, root).expanded


def second_pass_matches(spark: SparkSession, root: str) -> DataFrame:
    return run(spark, root).second_evidence


def second_pass_matches_guarded(spark: SparkSession, root: str) -> DataFrame:
    return run(spark, root, GUARDED).second_evidence


def second_pass_report(spark: SparkSession, root: str) -> DataFrame:
    return run(spark, root).second_report


def remaining_pairs(spark: SparkSession, root: str) -> DataFrame:
    return run(spark, root).open_pairs


# Cascade ------------------------------------------------------------------------
def no_activity_pairs(spark: SparkSession, root: str) -> DataFrame:
    return run(spark, root).no_activity


def match_claim_provider(spark: SparkSession, root: str) -> DataFrame:
    return run(spark, root).claims_evidence


def match_pcp(spark: SparkSession, root: str) -> DataFrame:
    return run(spark, root).pcp_evidence


def match_pcp_by_pcp(spark: SparkSession, root: str) -> DataFrame:
    """The primary-care rule read symmetrically: both sides' primary-care providers."""
    return run(spark, root, AS_WRITTEN.with_options(pcp_left="pcp")).pcp_evidence


def retired_tenant_pairs(spark: SparkSession, root: str) -> DataFrame:
    return run(spark, root).delete


def retired_both_sides(spark: SparkSession, root: str) -> DataFrame:
    """The delete list when both members must be in the retired tenant."""
    return run(spark, root, AS_WRITTEN.with_options(retired_sides="both")).delete


def match_dup_medicare(spark: SparkSession, root: str) -> DataFrame:
    return run(spark, root).medicare_evidence


def medicare_cross_tenant_only(spark: SparkSession, root: str) -> DataFrame:
    """Double-Medicare evidence restricted to members of different tenants."""
    return run(spark, root, AS_WRITTEN.with_options(medicare_cross_tenant_only=True)).medicare_evidence


def match_dup_coverage(spark: SparkSession, root: str) -> DataFrame:
    return run(spark, root).coverage_evidence


def unresolved_pairs(spark: SparkSession, root: str) -> DataFrame:
    return run(spark, root).unresolved


def match_prescriber(spark: SparkSession, root: str) -> DataFrame:
    return run(spark, root).rx_evidence


def match_prescriber_guarded(spark: SparkSession, root: str) -> DataFrame:
    """Shared-prescriber evidence for unresolved pairs, ignoring prescribers without an NPI."""
    return run(spark, root, AS_WRITTEN.with_options(blank_prescriber_matches=False)).rx_evidence


def prescriber_report(spark: SparkSession, root: str) -> DataFrame:
    return run(spark, root).rx_report


def merge_records(spark: SparkSession, root: str) -> DataFrame:
    return run(spark, root).merge


def ignore_records(spark: SparkSession, root: str) -> DataFrame:
    return run(spark, root).ignore


def evidence_all(spark: SparkSession, root: str) -> DataFrame:
    return run(spark, root).evidence_all


# Whole runs ---------------------------------------------------------------------
def run_and_write(r: Adjudication, out_dir: str, with_audits: bool = False) -> DataFrame:
    """Write every output of a run under ``out_dir`` and return its outcomes as written.

    The MERGE, IGNORE and DELETE lists are CSV folders; outcomes, the
    prescriber report, no-activity and unresolved pairs and rejected queue rows are
    Parquet tables. ``with_audits`` adds both missed-duplicate audits, and the table
    ``members`` with the members that each output names.
    Each output replaces the one of an earlier run at the same place, and the
    computation is deterministic, so a restart after a stop gives the same files.
    The run's intermediate tables are deleted at the end, also if it fails.
    """
    def write(name: str, df: DataFrame) -> DataFrame:
        df.write.mode("overwrite").parquet(os.path.join(out_dir, name))
        return r.t.spark.read.parquet(os.path.join(out_dir, name))

    try:
        if with_audits:
            r.coded_variants  # the audits need everyone's, from which those of queued members are then taken
        r.outcomes  # writes every rule's evidence and the flags, which the lists then share
        sinks.write_decisions(r.decision_lists(), out_dir)
        report = write("rx_report", r.rx_report)
        for name, df in (("no_activity", r.no_activity), ("unresolved", r.unresolved), ("queue_rejects", r.queue_rejects)):
            write(name, df)
        outcomes = write("outcomes", r.outcomes)
        if with_audits:
            hits = {"audit_phone": write("audit_phone", r.audit_phone()), "audit_ssn": write("audit_ssn", r.audit_ssn())}
            write("members", reports.members_by_output(outcomes, r.pairs, report, hits))
    finally:
        r.release()
    return outcomes


def run_all_databases(spark: SparkSession, root: str) -> DataFrame:
    """Decide, report and audit everything over all databases, and return the members that each output names."""
    out = fresh_path(spark, "all-databases")
    run_and_write(run_with_onboarded(spark, root, as_of=AS_OF), out, with_audits=True)
    return spark.read.parquet(os.path.join(out, "members"))


def rerun_changes(spark: SparkSession, root: str) -> DataFrame:
    """Pairs whose outcome changed from the July run to the October run, each knowing only what had arrived by then."""
    times, written = (dt.datetime(2026, 7, 1, 12), AS_OF), {}
    runs = [Adjudication(PartlyWrittenTables(spark, root, written, GUARDED.source_pattern, known_at=as_of), as_of, GUARDED, keys_only=True)
            for as_of in times]
    # The last run knows every pair that an earlier one does.
    written.update(runs[-1].claims_since(times[0]))
    outcomes = [cut_lineage(r.outcomes) for r in runs]
    for r in runs:
        r.release()
    return reports.outcome_changes(*outcomes)


def adjudicate(spark: SparkSession, root: str) -> DataFrame:
    return run_and_write(run(spark, root), fresh_path(spark, "adjudicate"))


def adjudicate_guarded(spark: SparkSession, root: str) -> DataFrame:
    return run_and_write(run(spark, root, GUARDED), fresh_path(spark, "adjudicate-guarded"))


def write_decisions(spark: SparkSession, root: str) -> DataFrame:
    """Write the three lists as CSV and read back which pairs each file holds."""
    folders = sinks.write_decisions(run(spark, root).decision_lists(), fresh_path(spark, "decisions"))
    return sinks.read_decisions(spark, folders)


def decision_summary(spark: SparkSession, root: str) -> DataFrame:
    """Pairs per outcome and tenant combination, for monitoring a run."""
    return run(spark, root).decision_summary()


def merge_reason_counts(spark: SparkSession, root: str) -> DataFrame:
    """How many MERGE pairs each stage and reason confirmed."""
    return run(spark, root).reason_counts()


def merge_groups(spark: SparkSession, root: str) -> DataFrame:
    """Members joined into one person by chains of MERGE decisions."""
    return run(spark, root).merge_group_labels()


def conflicting_decisions(spark: SparkSession, root: str) -> DataFrame:
    """Pairs that more than one decision list claims, for review by hand."""
    return run(spark, root).conflicting_decisions()


def merge_group_masters(spark: SparkSession, root: str) -> DataFrame:
    """Merge groups whose members carry more than one master id."""
    return run(spark, root).merge_group_masters()


def unified_persons(spark: SparkSession, root: str) -> DataFrame:
    """One current record per person, with the latest known demographics of all its members."""
    return run(spark, root).unified_persons()


def master_id_crosswalk(spark: SparkSession, root: str) -> DataFrame:
    """Every master id and the one that survives the merge, for re-keying."""
    return run(spark, root).master_id_crosswalk()


def merge_ssn_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """MERGE pairs whose members have different SSNs, to be held back for review."""
    return run(spark, root).merge_ssn_conflicts()


def weak_merge_links(spark: SparkSession, root: str) -> DataFrame:
    """MERGE pairs that alone hold a merge group together, to be checked first."""
    return run(spark, root).weak_merge_links()


def score_pairs(spark: SparkSession, root: str) -> DataFrame:
    """A match probability for every queued pair, learned from the queue itself."""
    return run(spark, root).score_pairs()


def coverage_at_service(spark: SparkSession, root: str) -> DataFrame:
    """Every claim checked for coverage on its service date, on any record of the same person."""
    return run(spark, root, keys_only=True).coverage_at_service()


def identity_at_service(spark: SparkSession, root: str) -> DataFrame:
    """Every claim with the name, birth date and SSN its member was known by on the service date."""
    return run(spark, root).identity_at_service()


def person_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Unbroken coverage periods and gaps of every person."""
    return run(spark, root, keys_only=True).person_coverage()


# The index as a whole -------------------------------------------------------------
def rebuild_index(spark: SparkSession, root: str) -> DataFrame:
    """The person of every member of all databases, by the exact rules alone."""
    return run_with_onboarded(spark, root).rebuild_index()


def doubtful_master_ids(spark: SparkSession, root: str) -> DataFrame:
    """Members of all databases that share a master id although no exact rule ties them."""
    return run_with_onboarded(spark, root).doubtful_master_ids()


def near_miss_identifiers(spark: SparkSession, root: str) -> DataFrame:
    """Members of all databases whose SSN or phone differs in one digit, with equal name codes and birth date."""
    return run_with_onboarded(spark, root).near_miss_identifiers()


def encoded_matches(spark: SparkSession, root: str, key: bytes = b"memberlink") -> DataFrame:
    """Likely duplicates of all databases, found from encoded names and birth dates.

    This job reads the plain tables itself, so its key need not be secret. Databases that encode their members apart, with
    ``encodings.encode_identities``, must agree on a secret one.
    """
    return run_with_onboarded(spark, root).encoded_matches(key)


# Audits -------------------------------------------------------------------------
def audit_phone(spark: SparkSession, root: str) -> DataFrame:
    return run(spark, root).audit_phone(guarded=False)


def audit_ssn(spark: SparkSession, root: str) -> DataFrame:
    return run(spark, root).audit_ssn(guarded=False)


def audit_phone_guarded(spark: SparkSession, root: str) -> DataFrame:
    return run(spark, root).audit_phone(guarded=True)


def audit_ssn_guarded(spark: SparkSession, root: str) -> DataFrame:
    return run(spark, root).audit_ssn(guarded=True)


def missed_duplicate_pairs(spark: SparkSession, root: str) -> DataFrame:
    return run(spark, root).missed_duplicates()


def identifier_block_skew(spark: SparkSession, root: str) -> DataFrame:
    return audits.identifier_block_skew(run(spark, root).plain_variants)


# Streams ------------------------------------------------------------------------
def stream_first_pass_matches(spark: SparkSession, root: str) -> DataFrame:
    """Stream the queue table through the first pass and read the committed evidence."""
    r = run(spark, root)
    base = fresh_path(spark, "stream-first-pass")
    queue = queue_stream.read_queue_stream(spark, os.path.join(root, "candidate_pair.parquet"))
    query = queue_stream.start_first_pass_stream(queue, r.t.person, r.variants, r.policy,
                                                 os.path.join(base, "sink"), os.path.join(base, "checkpoint"))
    query.awaitTermination()
    return queue_stream.read_first_pass_sink(spark, os.path.join(base, "sink"))


def stream_claim_provider_counts(spark: SparkSession, root: str) -> DataFrame:
    """Stream the claim-line table through the running counts and read the current counts."""
    t = Tables(spark, root)
    base = fresh_path(spark, "stream-claim-counts")
    lines = claim_stream.read_claim_line_stream(spark, os.path.join(root, "claim_line.parquet")).filter(
        F.col("source_id").like(AS_WRITTEN.source_pattern))
    counts = claim_stream.streaming_claim_counts(lines, t.claim, t.provider, AS_OF)
    query = claim_stream.start_claim_count_stream(counts, os.path.join(base, "sink"),
                                                  os.path.join(base, "checkpoint"))
    query.awaitTermination()
    return claim_stream.read_claim_counts(spark, os.path.join(base, "sink"))


def stream_pair_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Stream the claim-line table through the pairs' running provider counts and read every pair's current outcome."""
    r = run(spark, root, GUARDED)
    base = fresh_path(spark, "stream-outcomes")
    lines = claim_stream.read_claim_line_stream(spark, os.path.join(root, "claim_line.parquet")).filter(
        F.col("source_id").like(r.policy.source_pattern))
    # Written once, or every batch would derive the pairs' claims again.
    counts = outcome_stream.streaming_pair_counts(lines, cut_lineage(r.claims_of_open_pairs()))
    query = outcome_stream.start_outcome_stream(counts, r.policy, os.path.join(base, "sink"), os.path.join(base, "checkpoint"))
    query.awaitTermination()
    return outcome_stream.current_outcomes(spark, r.outcomes_without_claims(), os.path.join(base, "sink"))
