"""The whole run: from tenant tables and the queue to MERGE, IGNORE and DELETE.

Order is part of the semantics: each step sees only what earlier steps left.
Pass 1 and pass 2 confirm pairs by exact rules; the rest are checked for recent
claims, then a shared claims provider, the claims-to-primary-care rule, a
retired tenant, double Medicare and double primary coverage. The fact rules
depend only on a pair and its members' facts, so each is evaluated once
against the active remainder, when a later step asks for it, and the order is
applied with per-pair flags. Deciding pairs reads the variants and facts of
queued members only; the extracts and audits cover everyone. Reused intermediates are checkpointed to the shared checkpoint folder,
which cuts lineage and bounds recomputation after a lost executor.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import cached_property, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from memberlink.operators import (audits, bridges, cascade, coverage, encodings, extracts, groups, identities, index_review, near_misses, persons, phonetic, reports, rules,
                                  scoring)
from memberlink.policy import AS_WRITTEN, DEFAULT_AS_OF, Policy
from memberlink.schemas import (EVIDENCE_COLUMNS, EXACT_REASONS, IGNORE_REASONS, MEMBER, MERGE_REASONS, PAIR,
                                PAIR_COLUMNS, PAIR_MEMBER_KEYS, RX_REASONS)
from memberlink.session import cut_lineage, fresh_path, remove_folder
from memberlink.sources.tables import Tables

OUTCOMES = ("merge", "ignore", "delete", "no_activity", "unresolved")


class Adjudication:
    """Lazily built frames of one run; each property is planned on first use."""

    def __init__(self, tables: Tables, as_of: dt.datetime = DEFAULT_AS_OF,
                 policy: Policy = AS_WRITTEN,
                 materialize: Callable[[DataFrame], DataFrame] | None = None, keys_only: bool = False):
        """With ``keys_only``, pairs carry no demographics, which deciding them does not need."""
        self.t = tables
        self.as_of = as_of
        self.policy = policy
        self.pair_columns = [*PAIR, *PAIR_MEMBER_KEYS] if keys_only else PAIR_COLUMNS
        self.materialize = materialize or self._write_in_run_folder
        self._work: str | None = None

    def _run_folder(self) -> str:
        if self._work is None:
            self._work = fresh_path(self.t.spark, "run")
        return self._work

    def _write_in_run_folder(self, df: DataFrame) -> DataFrame:
        """Materialise ``df`` in this run's own folder under the shared work folder."""
        return cut_lineage(df, self._run_folder())

    def release(self) -> None:
        """Delete this run's intermediate tables; frames planned from them become unusable.

        Call it once every wanted output has been written elsewhere.
        """
        if self._work is not None:
            remove_folder(self.t.spark, self._work)
            self._work = None
        for name, attr in vars(type(self)).items():
            if isinstance(attr, cached_property):
                self.__dict__.pop(name, None)

    # Extracts ---------------------------------------------------------------
    @cached_property
    def history(self) -> DataFrame:
        return extracts.member_history(self.t.member_archive)

    @cached_property
    def plain_variants(self) -> DataFrame:
        """Variants before encoding, written once: the dictionary and the codes both read them."""
        return self.materialize(extracts.member_variants(self.history, self.t.member_master,
                                                         self.t.member_address, self.t.member_hicn))

    def _known(self, *columns: str) -> DataFrame:
        """Distinct ``columns`` of all variants; if these are not written yet, tables without such a column are not read."""
        variants = self.__dict__.get("coded_variants", self.__dict__.get("plain_variants"))
        if variants is None:
            variants = extracts.member_variants(self.t.member_archive, self.t.member_master, self.t.member_address, self.t.member_hicn)
        return variants.select(*columns).distinct()

    @cached_property
    def dictionary(self) -> DataFrame:
        """Distinct names with their codes, written once so the encoder runs once per name."""
        return self.materialize(phonetic.phonetic_dictionary(self.plain_variants))

    def _with_codes(self, archive: DataFrame) -> DataFrame:
        """Coded variants of the members in ``archive``; those known to several sources come once for each.

        Names are coded before every address and Medicare number of a member repeats them.
        """
        history = self.materialize(extracts.member_history(archive))
        # The dictionary is written first: once its size is known, names need not be sent to a small one.
        coded = phonetic.with_phonetic_codes(history, self.materialize(phonetic.phonetic_dictionary(history)))
        return self.materialize(extracts.member_variants(coded, self.t.member_master, self.t.member_address, self.t.member_hicn, distinct=False))

    @cached_property
    def coded_variants(self) -> DataFrame:
        """Coded variants of everyone, for all steps to which repeated ones make no difference."""
        return self._with_codes(self.t.member_archive)

    @cached_property
    def variants(self) -> DataFrame:
        """Coded variants of everyone, each once."""
        return self.materialize(self.coded_variants.distinct())

    @cached_property
    def pairs(self) -> DataFrame:
        return self.materialize(extracts.candidate_pairs(self.t.candidate_pair, self.t.person).select(*self.pair_columns))

    @cached_property
    def queue_rejects(self) -> DataFrame:
        return extracts.queue_rejects(self.t.candidate_pair, self.t.person)

    @cached_property
    def claim_counts(self) -> DataFrame:
        return extracts.claim_provider_counts(self.t.claim, self.t.claim_line, self.t.provider,
                                              self.as_of, self.policy.lookback_years)

    @cached_property
    def claim_facts(self) -> DataFrame:
        """Claim counts with every name-code and birth-date combination of their member."""
        return self.materialize(extracts.attach_demographics(self.claim_counts, self.coded_variants))

    @cached_property
    def pcp(self) -> DataFrame:
        return extracts.pcp_attributions(self.t.member_provider, self.t.provider,
                                         self.policy.placeholder_prefix)

    @cached_property
    def medicare(self) -> DataFrame:
        return extracts.active_medicare_members(self.t.coverage, self.as_of, self.policy.medicare_lob_id)

    @cached_property
    def primary_coverage(self) -> DataFrame:
        return extracts.active_primary_coverage(self.t.coverage, self.as_of)

    @cached_property
    def rx(self) -> DataFrame:
        return extracts.rx_prescribers(self.t.rx_claim, self.t.provider, self.policy.placeholder_prefix)

    # The same for queued members only -----------------------------------------
    def _members_of(self, pairs: DataFrame) -> DataFrame:
        sides = [pairs.select(F.col(f"p{k}_tenant_id").alias("tenant_id"), F.col(f"p{k}_member_sk").alias("member_sk"))
                 for k in (1, 2)]
        return self.materialize(sides[0].unionByName(sides[1]).distinct())

    @cached_property
    def queued_members(self) -> DataFrame:
        return self._members_of(self.pairs)

    def _queued(self, table: DataFrame) -> DataFrame:
        return table.join(self.queued_members, MEMBER[::-1], "left_semi").select(*table.columns)

    @cached_property
    def queued_variants(self) -> DataFrame:
        """Coded variants of queued members, which both passes and the fact rules read; some may come once for each source."""
        if "coded_variants" in self.__dict__:
            return self.materialize(self._queued(self.coded_variants))
        return self._with_codes(self._queued(self.t.member_archive))

    @cached_property
    def queued_coverage(self) -> DataFrame:
        """Coverage of queued members in force at the run time, which both coverage rules read."""
        return self.materialize(self._queued(extracts.active_coverage(self.t.coverage, self.as_of)))

    # Providers matter only to pairs that neither exact pass confirmed.
    @cached_property
    def open_members(self) -> DataFrame:
        return self._members_of(self.open_pairs)

    def _open(self, table: DataFrame) -> DataFrame:
        return table.join(self.open_members, MEMBER[::-1], "left_semi").select(*table.columns)

    @cached_property
    def open_demographics(self) -> DataFrame:
        return self.materialize(extracts.member_demographics(self._open(self.queued_variants)))

    @cached_property
    def open_claim_facts(self) -> DataFrame:
        counts = extracts.claim_provider_counts(self._open(self.t.claim), self.t.claim_line, self.t.provider,
                                                self.as_of, self.policy.lookback_years)
        return self.materialize(counts.join(self.open_demographics, MEMBER[::-1]))

    def claims_since(self, first: dt.datetime) -> dict[str, DataFrame]:
        """Claims and claim lines that matter to this run's queue in any run from ``first`` on, written once for all of them."""
        claims = self.materialize(self._queued(extracts.claims_in_lookback(self.t.claim, first, self.policy.lookback_years)))
        lines = self.t.claim_line.filter("encounter_id is not null").select("source_id", "claim_sk", "encounter_id")
        needed = lines.join(claims.select("claim_sk", "source_id").hint("shuffle_hash"), ["claim_sk", "source_id"], "left_semi")
        return {"claim": claims, "claim_line": self.materialize(needed.select(*lines.columns))}

    @cached_property
    def open_pcp_facts(self) -> DataFrame:
        pcp = extracts.pcp_attributions(self._open(self.t.member_provider), self.t.provider, self.policy.placeholder_prefix)
        return pcp.join(self.open_demographics, MEMBER[::-1])

    @cached_property
    def queued_medicare_facts(self) -> DataFrame:
        medicare = extracts.active_medicare_members(self.queued_coverage, self.as_of, self.policy.medicare_lob_id)
        return extracts.attach_demographics(medicare.select(*MEMBER), self.queued_variants)

    # Exact passes -----------------------------------------------------------
    @cached_property
    def first_evidence(self) -> DataFrame:
        return self.materialize(rules.first_pass_matches(self.pairs, self.queued_variants, self.policy))

    @cached_property
    def first_report(self) -> DataFrame:
        return reports.evidence_report(self.first_evidence, self.pairs, EXACT_REASONS)

    @cached_property
    def expanded(self) -> DataFrame:
        return rules.propagate_attributes(self.coded_variants, self.first_report)

    @cached_property
    def second_evidence(self) -> DataFrame:
        return self.materialize(rules.second_pass_matches(
            self.pairs, rules.propagate_attributes(self.queued_variants, self.first_report, distinct=False), self.first_evidence, self.policy))

    @cached_property
    def second_report(self) -> DataFrame:
        return reports.evidence_report(self.second_evidence, self.pairs, EXACT_REASONS)

    @cached_property
    def open_pairs(self) -> DataFrame:
        """Pairs that neither pass confirmed."""
        return cascade.remaining_pairs(self.pairs, self.first_evidence, self.second_evidence)

    @cached_property
    def remaining(self) -> DataFrame:
        """Pairs neither pass confirmed, flagged by recent claim activity."""
        return self.materialize(cascade.with_activity(self.open_pairs, self.open_claim_facts))

    @cached_property
    def no_activity(self) -> DataFrame:
        return self.remaining.filter(~F.col("has_activity")).select(*self.pair_columns)

    @cached_property
    def active(self) -> DataFrame:
        return self.remaining.filter(F.col("has_activity")).select(*self.pair_columns)

    # Fact rules, each over the whole active remainder and written once -----------
    @cached_property
    def claims_all(self) -> DataFrame:
        return self.materialize(cascade.match_claim_provider(self.active, self.open_claim_facts, self.policy))

    @cached_property
    def pcp_all(self) -> DataFrame:
        return self.materialize(cascade.match_pcp(self.active, self.open_claim_facts, self.open_pcp_facts, self.policy))

    @cached_property
    def medicare_all(self) -> DataFrame:
        return self.materialize(cascade.match_dup_medicare(self.active, self.queued_medicare_facts, self.policy))

    @cached_property
    def coverage_all(self) -> DataFrame:
        coverage = extracts.active_primary_coverage(self.queued_coverage, self.as_of)
        return self.materialize(cascade.match_dup_coverage(self.active, coverage))

    def _stages_before(self, flag: str) -> list[str]:
        """The fact rules that settle ``flag``: its own and those that take pairs away before it."""
        order = ["claims", *["pcp"] * self.policy.pcp_leaves_at_once, "medicare", "coverage"]
        return {"is_claims": ["claims"], "is_pcp": ["claims", "pcp"], "is_delete": order[:-2], "is_medicare": order[:-1],
                "is_coverage": order}.get(flag, ["claims", "pcp", "medicare", "coverage"])

    def _flags(self, stages: list[str]) -> DataFrame:
        """Each active pair with the step that decides it; steps that need other rules than ``stages`` don't count."""
        fired = [getattr(self, f"{stage}_all").select(*PAIR, F.lit(stage).alias("stage")) for stage in stages]
        by_pair = (reduce(DataFrame.unionByName, fired).groupBy(*PAIR)
                   .agg(*[F.max(F.col("stage") == s).alias(f"f_{s}") for s in stages]))
        joined = self.active.join(by_pair, PAIR, "left")
        f = {s: F.coalesce(F.col(f"f_{s}"), F.lit(False)) if s in stages else F.lit(False)
             for s in ("claims", "pcp", "medicare", "coverage")}
        claims = f["claims"]
        pcp = ~claims & f["pcp"]
        reaches_retired = ~claims & ~pcp if self.policy.pcp_leaves_at_once else ~claims
        delete = reaches_retired & cascade.is_retired(self.policy)
        medicare = reaches_retired & ~delete & f["medicare"]
        coverage = reaches_retired & ~delete & ~medicare & f["coverage"]
        unresolved = ~claims & ~pcp & ~delete & ~medicare & ~coverage
        return joined.select(*self.pair_columns, claims.alias("is_claims"), pcp.alias("is_pcp"), delete.alias("is_delete"),
                             medicare.alias("is_medicare"), coverage.alias("is_coverage"), unresolved.alias("is_unresolved"))

    @cached_property
    def flags(self) -> DataFrame:
        """Each active pair with the step that decides it, applied in cascade order."""
        return self.materialize(self._flags(self._stages_before("")))

    def _settled(self, flag: str) -> DataFrame:
        """Active pairs with ``flag``, from all flags if they are written, else from the rules it needs."""
        flags = self.flags if "flags" in self.__dict__ else self._flags(self._stages_before(flag))
        return flags.filter(F.col(flag))

    def _flagged(self, flag: str) -> DataFrame:
        return self._settled(flag).select(*self.pair_columns)

    def _evidence_of(self, evidence: DataFrame, flag: str) -> DataFrame:
        return evidence.join(self._settled(flag).select(*PAIR), PAIR, "left_semi")

    @cached_property
    def claims_evidence(self) -> DataFrame:
        return self.claims_all

    @cached_property
    def pcp_evidence(self) -> DataFrame:
        return self._evidence_of(self.pcp_all, "is_pcp")

    @cached_property
    def delete(self) -> DataFrame:
        return self._flagged("is_delete")

    @cached_property
    def medicare_evidence(self) -> DataFrame:
        return self._evidence_of(self.medicare_all, "is_medicare")

    @cached_property
    def coverage_evidence(self) -> DataFrame:
        return self._evidence_of(self.coverage_all, "is_coverage")

    @cached_property
    def unresolved(self) -> DataFrame:
        return self._flagged("is_unresolved")

    @cached_property
    def rx_evidence(self) -> DataFrame:
        return cascade.match_prescriber(self.unresolved, extracts.rx_prescribers(
            self._queued(self.t.rx_claim), self.t.provider, self.policy.placeholder_prefix), self.policy)

    # Reports and lists -------------------------------------------------------
    @cached_property
    def claims_report(self) -> DataFrame:
        return reports.evidence_report(self.claims_evidence, self.pairs, ["claim_npi"])

    @cached_property
    def pcp_report(self) -> DataFrame:
        return reports.evidence_report(self.pcp_evidence, self.pairs, ["pcp_npi"])

    @cached_property
    def merge(self) -> DataFrame:
        return reports.stack_reports([self.first_report, self.second_report, self.claims_report,
                                      self.pcp_report], MERGE_REASONS)

    @cached_property
    def ignore(self) -> DataFrame:
        coverage = reports.evidence_report(self.coverage_evidence, self.pairs, ["dup_coverage"])
        medicare = reports.evidence_report(self.medicare_evidence, self.pairs, ["dup_medicare"])
        return reports.stack_reports([coverage, medicare], IGNORE_REASONS)

    @cached_property
    def rx_report(self) -> DataFrame:
        return reports.evidence_report(self.rx_evidence, self.pairs, RX_REASONS)

    @cached_property
    def outcomes(self) -> DataFrame:
        """``(link_id, match_id, outcome)`` for every queued pair.

        Read from the written evidence, remainder and flags rather than from
        the wide lists, so no rule is evaluated again.
        """
        def tag(df: DataFrame, outcome: str) -> DataFrame:
            return df.select(*PAIR, F.lit(outcome).alias("outcome"))

        flags = self.flags
        exact = self.first_evidence.select(*PAIR).unionByName(self.second_evidence.select(*PAIR)).distinct()
        return (tag(exact, "merge")
                .unionByName(tag(flags.filter(F.col("is_claims") | F.col("is_pcp")), "merge"))
                .unionByName(tag(flags.filter(F.col("is_medicare") | F.col("is_coverage")), "ignore"))
                .unionByName(tag(flags.filter(F.col("is_delete")), "delete"))
                .unionByName(tag(self.no_activity, "no_activity"))
                .unionByName(tag(flags.filter(F.col("is_unresolved")), "unresolved")))

    def outcomes_without_claims(self) -> DataFrame:
        """``(link_id, match_id, outcome, is_open)``: how each pair ends if its members have claims but no provider in common.

        Claims can only change the outcome of open pairs, which no exact rule confirmed.
        """
        open_pairs = self.materialize(self.open_pairs)
        coverage = extracts.active_primary_coverage(self.queued_coverage, self.as_of)
        ignored = (cascade.match_dup_medicare(open_pairs, self.queued_medicare_facts, self.policy)
                   .unionByName(cascade.match_dup_coverage(open_pairs, coverage)).select(*PAIR, F.lit(True).alias("ignored")).distinct())
        outcome = (F.when(cascade.is_retired(self.policy), "delete").when(F.col("ignored"), "ignore").otherwise("unresolved"))
        left = open_pairs.join(ignored, PAIR, "left").select(*PAIR, outcome.alias("outcome"), F.lit(True).alias("is_open"))
        exact = self.first_evidence.select(*PAIR).unionByName(self.second_evidence.select(*PAIR)).distinct()
        return left.unionByName(exact.select(*PAIR, F.lit("merge").alias("outcome"), F.lit(False).alias("is_open")))

    def claims_of_open_pairs(self) -> DataFrame:
        """Recent claims of both members of each open pair, for :mod:`memberlink.streaming.outcomes`."""
        claims = extracts.recent_claims(self._queued(self.t.claim), self.t.provider, self.as_of, self.policy.lookback_years)
        pcp = extracts.pcp_attributions(self._queued(self.t.member_provider), self.t.provider, self.policy.placeholder_prefix)
        return cascade.claims_of_pairs(self.open_pairs, claims, pcp, extracts.member_demographics(self.queued_variants), self.policy)

    @cached_property
    def evidence_all(self) -> DataFrame:
        """Every evidence row of every rule the cascade applied, labelled by stage."""
        staged = [(self.first_evidence, "pass1"), (self.second_evidence, "pass2"),
                  (self.claims_evidence, "claims"), (self.pcp_evidence, "pcp"),
                  (self.medicare_evidence, "medicare"), (self.coverage_evidence, "coverage"),
                  (self.rx_evidence, "rx")]
        frames = [e.select(*PAIR, F.lit(s).alias("stage"), "reason", "attr") for e, s in staged]
        out = frames[0]
        for frame in frames[1:]:
            out = out.unionByName(frame)
        return out.distinct()

    def decision_lists(self) -> dict[str, DataFrame]:
        return {"merge": self.merge, "ignore": self.ignore, "delete": self.delete}

    def merge_member_keys(self) -> DataFrame:
        return self.merge.select(*PAIR_MEMBER_KEYS)

    # Monitoring -----------------------------------------------------------------
    def decision_summary(self) -> DataFrame:
        """Pairs per outcome and tenant combination; a pair with two outcomes counts twice."""
        return (self.outcomes.join(self.pairs.select(*PAIR, "p1_tenant_id", "p2_tenant_id"), PAIR)
                .groupBy("outcome", "p1_tenant_id", "p2_tenant_id")
                .agg(F.count_distinct(*[F.col(c) for c in PAIR]).alias("pairs")))

    def reason_counts(self) -> DataFrame:
        """Distinct MERGE pairs per stage and reason that fired for them."""
        staged = [(self.first_evidence, "pass1"), (self.second_evidence, "pass2"),
                  (self.claims_evidence, "claims"), (self.pcp_evidence, "pcp")]
        frames = [e.select(*PAIR, F.lit(s).alias("stage"), "reason") for e, s in staged]
        out = frames[0]
        for frame in frames[1:]:
            out = out.unionByName(frame)
        return (out.groupBy("stage", "reason")
                .agg(F.count_distinct(*[F.col(c) for c in PAIR]).alias("pairs")))

    def merge_group_labels(self) -> DataFrame:
        """Members joined into one person by chains of MERGE rows."""
        return groups.connected_groups(self.merge_member_keys(), materialize=self.materialize)

    def conflicting_decisions(self) -> DataFrame:
        """Pairs that more than one list claims, with their outcomes in name order.

        Under the as-written order a pair matched by the primary-care rule
        stays in the cascade and can also reach DELETE or IGNORE; these are the
        pairs a reviewer must settle by hand. A pair has at most five outcomes,
        so the collected set per pair is bounded.
        """
        per_pair = (self.outcomes.groupBy(*PAIR)
                    .agg(F.array_join(F.array_sort(F.collect_set("outcome")), ",").alias("outcomes"),
                         F.count_distinct("outcome").alias("n")))
        return (per_pair.filter(F.col("n") > 1)
                .join(self.pairs.select(*PAIR, *PAIR_MEMBER_KEYS), PAIR)
                .select(*PAIR, "outcomes", *PAIR_MEMBER_KEYS))

    def merge_group_masters(self) -> DataFrame:
        """Merge groups whose members carry more than one person-index master id.

        Such a group is one person under several master ids, which the person
        index must unify. Master ids are read from every variant of every
        member; the count and the smallest id are aggregated per group with
        partial aggregation before the shuffle, so a very large group never
        gathers its rows in one task.
        """
        labels = self.merge_group_labels()
        masters = (self.plain_variants.select("tenant_id", "member_sk", "master_id")
                   .filter(F.col("master_id").isNotNull()).distinct())
        return (labels.join(masters, ["tenant_id", "member_sk"])
                .groupBy("group_tenant_id", "group_member_sk", "group_size")
                .agg(F.count_distinct("master_id").alias("master_ids"),
                     F.min("master_id").alias("first_master_id"))
                .filter(F.col("master_ids") > 1))

    # Persons --------------------------------------------------------------------
    @cached_property
    def master_ids(self) -> DataFrame:
        return self.materialize(persons.member_master_ids(self._known(*MEMBER, "master_id")))

    @cached_property
    def linked_persons(self) -> DataFrame:
        """The person of each member that the MERGE list or a master id links to another; all others are persons alone."""
        return self.materialize(persons.persons_of_linked(self.merge_member_keys(), self.master_ids, self.materialize))

    @cached_property
    def persons(self) -> DataFrame:
        """Each member's person once the MERGE list is applied."""
        return self.materialize(persons.persons_of_members(self.history, self.linked_persons))

    def unified_persons(self) -> DataFrame:
        return persons.current_records(self.t.member_archive, self.persons)

    def master_id_crosswalk(self) -> DataFrame:
        return persons.surviving_master_ids(self.master_ids, self.persons)

    def merge_ssn_conflicts(self) -> DataFrame:
        return persons.ssn_conflicts(self.merge, self.queued_variants)

    def weak_merge_links(self) -> DataFrame:
        """MERGE pairs whose link alone holds their merge group together."""
        return bridges.weak_links(self.merge, self.materialize)

    def coverage_at_service(self) -> DataFrame:
        """Each claim and whose coverage was in force on its service date."""
        return coverage.coverage_at_service(self.t.claim, self.t.coverage, self.linked_persons)

    def identity_at_service(self) -> DataFrame:
        """Each claim with its member's identity as known on its service date."""
        return identities.identity_at_service(self.t.claim, self.t.member_archive)

    def person_coverage(self) -> DataFrame:
        """Unbroken coverage periods of each person, and the gaps between them."""
        return coverage.person_coverage(self.t.coverage, self.linked_persons)

    # The index as a whole ---------------------------------------------------------
    def score_pairs(self) -> DataFrame:
        return scoring.score_pairs(self.pairs)

    def near_miss_identifiers(self) -> DataFrame:
        return near_misses.near_miss_identifiers(self.coded_variants, self.materialize)

    def encoded_matches(self, key: bytes) -> DataFrame:
        """Members with similar names and equal birth dates, found from keyed encodings alone."""
        names = self.materialize(self._known(*MEMBER, "last_name", "first_name", "dob"))
        coded = phonetic.with_phonetic_codes(names, self.materialize(phonetic.phonetic_dictionary(names)))
        return encodings.similar_identities(self.materialize(encodings.encode_identities(coded, key)))

    @cached_property
    def index_rule_rows(self) -> DataFrame:
        return self.materialize(index_review.index_rule_rows(self.coded_variants))

    def rebuild_index(self) -> DataFrame:
        """Each member's person by the exact rules alone."""
        return index_review.rebuild_index(self.history, self.index_rule_rows, self.master_ids, self.materialize)

    def doubtful_master_ids(self) -> DataFrame:
        """Members that share a master id although no exact rule ties them."""
        return index_review.doubtful_master_ids(self.coded_variants, self.index_rule_rows, self.master_ids, self.materialize)

    # Audits ---------------------------------------------------------------------
    @cached_property
    def alike_variants(self) -> DataFrame:
        """The variants that can be an audit's hit, written once for both audits."""
        return self.materialize(audits.alike_variants(self.coded_variants))

    def audit_phone(self, guarded: bool | None = None) -> DataFrame:
        """Unqueued variant pairs sharing name codes, birth date, gender and phone."""
        if guarded is None:
            guarded = self.policy.audits_one_orientation
        return audits.audit_phone(self.alike_variants, self.pairs, guarded=guarded)

    def audit_ssn(self, guarded: bool | None = None) -> DataFrame:
        """Unqueued variant pairs sharing name codes, birth date, gender and SSN."""
        if guarded is None:
            guarded = self.policy.audits_one_orientation
        return audits.audit_ssn(self.alike_variants, self.pairs, guarded=guarded)

    def missed_duplicates(self) -> DataFrame:
        """Member pairs that either guarded audit finds, once per pair."""
        return audits.missed_duplicate_pairs(self.audit_phone(True), self.audit_ssn(True))
