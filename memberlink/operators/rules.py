"""Match rules as data, applied to queued pairs with one grouping per pass.

A rule fires for a pair when some variant of side 1 and some variant of side 2
agree on all of the rule's keys and on its matched value. Instead of one wide
join per rule, every variant is exploded into one narrow *rule row* per rule,
``(member, reason, k_last, k_first, k_dob, k_gender, k_tenant, attr)``, with the
keys a rule does not use set to NULL. The rows of both members of a pair are
brought together once and grouped by reason, keys and value, NULL counting as a
value like any other; a group with rows of both sides is evidence. Guards run
before, so the guarded policy simply filters NULL keys out. The sides are never
joined on the pair alone, which would multiply their variant counts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from memberlink.policy import Policy
from memberlink.schemas import CODED_VARIANT_COLUMNS, EVIDENCE_COLUMNS, MEMBER, PAIR

# Generic key slots of a rule row, with their types.
KEY_SLOTS: dict[str, T.DataType] = {
    "k_last": T.StringType(), "k_first": T.StringType(), "k_dob": T.DateType(),
    "k_gender": T.StringType(), "k_tenant": T.StringType(),
}
_SLOT_SOURCE = {"last_code": "k_last", "first_code": "k_first", "dob": "k_dob",
                "gender": "k_gender", "tenant_id": "k_tenant"}
RULE_ROW_COLUMNS = MEMBER + ["reason", *KEY_SLOTS, "attr"]


@dataclass(frozen=True)
class Rule:
    """One exact-match rule over member variants.

    ``keys`` are variant columns that must agree besides ``value``; ``value``
    is the matched value reported as ``attr``. ``blank_checked`` marks values
    that a blank guard may reject, and ``null_value_matches`` lets two NULL
    values agree (the ZIP rule under the as-written policy).
    """

    reason: str
    keys: tuple[str, ...]
    value: str
    blank_checked: bool = False
    null_value_matches: bool = False


SSN = Rule("ssn", (), "ssn", blank_checked=True)
PHONE = Rule("phone", ("last_code", "first_code", "dob"), "phone", blank_checked=True)
EMAIL = Rule("email", ("last_code", "first_code", "dob"), "email", blank_checked=True)
SUBSCRIBER = Rule("subscriber", ("last_code", "first_code", "dob", "tenant_id"), "subscriber_sk")
HICN = Rule("hicn", ("last_code", "first_code"), "hicn")
ZIP = Rule("zip", ("last_code", "first_code", "dob", "gender"), "zip", null_value_matches=True)

EXACT_RULES: tuple[Rule, ...] = (SSN, PHONE, EMAIL, SUBSCRIBER, HICN, ZIP)
RULES_BY_REASON = {r.reason: r for r in EXACT_RULES}


def is_blank(col: Column) -> Column:
    """True for a value that is empty once outer spaces, tabs and line breaks are removed."""
    return F.btrim(col, F.lit(" \t\r\n")) == F.lit("")


def _value(rule: Rule) -> Column:
    return F.col(rule.value).cast("string")


def _guard(rule: Rule, policy: Policy, blank_guard: bool) -> Column:
    """Condition a variant must meet to take part in ``rule``."""
    value = _value(rule)
    cond = F.lit(True)
    if policy.null_keys_match:
        if not rule.null_value_matches:
            cond = cond & value.isNotNull()
    else:
        for key in (*rule.keys, rule.value):
            cond = cond & F.col(key).isNotNull()
    blank_checked = rule.blank_checked or (policy.blank_guard_all_values and rule.reason == "hicn")
    if blank_guard and blank_checked:
        cond = cond & ~F.coalesce(is_blank(value), F.lit(False))
    return cond


def _entries(rules: tuple[Rule, ...], policy: Policy, blank_guard: bool, takes_part: dict[str, Column] | None = None) -> Column:
    """The rule rows of a variant as an array, null where a guard or ``takes_part``, by reason, keeps one out."""
    entries = []
    for rule in rules:
        slots = {slot: F.lit(None).cast(dtype) for slot, dtype in KEY_SLOTS.items()}
        for key in rule.keys:
            slots[_SLOT_SOURCE[key]] = F.col(key)
        entry = F.struct(F.lit(rule.reason).alias("reason"),
                         *[c.alias(s) for s, c in slots.items()],
                         _value(rule).alias("attr"))
        guard = _guard(rule, policy, blank_guard)
        entries.append(F.when(guard & takes_part[rule.reason] if takes_part else guard, entry))
    return F.array(*entries)


def rule_rows(variants: DataFrame, rules: tuple[Rule, ...], policy: Policy,
              blank_guard: bool) -> DataFrame:
    """Explode coded variants into distinct narrow rule rows that pass each rule's guard."""
    exploded = (variants.select(*MEMBER, F.explode(_entries(rules, policy, blank_guard)).alias("r"))
                .filter(F.col("r").isNotNull()))
    return exploded.select(*MEMBER, "r.*").distinct()


def fact_rows(facts: DataFrame, reason: str, attr: Column, keys: tuple[str, ...] = ()) -> DataFrame:
    """Rule rows from a member fact table, comparing the named columns besides ``attr``."""
    slots = {slot: F.lit(None).cast(dtype) for slot, dtype in KEY_SLOTS.items()}
    for column in keys:
        slots[_SLOT_SOURCE[column]] = F.col(column)
    return facts.select(*MEMBER, F.lit(reason).alias("reason"),
                        *[c.alias(s) for s, c in slots.items()], attr.alias("attr")).distinct()


def attach_side(pairs: DataFrame, facts: DataFrame, side: int) -> DataFrame:
    """Expand each pair by every fact row of its side-``side`` member.

    Both ``tenant_id`` and ``member_sk`` must match, so equal surrogate keys of
    different tenants never mix.
    """
    prefix = f"p{side}_"
    keyed = pairs.select(*PAIR, F.col(prefix + "tenant_id").alias("tenant_id"),
                         F.col(prefix + "member_sk").alias("member_sk"))
    return keyed.join(facts, MEMBER, "inner")


def _attach_members(pairs: DataFrame, facts: DataFrame, sides: tuple[int, ...] = (1, 2)) -> DataFrame:
    """Expand each pair by every fact row of its members on ``sides``, with the ``side`` it comes from."""
    members = F.array(*(F.struct(F.lit(side).alias("side"), *(F.col(f"p{side}_{key}").alias(key) for key in MEMBER)) for side in sides))
    return pairs.select(*PAIR, F.explode(members).alias("m")).select(*PAIR, "m.*").join(facts, MEMBER[::-1])


def _agreeing(rows: DataFrame) -> DataFrame:
    """Evidence of the rule rows that a pair has on both sides; ``rows`` are partitioned by pair, so they stay where they are."""
    same = [*PAIR, "reason", *KEY_SLOTS, "attr"]
    found = rows.dropna(subset=PAIR).groupBy(*same).agg(F.min("side").alias("first"), F.max("side").alias("last"))
    return found.filter("first < last").select(*EVIDENCE_COLUMNS).distinct()


def match_sides(pairs: DataFrame, left_rows: DataFrame, right_rows: DataFrame) -> DataFrame:
    """Evidence ``(link_id, match_id, reason, attr)`` where the two sides' rule rows agree."""
    if left_rows is right_rows:
        attached = _attach_members(pairs, left_rows)
    else:
        attached = _attach_members(pairs, left_rows, (1,)).unionByName(_attach_members(pairs, right_rows, (2,)))
    return _agreeing(attached.select(*PAIR, "side", "reason", *KEY_SLOTS, "attr").repartition(*PAIR))


def apply_rules(pairs: DataFrame, variants: DataFrame, rules: tuple[Rule, ...], policy: Policy,
                blank_guard: bool, right_phone_original: bool = False) -> DataFrame:
    """Evidence of ``rules`` for ``pairs``.

    With ``right_phone_original``, the phone rule leaves out side-2 variants that are ``inherited``.
    """
    read = sorted({column for rule in rules for column in (*rule.keys, rule.value)} - set(MEMBER))
    takes_part = None
    if right_phone_original:
        read.append("inherited")
        takes_part = {rule.reason: ~F.col("inherited") | (F.col("side") == 1) if rule == PHONE else F.lit(True) for rule in rules}
    attached = _attach_members(pairs, variants.select(*MEMBER, *read))
    # Variants go to their pair before they are exploded, as they are fewer than their rule rows.
    rows = attached.repartition(*PAIR).select(*PAIR, "side", F.explode(_entries(rules, policy, blank_guard, takes_part)).alias("r"))
    return _agreeing(rows.filter(F.col("r").isNotNull()).select(*PAIR, "side", "r.*"))


def match_rule(pairs: DataFrame, variants: DataFrame, reason: str, policy: Policy) -> DataFrame:
    """First-pass evidence of one exact rule, such as ``"ssn"``."""
    return apply_rules(pairs, variants, (RULES_BY_REASON[reason],), policy, policy.blank_guard_pass1)


def match_ssn(pairs: DataFrame, variants: DataFrame, policy: Policy) -> DataFrame:
    """Some variants of the two members share a non-blank SSN; nothing else is compared."""
    return match_rule(pairs, variants, "ssn", policy)


def match_phone(pairs: DataFrame, variants: DataFrame, policy: Policy) -> DataFrame:
    """Same name codes and birth date with a shared non-blank phone."""
    return match_rule(pairs, variants, "phone", policy)


def match_email(pairs: DataFrame, variants: DataFrame, policy: Policy) -> DataFrame:
    """Same name codes and birth date with a shared non-blank email."""
    return match_rule(pairs, variants, "email", policy)


def match_subscriber(pairs: DataFrame, variants: DataFrame, policy: Policy) -> DataFrame:
    """Same name codes, birth date, tenant and subscriber key."""
    return match_rule(pairs, variants, "subscriber", policy)


def match_hicn(pairs: DataFrame, variants: DataFrame, policy: Policy) -> DataFrame:
    """Same name codes and Medicare number, whatever the birth date."""
    return match_rule(pairs, variants, "hicn", policy)


def match_zip(pairs: DataFrame, variants: DataFrame, policy: Policy) -> DataFrame:
    """Same name codes, birth date, gender and five-digit ZIP."""
    return match_rule(pairs, variants, "zip", policy)


def first_pass_matches(pairs: DataFrame, variants: DataFrame, policy: Policy) -> DataFrame:
    """Distinct evidence of all six exact rules over the whole queue, in one join."""
    return apply_rules(pairs, variants, EXACT_RULES, policy, policy.blank_guard_pass1)


def propagate_attributes(variants: DataFrame, confirmed: DataFrame, distinct: bool = True) -> DataFrame:
    """Variants plus, for each confirmed pair, side 2's variants re-keyed to side 1.

    One hop and one direction: side 2 gains nothing and chains are not followed.
    Inherited rows keep every other column, subscriber key included. Rules give
    the same evidence with repeated rows, which ``distinct`` takes out; without it,
    a further column tells which rows are ``inherited``.
    """
    links = confirmed.select("p1_tenant_id", "p1_member_sk", "p2_tenant_id", "p2_member_sk").distinct()
    donors = variants.withColumnsRenamed({"tenant_id": "p2_tenant_id", "member_sk": "p2_member_sk"})
    inherited = (links.join(donors, ["p2_tenant_id", "p2_member_sk"], "inner")
                 .withColumnsRenamed({"p1_tenant_id": "tenant_id", "p1_member_sk": "member_sk"})
                 .select(*CODED_VARIANT_COLUMNS))
    own = variants.select(*CODED_VARIANT_COLUMNS)
    if distinct:
        return own.unionByName(inherited).distinct()
    return own.withColumn("inherited", F.lit(False)).unionByName(inherited.withColumn("inherited", F.lit(True)))


def second_pass_matches(pairs: DataFrame, expanded: DataFrame, first_evidence: DataFrame, policy: Policy) -> DataFrame:
    """The six rules on expanded variants, which tell what is ``inherited``, for pairs without first-pass evidence."""
    open_pairs = pairs.join(first_evidence.select(*PAIR).distinct(), PAIR, "left_anti")
    return apply_rules(open_pairs, expanded, EXACT_RULES, policy, policy.blank_guard_pass2,
                       right_phone_original=policy.pass2_phone_uses_original)
