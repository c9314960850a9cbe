"""Removing personal data: patterns, and the terms around it that give it away.

Addresses, numbers and the like are found by pattern in every whole text. Each value
found is a protected entity. The words next to its mentions are then weighed by how
much they tell about it across the corpus: one minus the share of the entity's
information that is left once the term is known,
``1 - log P(entity | term) / log P(entity)``. In texts that mention the entity, a
term over the first threshold is generalised to a placeholder, and one over the
second is removed.

Only terms met in several different surroundings of an entity count, so copies of one
passage are one piece of evidence. Shares are of different texts, so that copies of texts
change none, and words in general use tell too little to be
touched. A null text is empty. Terms belong to texts, so equal texts lose the same ones, with or without an id.
All work is SQL on columns.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from memberlink.llm.tables import once
from memberlink.session import cut_lineage

#: Kinds of spans, in the order in which spans with one start are listed.
KINDS = ("email", "ip", "card", "phone", "term", "removed")
#: Different surroundings in which a term must stand by an entity to count.
LEAST_CONTEXTS = 2
GENERALISE_FROM, REMOVE_FROM = 0.85, 0.95
#: Characters of text on either side of a mention whose whole words are its surroundings.
CONTEXT_CHARS = 60

# A run can only match from its first character or from where the last match ended, and
# possessive repeats never give characters back, so long runs take linear time.
_LOCAL = "A-Za-z0-9._%+-"
_EMAIL = rf"(?:\G|(?<![{_LOCAL}]))[{_LOCAL}]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
_IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
_CARD = r"[0-9](?:[ -]?[0-9])++"
_PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
_TERM = r"[\p{L}\p{N}]{3,}"


def _matches(text: Column, pattern: str | Column, kind: str) -> Column:
    """Each match with its ``start``, ``kind`` number, ``end`` and ``value``, from the lengths of the text between."""
    pattern = F.lit(pattern) if isinstance(pattern, str) else pattern
    pieces = F.arrays_zip(F.split(text, pattern, -1).alias("between"), F.regexp_extract_all(text, pattern, F.lit(0)).alias("value"))
    empty = F.array().cast("array<struct<start:int,kind:int,end:int,value:string>>")

    def add(found: Column, piece: Column) -> Column:
        start = F.coalesce(F.get(found, F.size(found) - 1)["end"], F.lit(0)) + F.length(piece["between"])
        return F.concat(found, F.array(F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("kind"),
                                                (start + F.length(piece["value"])).alias("end"), piece["value"].alias("value"))))

    return F.aggregate(F.filter(pieces, lambda piece: piece["value"].isNotNull()), empty, add)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ip(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda part: once(
        F.regexp_replace(part, "^0+", ""), lambda n: (F.length(n) < 3) | ((F.length(n) == 3) & (n <= "255"))))


def _is_card(value: Column) -> Column:
    return once(_digits(value), lambda d: F.length(d).between(12, 19) & F.call_function("luhn_check", d))


def pattern_spans(text: Column) -> Column:
    """Spans of personal data in a text, by start and kind; ends are exclusive, in code points."""
    def found(kind: str, may_hold: Column, pattern: str, holds: Callable[[Column], Column]) -> Column:
        spans = F.filter(_matches(text, pattern, kind), lambda span: holds(span["value"]))
        return F.when(may_hold, spans).otherwise(F.array().cast("array<struct<start:int,kind:int,end:int,value:string>>"))

    return F.array_sort(F.concat(
        found("email", text.contains("@"), _EMAIL, lambda value: F.lit(True)),
        found("ip", text.rlike(r"[0-9]\.[0-9]+\.[0-9]+\.[0-9]"), _IP, _is_ip),
        found("card", text.rlike(r"[0-9](?:[ -]?[0-9]){11}"), _CARD, _is_card),
        found("phone", text.contains("+"), _PHONE, lambda value: F.length(_digits(value)).between(9, 15))))


def _disclosure(n_beside: str, n_term: Column, n_entity: str, n_texts: int) -> Column:
    """How much a term tells of an entity, from the numbers of texts with both, with the term, with the entity, and of all."""
    at_all = F.least(F.col(n_entity) / F.lit(float(max(n_texts, 2))), F.lit(0.5))
    return 1 - F.log(F.col(n_beside) / F.greatest(n_term, n_beside)) / F.log(at_all)


def disclosing_terms(mentions: DataFrame, texts: DataFrame) -> DataFrame:
    """``entity, term, disclosure`` for terms that tell more than ``GENERALISE_FROM`` of an entity.

    ``mentions`` has ``entity, before, after``, a row for each mention with its
    surroundings, and the hash ``text_hash`` of its text; ``texts`` has every ``text`` of the corpus.
    """
    n_texts = texts.select(F.xxhash64("text")).distinct().count()
    n_contexts, n_different = F.count_distinct("context"), F.count_distinct("text_hash")
    around = mentions.select("entity", "text_hash", F.xxhash64("before", "after").alias("context"),
                             F.concat_ws(" ", "before", "after").alias("words")).distinct()
    entities = (around.groupBy("entity").agg(n_contexts.alias("n_contexts"), n_different.alias("n_entity"))
                .filter(F.col("n_contexts") >= LEAST_CONTEXTS).drop("n_contexts"))
    stood = cut_lineage(around.select("entity", "context", "text_hash", F.explode(F.array_distinct(
        F.regexp_extract_all("words", F.lit(_TERM), F.lit(0)))).alias("term")).filter("not contains(entity, lower(term))"))
    beside = (stood.groupBy("entity", "term").agg(n_contexts.alias("n_contexts"), n_different.alias("n_beside"))
              .filter(F.col("n_contexts") >= LEAST_CONTEXTS).drop("n_contexts").join(entities, "entity"))
    # A term is in at least as many texts as it stands near any entity in. Most terms in general use tell too little
    # by that count alone, and need not be looked for in every text.
    near_any = stood.groupBy("term").agg(n_different.alias("n_near"))
    candidates = cut_lineage(beside.join(near_any, "term").filter(
        _disclosure("n_beside", F.col("n_near"), "n_entity", n_texts) >= GENERALISE_FROM).drop("n_near"))
    # Every text is counted for the terms in question; a text that repeats a term counts once.
    in_text = texts.select(F.xxhash64("text").alias("text_hash"), F.explode(F.array_distinct(F.regexp_extract_all("text", F.lit(_TERM), F.lit(0)))).alias("term"))
    spread = (in_text.join(candidates.select("term").distinct(), "term", "left_semi")
              .groupBy("term").agg(n_different.alias("n_term")))
    return (candidates.join(spread, "term").withColumn("disclosure", _disclosure("n_beside", F.col("n_term"), "n_entity", n_texts))
            .filter(F.col("disclosure") >= GENERALISE_FROM).select("entity", "term", "disclosure"))


def _surroundings(text: Column, span: Column) -> tuple[Column, Column]:
    """The whole words within ``CONTEXT_CHARS`` before and after a span."""
    word, value = r"[\p{L}\p{N}]+", span["value"]
    before = F.substring(text, F.greatest(span["start"] - CONTEXT_CHARS, F.lit(0)) + 1, F.least(span["start"], F.lit(CONTEXT_CHARS)))
    before = F.when(span["start"] > CONTEXT_CHARS, F.regexp_replace(before, f"^{word}", "")).otherwise(before)
    after = F.substring(text, span["end"] + 1, F.lit(CONTEXT_CHARS))
    after = F.when(span["end"] + CONTEXT_CHARS < F.length(text), F.regexp_replace(after, f"{word}$", "")).otherwise(after)
    # A word that runs on into the span is no word of its own.
    return (F.when(value.rlike(f"^{word}"), F.regexp_replace(before, f"{word}$", "")).otherwise(before),
            F.when(value.rlike(f"{word}$"), F.regexp_replace(after, f"^{word}", "")).otherwise(after))


def _whole_terms(terms: Column) -> Column:
    """A pattern for any of the terms as whole words; one that never matches where there are none."""
    quoted = F.concat_ws("|", F.transform(terms, lambda term: F.concat(F.lit(r"\Q"), term, F.lit(r"\E"))))
    return F.concat(F.lit(r"(?<![\p{L}\p{N}])(?:"), quoted, F.lit(r")(?![\p{L}\p{N}])"))


def _cleaned(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind's placeholder; overlapping spans become the first one's."""
    tags = F.array(*(F.lit("" if kind == "removed" else f"<{kind.upper()}>") for kind in KINDS))
    start = F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))

    def add(done: Column, span: Column) -> Column:
        between = F.substring(text, done["at"] + 1, span["start"] - done["at"])
        fresh = F.concat(done["out"], between, F.get(tags, span["kind"]))
        return F.struct(F.when(span["start"] >= done["at"], fresh).otherwise(done["out"]).alias("out"),
                        F.greatest(done["at"], span["end"]).alias("at"))

    joined = F.aggregate(spans, start, add, lambda done: F.concat(
        done["out"], F.substring(text, done["at"] + 1, F.length(text))))
    return F.when(F.size(spans) == 0, text).otherwise(joined)


def sanitised_texts(documents: DataFrame, carried: Column, text_column: str = "text") -> DataFrame:
    """``carried`` of each row as ``document``, all ``spans`` of its text, and the ``clean_text`` without them."""
    texts = documents.select(F.coalesce(text_column, F.lit("")).alias("text"))
    before, after = _surroundings(F.col("text"), F.col("span"))
    mentions = cut_lineage(
        texts.withColumn("span", F.explode(pattern_spans(F.col("text"))))
        .select(F.xxhash64("text").alias("text_hash"), F.lower("span.value").alias("entity"), before.alias("before"), after.alias("after")))
    telling = cut_lineage(disclosing_terms(mentions, texts))
    by_text = (mentions.select("text_hash", "entity").distinct().join(telling, "entity").groupBy("text_hash").agg(
        F.collect_set(F.when(F.col("disclosure") < REMOVE_FROM, F.col("term"))).alias("general"),
        F.collect_set(F.when(F.col("disclosure") >= REMOVE_FROM, F.col("term"))).alias("removed")))
    by_text = cut_lineage(by_text)

    def term_spans(terms: str, kind: str) -> Column:
        none = F.array().cast("array<struct<start:int,kind:int,end:int,value:string>>")
        return F.when(F.size(terms) > 0, _matches(F.col("text"), _whole_terms(F.col(terms)), kind)).otherwise(none)

    rows = documents.select(carried.alias("document"), F.coalesce(text_column, F.lit("")).alias("text")).withColumn("text_hash", F.xxhash64("text"))
    spans = F.concat(pattern_spans(F.col("text")), term_spans("general", "term"), term_spans("removed", "removed"))
    return (rows.join(by_text, "text_hash", "left").withColumn("spans", F.array_sort(spans))
            .select("document", "spans", _cleaned(F.col("text"), F.col("spans")).alias("clean_text")))


def span_list(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])))
