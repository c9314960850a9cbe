"""Each operator against a plain version of its task, on small made-up rows with odd ones among them."""

from __future__ import annotations

import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from memberlink.llm import (labelled, ordinal_quality, outliers, packing, personal_data, simhash, site_text, source_mix,
                            token_files, toxicity, vector_forest)
from memberlink.session import fresh_path

DOCUMENT = "doc_id long, text string, lang string, source string, n_words long, size string"
ODD_TEXTS = [None, "", " ", "a", "a  b   c", "x\n \nb", "déjà vu\u00a0!", "word " * 3000, "it's 12 o'clock <|endoftext|>",
             "cafe\u0301s, (e\u0301te\u0301) x\u0302y nai\u0308ve-te\u0301 \u1112\u1161\u11ab!"]


def _prose(seed: int, words: int) -> str:
    chosen = random.Random(seed)
    return " ".join("".join(chosen.choices("abcdefghijklmnop", k=chosen.randint(2, 7))) for _ in range(words))


@pytest.fixture(scope="module")
def documents(spark):
    texts = ODD_TEXTS + [_prose(k, 40 + 9 * k) for k in range(40)] + [_prose(3, 67)] * 3
    rows = [(k, text, ["en", "de", None][k % 3], [None, "s1", "s2"][k // 3 % 3], 7, "clash") for k, text in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENT).cache()


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _ids(tokenizer: str, text: str | None, end: int) -> list[int]:
    return [*Tokenizer.from_file(tokenizer).encode(text or "", add_special_tokens=False).ids, end]


def _checksum(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_token_files_round_trip(spark, documents):
    path, folder = _tokenizer("word_bpe_49k.json"), fresh_path(spark, "tokens")
    files = token_files.write_token_files(documents, folder, path, sequence_length=64)
    got = sorted(map(tuple, token_files.read_token_digests(files, folder).collect()))
    start, want = 0, []
    for row in documents.orderBy("doc_id").collect():
        ids = _ids(path, row.text, 1)
        want.append((row.doc_id, start, len(ids), _checksum(ids)))
        start += len(ids)
    assert got == want


def test_packing_places_every_token_once(spark, documents):
    path = _tokenizer("byte_bpe_50k.json")
    placed = packing.pack_documents(documents, path, capacity=128, keep_ids=True).cache()
    rows = placed.orderBy("doc_id", "piece").collect()
    texts = {row.doc_id: _ids(path, row.text, 2) for row in documents.collect()}
    got = {}
    for row in rows:
        assert row.start == len(got.setdefault(row.doc_id, []))
        got[row.doc_id] += np.frombuffer(row.ids, "<u4").tolist()
    assert got == texts
    ends = {}
    for row in sorted(rows, key=lambda row: (row.sequence_id, row.offset)):
        assert row.offset == ends.get(row.sequence_id, 0)
        ends[row.sequence_id] = row.offset + row.length
    assert max(ends.values()) <= 128
    assert len(ends) <= 1.05 * sum(ends.values()) / 128 + 2
    packed = packing.packed_sequences(placed).collect()
    assert all(len(row.ids) == 4 * row.n_tokens == 4 * ends[row.sequence_id] for row in packed)


def test_simhash_groups_equal_all_pairs(spark, documents, monkeypatch):
    monkeypatch.setattr(simhash, "SHARD_SIZE", 4)  # so that shards are dealt into parts
    got = simhash.near_duplicate_texts(documents, radius=20).collect()
    codes = [(row.doc_id, row.fingerprint & (1 << 64) - 1) for row in got]
    group = {doc: doc for doc, _ in codes}
    for _ in codes:
        group = {a: min(group[b] for b, y in codes if (x ^ y).bit_count() <= 20) for a, x in codes}
    assert {row.doc_id: row.component_id for row in got} == group
    assert simhash.fingerprint(None, 3) == simhash.fingerprint("  ", 3) == 0


def test_vectors_link_as_all_pairs_do(spark, monkeypatch):
    for name, size in (("TASK_SIZE", 150), ("LEAF_SIZE", 40), ("BLOCK_SIZE", 8)):
        monkeypatch.setattr(vector_forest, name, size)
    noise = np.random.default_rng(5)
    rows = np.repeat(noise.standard_normal((60, 16)), 5, axis=0) + 0.05 * noise.standard_normal((300, 16))
    rows[:20] = rows[0]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [float("inf")] * 16, [1.0, 2.0]]
    data = [(k, row) for k, row in enumerate([*rows.tolist(), *odd])]
    got = {row.vec_id: row for row in vector_forest.similar_vectors(
        spark.createDataFrame(data, "vec_id long, embedding array<double>")).collect()}
    units = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    similar = units @ units.T >= 0.95
    assert [got[k].n_links for k in range(300)] == (similar.sum(axis=1) - 1).tolist()
    assert all(got[300 + k].n_links == 0 and got[300 + k].component_id == 300 + k for k in range(len(odd)))


def test_pairs_inside_a_dense_cluster_are_linked(spark, monkeypatch):
    for name, size in (("TASK_SIZE", 1000), ("LEAF_SIZE", 50)):
        monkeypatch.setattr(vector_forest, name, size)
    noise = np.random.default_rng(7)
    # Vectors at cosines near 0.85 to each other, of which every two neighbours are at 0.96.
    offsets = np.repeat(noise.standard_normal((1500, 64)), 2, axis=0) * 0.856 + noise.standard_normal((3000, 64)) * 0.517
    rows = offsets * (0.15 / 64) ** 0.5 + np.eye(64)[0] * 0.85 ** 0.5
    units = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    assert (units @ units.T >= 0.95).sum(axis=1).mean() > 1.8
    for size in (900, 3000):  # within a task, and dealt to several
        part = units[:size]
        got = vector_forest.similar_vectors(spark.createDataFrame(
            list(enumerate(part.tolist())), "vec_id long, embedding array<double>"), trees=2).collect()
        assert [row.n_links for row in sorted(got)] == ((part @ part.T >= 0.95).sum(axis=1) - 1).tolist()


def test_mix_meets_targets_and_reruns_agree(spark, documents):
    mix = source_mix.mix_sources(documents, [3.0, 1.0, 2.0])
    rows = mix.join(documents.select("doc_id", "source"), "doc_id").collect()
    assert sorted(map(tuple, rows), key=str) == sorted(map(tuple, mix.join(
        documents.select("doc_id", "source"), "doc_id").collect()), key=str)
    assert all(0 <= row.taken <= 2 * row["size"] for row in rows) and len(rows) == documents.count()
    for source in {row.source for row in rows}:
        of_source = [row for row in rows if row.source == source]
        assert of_source[0].source_size == sum(row["size"] for row in of_source)
        assert abs(sum(row.taken for row in of_source) - of_source[0].target) <= 0.05 * of_source[0].target
    assert sum({row.source: row.target for row in rows}.values()) == pytest.approx(1.5 * sum(row["size"] for row in rows))


def test_personal_data_is_found_and_removed(spark):
    # Made up for the test.
    texts = ["mail a.b@c.example.com now", "ip 10.0.0.255 not 10.0.0.256", "card 4111 1111 1111 1111 not 4111 1111 1111 1112",
             "+1 (202) 555-0147", None, "x@y", "né a@b.co_x@y.com é"]
    texts += [f"{_prose(k, 6)} Zanzibar jo@x.example {_prose(k + 50, 6)}" for k in range(4)]
    rows = spark.createDataFrame(list(enumerate(texts)) + [(99, _prose(1, 50))], "doc_id long, text string")
    got = {row.document: row for row in personal_data.sanitised_texts(rows, F.col("doc_id")).select(
        "document", personal_data.span_list(F.col("spans")).alias("spans"), "clean_text").collect()}
    assert [got[k].spans for k in range(7)] == ["email:5:22", "ip:3:13", "card:5:24", "phone:0:17", "", "",
                                                "email:3:9,email:9:17"]
    assert got[0].clean_text == "mail <EMAIL> now" and got[99].clean_text == _prose(1, 50)
    assert all("Zanzibar" not in got[k].clean_text and "jo@" not in got[k].clean_text for k in range(7, 11))


def test_disclosing_terms_equal_a_plain_count(spark):
    # Made up for the test; rows without an id lose their terms as well.
    chosen = random.Random(8)
    common = [_prose(900, 1), "meadow", "river", "Ozymandias"]
    texts = [f"{_prose(k, 5)} {chosen.choice(common)} {chosen.choice(['jo@x.example', 'al@y.example'])} {chosen.choice(common)} {_prose(k + 50, 5)}"
             for k in range(12)] + [f"{_prose(k, 30)} river {_prose(k, 3)} meadow" for k in range(100, 160)] + [None, ""]
    rows = spark.createDataFrame([(None if k % 2 else k, text) for k, text in enumerate(texts * 2)], "doc_id long, text string")
    beside, by_entity, n_texts = {}, {}, len({text or "" for text in texts})
    words = {text: set(re.findall("[^\\W_]{3,}", text)) for text in texts if text}
    for text in {text for text in texts if text and "@" in text}:
        entity = re.search("[a-z]+@[a-z.]+", text)
        near = text[max(entity.start() - 60, 0):entity.start()], text[entity.end():entity.end() + 60]
        near = re.sub(r"^\w+", "", near[0]) if entity.start() > 60 else near[0], re.sub(r"\w+$", "", near[1]) if entity.end() + 60 < len(text) else near[1]
        by_entity[entity[0]] = by_entity.get(entity[0], 0) + 1
        for term in set(re.findall("[^\\W_]{3,}", " ".join(near))):
            beside[entity[0], term] = beside.get((entity[0], term), 0) + 1
    telling = {key for key, n in beside.items() if n >= personal_data.LEAST_CONTEXTS and 1 - np.log(
        n / sum(key[1] in found for found in words.values())) / np.log(min(by_entity[key[0]] / n_texts, 0.5)) >= personal_data.GENERALISE_FROM}
    assert telling
    got = personal_data.sanitised_texts(rows, F.struct("*")).collect()
    assert len(got) == 2 * len(texts)
    for row in got:
        text = row.document.text or ""
        want = {term for entity, term in telling if entity in text and term in words[text]}
        assert {span.value for span in row.spans if span.kind >= 4} == want


def test_copies_of_texts_do_not_hide_disclosing_terms(spark):
    # Made up for the test.
    texts = [f"{_prose(k, 6)} Zanzibar jo@x.example {_prose(k + 50, 6)}" for k in range(4)] + [_prose(k, 20) for k in range(100, 140)]
    rows = spark.createDataFrame(list(enumerate(texts * 10)), "doc_id long, text string")
    cleaned = personal_data.sanitised_texts(rows, F.col("doc_id")).filter("clean_text like '%<EMAIL>%'").collect()
    assert len(cleaned) == 40 and not any("Zanzibar" in row.clean_text for row in cleaned)


def test_quality_rules_keep_prose_and_reject_symbols(spark, documents):
    rows = [(k, _prose(k, 80), "en", "s") for k in range(400)]
    rows += [(1000, " ".join(w + "###" for w in _prose(1, 80).split()), "en", "s"), (1001, "one two three " * 40, "en", "s")]
    rows += [(1002, re.sub(r"(\w+ \w+) ", r"\1 | ", _prose(2, 80)), "en", "s"), (1003, _prose(3, 80) + "\nmenu" * 30, "en", "s")]
    got = {row.document: row for row in outliers.quality_verdicts(
        spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"), F.col("doc_id")).collect()}
    assert sum(got[k].kept for k in range(400)) >= 398 and not got[1000].kept and not got[1000].base_failed
    assert not any(got[k].kept or got[k].base_failed for k in (1002, 1003))
    assert got[1001].n_repeat_words == 120 and got[1001].base_failed
    assert outliers.quality_verdicts(documents, F.struct("*")).count() == documents.count()


def test_page_text_is_the_article(spark):
    page = ("<html><head><title>t</title><script>x='</p>'</script></head><body><nav><a>Menu</a></nav><div class='top-line'>Same on all"
            "</div>{body}<div class='comments'>First!</div><footer>&copy;</footer></body></html>")
    bodies = [f"<article><h1>T{k}</h1><p>Fish &amp; <b>chips\n no. {k}<br>end<p>More</article>" for k in range(6)]
    rows = [(k, "http://h.example/a", page.format(body=body)) for k, body in enumerate(bodies)] + [(6, None, None), (7, "", "plain")]
    got = {row.page_id: row.text for row in site_text.main_texts(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert [got[k] for k in range(8)] == [f"T{k}\nFish & chips no. {k} end\nMore" for k in range(6)] + ["", "plain"]


@pytest.mark.parametrize("around", [
    "<body><form id='f'>{}</form></body>", "<body class='has-sidebar'>{}</body>", "<body><div class='content no-sidebar'>{}</div></body>",
    "<body class='has-header'><form>{}</form></body>"])
@pytest.mark.parametrize("article", ["<article>{}</article>", "<main class='search-results'>{}</main>", "<div>{}</div>"])
def test_furniture_marks_around_an_article_do_not_count(around, article):
    inside = "<nav>Menu</nav>" + article.format(f"<p>{_prose(1, 30)}</p>") + "<div class='comments'><article>First!</article></div><footer>End</footer>"
    texts = [text for _, furniture, _, text in site_text.page_blocks(around.format(inside)) if not furniture]
    assert texts == [_prose(1, 30)]


def _page_text(page: str) -> str:
    return "\n".join(text for _, furniture, article, text in site_text.page_blocks(page) if article and not furniture)


@pytest.mark.parametrize("name", ["elementor-widget", "related-work", "social-history", "notice-board", "has-sidebar", "banner-years"])
def test_names_of_article_parts_are_not_taken_for_furniture(name):
    body = f"<h1>Title</h1><section class='{name}'><p>First part.</p></section><p id='{name}'>Second part.</p>"
    furniture = "<div class='related-posts'>More</div><div class='share'>Tell others</div><ul class='comment-list'><li>First!</li></ul><div class='ad-slot'>Buy</div>"
    for tag in ("article", "main"):
        assert _page_text(f"<body><nav>Menu</nav><{tag}>{body}{furniture}</{tag}></body>") == "Title\nFirst part.\nSecond part."


@pytest.mark.parametrize("head", ["<head><title>A <b> b</title><meta charset=x>", "<html><head><script>if (a<p) {}</script><link rel=x>",
                                  "<head></head>", "<head><style>p {}</style><noscript><p>Turn it on</p></noscript>", "<title>t</title>"])
def test_head_without_an_end_hides_no_text(head):
    assert _page_text(f"{head}<p>One</p><p>Two") == "One\nTwo"
    assert _page_text(f"{head}Bare text") == "Bare text"


def test_very_long_page_is_kept_whole(spark):
    page = f"<article>{'<p>some words</p>' * 50_000}</article>"
    assert site_text.main_texts(spark.createDataFrame([(1, "http://h.example", page)] * 2, "page_id long, url string, html string")).select(
        F.length("text")).collect() == [(50_000 * 11 - 1,)] * 2


def test_long_comments_are_not_the_article():
    page = f"<div><p>Short news.</p></div><div class='comments'><article>{_prose(1, 90)}</article></div><nav>{_prose(2, 90)}</nav>"
    assert [text for _, furniture, _, text in site_text.page_blocks(page) if not furniture] == ["Short news."]


def _labelled(spark, marks: dict[int, str]):
    """Prose with a mark word per grade, and the grades; made up for the test."""
    rows = [(k, f"{_prose(k, 60)} {marks[k % len(marks)]} {_prose(k + 999, 30)}", k % len(marks)) for k in range(300)]
    table = spark.createDataFrame(rows, "doc_id long, text string, grade int")
    return table.select("doc_id", "text"), table.select("doc_id", "grade")


def test_toxicity_of_held_out_texts(spark):
    texts, labels = _labelled(spark, {0: "nice", 1: "scoundrel"})
    odd = spark.createDataFrame([(5000, None), (5001, ""), (5002, f"{_prose(7, 300)} xscoundre1s {_prose(8, 300)}")], "doc_id long, text string")
    rows = {row.doc_id: row for row in toxicity.toxicity_scores(texts.unionByName(odd), labels).collect()}
    held_out = [k for k in range(300) if rows[k].held_out]
    assert np.mean([(rows[k].score >= 0.7) == k % 2 for k in held_out]) > 0.9
    assert rows[5000].score == rows[5001].score == 0
    assert rows[5002].score >= 0.7  # a changed letter inside a longer word does not hide it


def test_expected_grade_rises_with_the_grade(spark):
    texts, grades = _labelled(spark, {0: "### $$$ ###", 1: "### fine", 2: "excellent"})
    rows = ordinal_quality.expected_grades(texts, grades, 3).filter(labelled.is_held_out()).collect()
    means = [np.mean([row.expected_grade for row in rows if row.doc_id % 3 == grade]) for grade in range(3)]
    assert means == sorted(means) and means[2] - means[0] > 0.5


def test_empty_tables_give_empty_results(spark, documents):
    none, path = documents.limit(0), _tokenizer("byte_bpe_50k.json")
    folder = fresh_path(spark, "tokens")
    grades = spark.createDataFrame([], "doc_id long, grade int")
    results = [simhash.near_duplicate_texts(none), packing.pack_documents(none, path), source_mix.mix_sources(none, [1.0]),
               outliers.quality_verdicts(none, F.col("doc_id")), personal_data.sanitised_texts(none, F.col("doc_id")),
               token_files.read_token_digests(token_files.write_token_files(none, folder, path), folder),
               toxicity.toxicity_scores(none, grades), ordinal_quality.expected_grades(none, grades, 3),
               vector_forest.similar_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")),
               site_text.main_texts(spark.createDataFrame([], "page_id long, url string, html string"))]
    assert [result.count() for result in results] == [0] * len(results)


def test_gradients_equal_differences():
    network, noise = toxicity.ToxicityNetwork(), np.random.default_rng(3)
    network.weights = {k: v.astype(float) for k, v in network.weights.items()}
    x, labels = noise.standard_normal((4, 6, toxicity.INPUTS)), np.array([0.0, 1.0, 1.0, 0.0])
    held = np.arange(6) < np.array([6, 3, 5, 1])[:, None]

    def loss() -> float:
        z = network.logits(x, held)
        return float(np.mean(np.logaddexp(0, z) - labels * z))

    for name, gradient in network.gradients(x, held, labels).items():
        weight = network.weights[name].reshape(-1)
        for k in range(0, weight.size, max(1, weight.size // 4)):
            weight[k] += 0.01
            above = loss()
            weight[k] -= 0.02
            below = loss()
            weight[k] += 0.01
            assert gradient.reshape(-1)[k] == pytest.approx((above - below) / 0.02, abs=2e-3), (name, re.escape(str(k)))
