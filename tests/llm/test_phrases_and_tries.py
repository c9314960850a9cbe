"""Collocations, prefix tries and SentencePiece ids against plain versions, on small made-up rows."""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import re
from collections import Counter, defaultdict

import pytest
import sentencepiece

from memberlink.llm import collocations, prefix_trie, word_pieces

TEXTS = [None, "", " ", "  two  spaces ", "a\tb\n\n c", "▁ marks▁▁here ", "x" * 3000 + " y", "<s> café é 漢字かな 🙂 \x00\x1f", "No. 1, no. 1; no"]


@pytest.mark.parametrize("remembered", [0, 500_000])
def test_ids_and_decoded_texts_equal_the_library(spark, monkeypatch, remembered):
    monkeypatch.setattr(word_pieces, "REMEMBERED_WORDS", remembered)
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    letters = random.Random(1)
    texts = TEXTS + ["".join(letters.choices("ab ▁\té.", k=40)) for _ in range(200)] + [" ".join(["long text"] * 20_000)] * 2
    table = word_pieces.WordTable(model)
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    assert all(table.encode(text) == table._bytes(library.encode(text or "")) for text in texts)
    rows = spark.createDataFrame([(k // 2 or None, text, "clash") for k, text in enumerate(texts)], "doc_id long, text string, ids string")
    got = Counter((row.doc_id, tuple(row.ids), row.text) for row in word_pieces.decode_texts(word_pieces.encode_texts(rows, model), model).collect())
    want = [library.encode(text or "") for text in texts]
    assert got == Counter((k // 2 or None, tuple(ids), library.decode(ids) if ids else "") for k, ids in enumerate(want))


def _plain_collocations(rows, top: int, least: int) -> list[tuple]:
    counts, found = defaultdict(Counter), []
    for lang, text in rows:
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate({k: k + 32 for k in range(65, 91)})):
            words = [word for word in re.split("[ \t]+", piece) if word]
            for size in (1, 2, 3):
                counts[lang or "und"].update(zip(*(words[k:] for k in range(size))))
    for lang, n in counts.items():
        inside = {pair for phrase, a in n.items() if len(phrase) == 3 and a >= least
                  for pair in (phrase[:2], phrase[1:]) if 2 * a >= n[pair]}
        scored = []
        for phrase, a in n.items():
            if len(phrase) > 1 and a >= least and phrase not in inside:
                score, k = min((1_000_000 * a * a // (n[phrase[:k]] * n[phrase[k:]]), k) for k in range(1, len(phrase)))
                scored.append((-score, -a, " ".join(phrase), n[phrase[:k]], n[phrase[k:]]))
        words = sum(count for phrase, count in n.items() if len(phrase) == 1)
        found += [(lang, rank, phrase, -a, left, right, words, -score)
                  for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(found)


def test_collocations_equal_a_plain_count(spark, monkeypatch):
    monkeypatch.setattr(collocations, "PART_SIZE", 7)  # so that common words are dealt into parts
    monkeypatch.setattr(collocations, "COUNTED_BYTES", 5000)
    chosen = random.Random(4)
    words = ["the", "The", "of", "new", "york", "city", "red", "a_b", "%", "é", "x"]
    texts = [" ".join(chosen.choices(words, k=60)).replace(" x ", chosen.choice([", ", "\t", "\n", "  "])) for _ in range(60)]
    rows = [(None if k % 7 == 0 else "en", text, 1) for k, text in enumerate([*texts, "new york city " * 500, None, "", *texts[:3]])]
    documents = spark.createDataFrame(rows, "lang string, text string, n int")
    got = sorted(map(tuple, collocations.collocations(documents, top=90, least=4).collect()))
    assert got == _plain_collocations([row[:2] for row in rows], 90, 4) and len(got) > 90
    assert collocations.collocations(documents.limit(0)).count() == 0


def _plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members, leaves, saved = defaultdict(list), Counter(), Counter()
    for conversation, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conversation)
    children = Counter(node[:-1] for node in members if node)
    for node, (depth, through) in {node: (len(node), len(found)) for node, found in members.items()}.items():
        for above in itertools.accumulate(node, lambda path, turn: (*path, turn), initial=()):
            leaves[above] += node not in children
            saved[above] += (through - 1) * len(node[-1][1]) if depth else 0

    def checksum(node) -> str | None:
        ends = [str(c) for c in sorted(members[node]) if len(conversations[c]) == len(node)]
        return hashlib.sha256(",".join(ends).encode()).hexdigest() if ends else None

    return sorted((min(found), len(node), min(members[node[:-1]]) if node else -1, len(found), children[node], leaves[node], saved[node],
                   checksum(node) or "") for node, found in members.items())


@pytest.mark.parametrize("task_nodes", [3, 250_000])
def test_trie_equals_a_plain_one(spark, monkeypatch, task_nodes):
    monkeypatch.setattr(prefix_trie, "TASK_NODES", task_nodes)
    chosen = random.Random(2)
    # Turns made up for the test: branching ones, equal conversations, one long chain, one without turns.
    conversations = {k: [(chosen.choice("ua"), chosen.choice(["", "hi", "why?"])) for _ in range(chosen.randint(1, 5))] for k in range(40)}
    conversations |= {k: conversations[3] + [("u", "end")] for k in range(40, 52)} | {60: [("u", "again")] * 70, 61: []}
    rows = [(c, k, role or None, text or None, "clash") for c, turns in conversations.items() for k, (role, text) in enumerate(turns)]
    rows += [(61, None, None, None, None), (None, 1, "u", "lost", None)]
    chosen.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, node string")
    nodes, ends = prefix_trie.prefix_trie(turns)
    checksums = {row.node: row.checksum for row in prefix_trie.end_checksums(ends).collect()}
    found = {row.node: row for row in nodes.collect()}
    assert sorted((row.first_conversation, row.depth, found[row.parent].first_conversation if row.depth else -1, row.n_conversations,
                   row.n_children, row.n_leaves, row.saved_chars, checksums.get(row.node, "")) for row in found.values()) == _plain_trie(conversations)


def test_no_turns_make_no_trie(spark):
    nodes, ends = prefix_trie.prefix_trie(spark.createDataFrame([], "conv_id long, turn int, role string, text string"))
    assert nodes.count() == ends.count() == prefix_trie.end_checksums(ends).count() == 0
