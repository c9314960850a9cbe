"""Toxicity by a small recurrent network that reads every part of a text.

A bidirectional gated recurrent network with attention pooling reads windows of words
that overlap by half, and a text scores as its worst window. Each word comes in as a word
and by its characters: by the most telling and the third most telling group of four letters anywhere in it, so that an
insult is told inside a longer word and with a changed letter. All inputs are the log odds of toxic texts to hold them. For training texts the
odds are taken from the other texts only, or the network would learn to trust words
that it will never meet again.

The network is trained in numpy on a bounded sample of labelled texts. Which window of
a toxic text is the toxic one is not labelled: it is the one with most evidence at
first, and the one the network finds worst later. A null or empty text scores 0.
"""

from __future__ import annotations

import math
import struct
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from memberlink.llm.labelled import is_held_out, labelled_sample
from memberlink.llm.tables import map_in_arrow

#: Texts of each label to train on at most.
TRAINING_TEXTS = 1_500
#: Words in a window, and from one window's start to the next.
WINDOW, STEP = 32, 16
HIDDEN, ATTENTION = 8, 8
#: Inputs of a word, and letters in a group.
INPUTS, GROUP = 3, 4
FOLDS = 4
#: Words whose inputs a worker remembers before it starts afresh.
REMEMBERED_WORDS = 500_000
#: Windows that are scored together.
BATCH_WINDOWS = 4_096

_EDGES = ".,;:!?\"'()[]{}<>*#$%&|-_"


def _keys(word: str) -> tuple[str, list[str]]:
    """A word without the punctuation around it, and its groups of letters, its beginning and end marked."""
    word = word.strip(_EDGES).lower()
    marked = f"<{word}>"
    return word, [marked[k:k + GROUP] + "-" for k in range(len(marked) - GROUP + 1)]


class WordInputs(dict):
    """The inputs of a word, as bytes of ``INPUTS`` floats, worked out when first asked for."""

    def __init__(self, odds: dict[str, float]):
        super().__init__()
        self._odds = odds

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        whole, groups = _keys(word)
        by_group = sorted([0.0, 0.0, *(self._odds.get(group, 0.0) for group in groups)])
        inputs = struct.pack("<fff", self._odds.get(whole, 0.0), by_group[-1], by_group[-3:][0])
        if len(word) <= 64:
            self[word] = inputs
        return inputs

    def of(self, text: str | None) -> np.ndarray:
        """A row of inputs for each word of a text."""
        return np.frombuffer(b"".join(map(self.__getitem__, (text or "").split())), "f4").reshape(-1, INPUTS)


def _log_odds(toxic: Counter, other: Counter, n_toxic: int, n_other: int, without: tuple[Counter, Counter]) -> dict[str, float]:
    """How much likelier toxic texts hold a key, shrunk to 0 for rare ones, leaving out the texts counted in ``without``."""
    share, odds = n_toxic / max(n_toxic + n_other, 1), {}
    for key in [*toxic, *(key for key in other if key not in toxic)]:
        a, b = toxic[key] - without[1][key], other[key] - without[0][key]
        if a + b > 1:
            value = math.log((a + 2 * share + 0.01) * (n_other + 1) / ((b + 2 * (1 - share) + 0.01) * (n_toxic + 1)))
            if abs(value) >= 0.5:
                odds[key] = value
    return odds


def windows_of(inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All overlapping windows over a text's inputs, and which of their places hold words."""
    starts = np.arange(0, max(len(inputs) - WINDOW + STEP, 1), STEP)
    places = starts[:, None] + np.arange(WINDOW)
    held = places < len(inputs)
    return inputs[np.minimum(places, len(inputs) - 1)] * held[:, :, None], held


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class ToxicityNetwork:
    """Gated recurrent units in both directions, attention pooling, and a logistic output."""

    def __init__(self, seed: int = 1, toxic_weight: float = 1.0):
        self.toxic_weight = toxic_weight  # how much more a toxic text counts in training than another
        random = np.random.default_rng(seed)
        shapes = {"a": (2 * HIDDEN, ATTENTION), "v": (ATTENTION,), "w": (2 * HIDDEN,), "b": (1,)}
        for side in "fr":  # forward and reverse; update, reset and new-state parts side by side
            shapes |= {side + "x": (INPUTS, 3 * HIDDEN), side + "h": (HIDDEN, 3 * HIDDEN), side + "b": (3 * HIDDEN,)}
        self.weights = {k: (random.standard_normal(s) * 0.4 * (k[-1] != "b")).astype("f4") for k, s in shapes.items()}

    def _read(self, side: str, x: np.ndarray, held: np.ndarray, trace: list | None) -> np.ndarray:
        w, h = self.weights, np.zeros((len(x), HIDDEN), "f4")
        states = np.empty((*x.shape[:2], HIDDEN), "f4")
        projected, all_held = x @ w[side + "x"] + w[side + "b"], held.all(axis=0)
        for t in range(x.shape[1])[::1 if side == "f" else -1]:
            from_x, from_h = projected[:, t], h @ w[side + "h"]
            gates = _sigmoid(from_x[:, :2 * HIDDEN] + from_h[:, :2 * HIDDEN])
            keep, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
            new = np.tanh(from_x[:, 2 * HIDDEN:] + reset * from_h[:, 2 * HIDDEN:])
            on = held[:, t, None]
            if trace is not None:
                trace.append((t, h, keep, reset, new, from_h[:, 2 * HIDDEN:], on))
            after = new + keep * (h - new)
            h = after if all_held[t] else np.where(on, after, h)
            states[:, t] = h
        return states

    def logits(self, x: np.ndarray, held: np.ndarray, trace: dict | None = None) -> np.ndarray:
        """The log odds that each window is toxic."""
        w = self.weights
        sides = {side: [] if trace is not None else None for side in "fr"}
        states = np.concatenate([self._read(side, x, held, sides[side]) for side in "fr"], axis=2)
        mixed = np.tanh(states @ w["a"])
        scores = np.where(held, mixed @ w["v"], -1e9)
        attention = np.exp(scores - scores.max(axis=1, keepdims=True))
        attention /= attention.sum(axis=1, keepdims=True)
        pooled = (attention[:, :, None] * states).sum(axis=1)
        if trace is not None:
            trace.update(sides=sides, states=states, mixed=mixed, attention=attention, pooled=pooled)
        return pooled @ w["w"] + w["b"][0]

    def gradients(self, x: np.ndarray, held: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean cross entropy, by back-propagation through time."""
        w, trace = self.weights, {}
        error = (_sigmoid(self.logits(x, held, trace)) - labels).astype("f4") / len(x)
        error *= np.where(labels > 0, self.toxic_weight, 1).astype("f4")
        states, mixed, attention = trace["states"], trace["mixed"], trace["attention"]
        into_pooled = error[:, None] * w["w"]
        into_attention = (states * into_pooled[:, None]).sum(axis=2)
        into_scores = attention * (into_attention - (attention * into_attention).sum(axis=1, keepdims=True))
        into_mixed = into_scores[:, :, None] * w["v"] * (1 - mixed * mixed)
        into_states = attention[:, :, None] * into_pooled[:, None] + into_mixed @ w["a"].T
        found = {"w": trace["pooled"].T @ error, "b": error.sum(keepdims=True), "v": np.einsum("nt,nta->a", into_scores, mixed),
                 "a": np.einsum("nth,nta->ha", states, into_mixed)}
        for side, part in (("f", into_states[:, :, :HIDDEN]), ("r", into_states[:, :, HIDDEN:])):
            found |= {side + k: np.zeros_like(w[side + k]) for k in "xhb"}
            carried = np.zeros((len(x), HIDDEN), "f4")
            for t, h, keep, reset, new, new_from_h, on in reversed(trace["sides"][side]):
                into_h = carried + part[:, t]
                active = into_h * on
                into_new = active * (1 - keep) * (1 - new * new)
                into_keep = active * (h - new) * keep * (1 - keep)
                into_reset = into_new * new_from_h * reset * (1 - reset)
                into_gates = np.concatenate([into_keep, into_reset, into_new], axis=1)
                from_h = np.concatenate([into_keep, into_reset, into_new * reset], axis=1)
                found[side + "x"] += x[:, t].T @ into_gates
                found[side + "b"] += into_gates.sum(axis=0)
                found[side + "h"] += h.T @ from_h
                carried = active * keep + into_h * ~on + from_h @ w[side + "h"].T
        return found

    def fit(self, x: np.ndarray, held: np.ndarray, labels: np.ndarray, epochs: int, rate: float = 0.01, seed: int = 2) -> None:
        """Adam on shuffled batches, with weights pulled slightly to zero.

        A third of the windows come without the input of whole words, so that letters alone come to tell as well.
        """
        random, step = np.random.default_rng(seed), 0
        first = {k: np.zeros_like(v) for k, v in self.weights.items()}
        second = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for _ in range(epochs):
            for rows in np.array_split(random.permutation(len(x)), max(1, len(x) // 128)):
                step += 1
                seen = x[rows]
                seen[random.random(len(rows)) < 1 / 3, :, 0] = 0
                for k, gradient in self.gradients(seen, held[rows], labels[rows]).items():
                    first[k] = 0.9 * first[k] + 0.1 * gradient
                    second[k] = 0.99 * second[k] + 0.01 * gradient * gradient
                    moved = first[k] / (1 - 0.9 ** step) / (np.sqrt(second[k] / (1 - 0.99 ** step)) + 1e-8)
                    self.weights[k] = (self.weights[k] - rate * moved - 1e-4 * self.weights[k]).astype("f4")

    def worst_windows(self, texts: list[tuple[np.ndarray, np.ndarray]]) -> list[int]:
        """The place of the window with the highest score in each text."""
        ends = np.cumsum([len(held) for _, held in texts])
        x, held = (np.concatenate([text[part] for text in texts]) for part in (0, 1))
        parts = range(0, len(x), BATCH_WINDOWS)
        scores = np.concatenate([self.logits(x[k:k + BATCH_WINDOWS], held[k:k + BATCH_WINDOWS]) for k in parts])
        return [int(part.argmax()) for part in np.split(scores, ends[:-1])]

    def text_scores(self, inputs: list[np.ndarray]) -> np.ndarray:
        """The score of each text: that of its worst window, 0 without words."""
        scores = np.zeros(len(inputs))
        waiting, owners, n_waiting = [], [], 0
        for row, text in enumerate(inputs):
            # A long text is scored in parts, which overlap as its windows do.
            for at in range(0, len(text), BATCH_WINDOWS * STEP):
                windows = windows_of(text[at:at + BATCH_WINDOWS * STEP + STEP])
                waiting.append(windows)
                owners.append(np.full(len(windows[0]), row))
                n_waiting += len(windows[0])
                if n_waiting >= BATCH_WINDOWS:
                    self._score(waiting, owners, scores)
                    waiting, owners, n_waiting = [], [], 0
        if waiting:
            self._score(waiting, owners, scores)
        return scores

    def _score(self, windows: list, owners: list[np.ndarray], scores: np.ndarray) -> None:
        x, held = (np.concatenate(part) for part in zip(*windows, strict=True))
        np.maximum.at(scores, np.concatenate(owners), _sigmoid(self.logits(x, held)).astype(float))


def train(sample: list[tuple[str, int]]) -> tuple[ToxicityNetwork, dict[str, float]]:
    """A network and the log odds it takes its inputs from, for texts with labels 0 and 1."""
    by_fold = [(Counter(), Counter()) for _ in range(FOLDS)]
    sizes = np.zeros((FOLDS, 2), int)
    for k, (text, label) in enumerate(sample):
        keys = {key for word in set(text.split()) for whole, groups in [_keys(word)] for key in (whole, *groups)}
        by_fold[k % FOLDS][label].update(keys)
        sizes[k % FOLDS, label] += 1
    other, toxic = Counter(), Counter()
    for fold in by_fold:
        other.update(fold[0])
        toxic.update(fold[1])
    common = {key for counts in (toxic, other) for key, n in counts.items() if n > 1} | toxic.keys() & other.keys()
    toxic, other = (Counter({key: n for key, n in counts.items() if key in common}) for counts in (toxic, other))
    inputs = [None] * len(sample)
    for fold, counted in enumerate(by_fold):
        n_other, n_toxic = sizes.sum(axis=0) - sizes[fold]
        words = WordInputs(_log_odds(toxic, other, n_toxic, n_other, counted))
        inputs[fold::FOLDS] = [words.of(text) for text, _ in sample[fold::FOLDS]]
    n_other, n_toxic = sizes.sum(axis=0)
    odds = _log_odds(toxic, other, n_toxic, n_other, (Counter(), Counter()))

    network = ToxicityNetwork(toxic_weight=math.sqrt(max(n_other, 1) / max(n_toxic, 1)))
    texts = [(windows_of(text), label) for text, (_, label) in zip(inputs, sample, strict=True) if len(text)]
    windows, labels = [text for text, _ in texts], np.array([label for _, label in texts], "f4")
    if len(set(labels.tolist())) == 2:
        epochs = max(8, min(40, 30_000 // len(texts)))
        worst = [int(np.square(x.clip(0)).sum(axis=(1, 2)).argmax()) for x, _ in windows]
        for is_last in (False, True):
            x, held = (np.stack([text[part][k] for text, k in zip(windows, worst, strict=True)]) for part in (0, 1))
            network.fit(x, held, labels, epochs)
            worst = worst if is_last else network.worst_windows(windows)
    else:  # nothing to tell apart: everything is like the sample
        network.weights = {k: np.zeros_like(v) for k, v in network.weights.items()}
        network.weights["b"][0] = 10.0 if labels.any() else -10.0
    return network, odds


def toxicity_scores(documents: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Each document's ``score`` from 0 to 1, and whether it was ``held_out`` of training.

    ``labels`` has ``doc_id, grade``, with grade 1 for toxic texts and 0 for others.
    """
    texts = documents.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    network, odds = train(labelled_sample(texts, labels, TRAINING_TEXTS))
    shared = documents.sparkSession.sparkContext.broadcast((network, odds))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network, odds = shared.value
        words = WordInputs(odds)
        for batch in batches:
            scores = network.text_scores([words.of(text) for text in batch.column("text").to_pylist()])
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(scores)], names=["doc_id", "held_out", "score"])

    rows = texts.select("doc_id", is_held_out().alias("held_out"), "text")
    return map_in_arrow(rows, score, rows.drop("text").schema.add("score", "double")).withColumnRenamed("doc_id", id_column)
