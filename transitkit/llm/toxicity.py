"""Toxicity scores from a learned lexicon that tolerates misspelling.

The lexicon holds word beginnings that mark toxic documents among labelled
ones.  Its trie is walked by a Levenshtein automaton of each word, so all
entries within an edit or two are found at once.  What a match is worth, exact
or misspelled, is learned too; a misspelling that clean text shares is worth
nothing.  A document's score follows its worst window of words, with matches
inside quotation marks and quoted lines kept apart: quoting abuse is not abuse.
"""

from __future__ import annotations

import math
import re
import uuid
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from transitkit.llm.labelled import held_out, training_sample
from transitkit.llm.rows import kept_in_process, read_documents, text_slices

THRESHOLD = 0.7
#: Documents per label value that the model learns from.
TRAINING_DOCUMENTS = 2500
LEXICON_SIZE = 400
CONTEXT_WORDS = 20

_STEMS = range(3, 11)
#: Words between quotation marks of one line, however many, and lines that start with >.
_QUOTED = re.compile(r'"[^"\n]+"|“[^“”\n]+”|«[^«»\n]+»|„[^„“”\n]+[“”]|^>[^\n]*', re.MULTILINE)
_EDGES = re.compile(r"^\W+|\W+$")


def normal(word: str) -> str:
    """Lower case, without marks at either end."""
    return _EDGES.sub("", word).lower()


def allowed_edits(entry: str) -> int:
    """Edits that an entry of this length may differ by."""
    return 0 if len(entry) < 4 else 1 if len(entry) < 8 else 2


class Trie:
    """Lexicon entries by letter, read by a Levenshtein automaton.

    The automaton is that of all entries at once.  A state is the set of trie
    nodes that the letters so far can stand for, each with its least number of
    edits; the states and steps that words need are worked out on first use."""

    def __init__(self, entries: list[str]):
        self.children, self.entry, self.edits = [{}], [None], [0]
        for entry in entries:
            node = 0
            for c in [*entry, None]:
                self.edits[node] = max(self.edits[node], allowed_edits(entry))  # at most, of all entries below
                if c is None:
                    self.entry[node] = entry
                    break
                if c not in self.children[node]:
                    self.children[node][c] = len(self.children)
                    self.children.append({})
                    self.entry.append(None)
                    self.edits.append(0)
                node = self.children[node][c]
        self.numbers: dict[frozenset, int] = {}
        self.states, self.steps, self.accepts = [], [], []
        self.dead = self._state({})
        self.start = self._state({0: 0})

    def _state(self, nodes: dict[int, int]) -> int:
        """The number of a state, with the nodes reached by letters left out."""
        stack = list(nodes.items())
        while stack:
            node, e = stack.pop()
            for child in self.children[node].values():
                if e + 1 <= self.edits[child] and nodes.get(child, 9) > e + 1:
                    nodes[child] = e + 1
                    stack.append((child, e + 1))
        key = frozenset(nodes.items())
        if key not in self.numbers:
            self.numbers[key] = len(self.states)
            self.states.append(nodes)
            self.steps.append({})
            self.accepts.append([(self.entry[n], e) for n, e in nodes.items() if self.entry[n] and e <= allowed_edits(self.entry[n])])
        return self.numbers[key]

    def _step(self, state: int, letter: str) -> int:
        reached: dict[int, int] = {}
        for node, e in self.states[state].items():
            if e < self.edits[node] and reached.get(node, 9) > e + 1:
                reached[node] = e + 1                      # a letter too many
            for c, child in self.children[node].items():
                cost = e + (c != letter)                   # the letter, or another for it
                if cost <= self.edits[child] and reached.get(child, 9) > cost:
                    reached[child] = cost
        self.steps[state][letter] = found = self._state(reached)
        return found

    def matches(self, word: str) -> list[tuple[str, int]]:
        """(entry, edits) of the entries that begin ``word`` but for few edits."""
        state, steps, found = self.start, self.steps, None
        for letter in word:
            state = steps[state].get(letter)
            if state is None:
                return self._first_time(word)
            if not state:
                break
            if self.accepts[state]:
                found = found or {}
                for entry, edits in self.accepts[state]:
                    found[entry] = min(edits, found.get(entry, 9))
        return list(found.items()) if found else []

    def _first_time(self, word: str) -> list[tuple[str, int]]:
        if len(self.states) > 20_000:                     # begin again rather than grow on
            self.numbers, self.states, self.steps, self.accepts = {}, [], [], []
            self.dead, self.start = self._state({}), self._state({0: 0})
        state = self.start
        for letter in word:
            state = self.steps[state][letter] if letter in self.steps[state] else self._step(state, letter)
        return self.matches(word)


@dataclass
class ToxicityModel:
    """``weights`` by (entry, edits); ``coefficients`` for the bias, the worst
    window's plain matches, its quoted ones and all plain matches."""
    weights: dict[tuple[str, int], float]
    coefficients: list[float] = field(default_factory=lambda: [-3.0, 1.5, 0.2, 0.5])
    name: str = field(default_factory=lambda: uuid.uuid4().hex)

    def matcher(self) -> Matcher:
        """The model's matcher, kept for later tasks of the process."""
        return kept_in_process(f"toxicity {self.name}", lambda: Matcher(self))


class Matcher(dict):
    """What each word, as written, is worth; remembered for up to ``limit`` words."""

    limit = 100_000

    def __init__(self, model: ToxicityModel):
        super().__init__()
        self.model = model
        self.trie = Trie(sorted({entry for entry, _ in model.weights}))

    def __missing__(self, word: str) -> float:
        worth = max((self.model.weights.get(m, 0.0) for m in self.trie.matches(normal(word))), default=0.0)
        if len(self) >= self.limit:
            self.clear()
        self[word] = worth
        return worth

    def features(self, text: str) -> tuple[float, float, float]:
        """Worst window of plain matches, of quoted ones, and all plain matches."""
        words = text.split()
        worth = list(map(self.__getitem__, words))
        if not any(worth):
            return 0.0, 0.0, 0.0
        worth = np.array(worth)
        inside = np.zeros(len(words), dtype=bool)
        spans = [m.span() for m in _QUOTED.finditer(text)]
        if spans:
            starts = np.array([m.start() for m in re.finditer(r"\S+", text)])
            if len(starts) == len(words):
                for a, b in spans:
                    inside[np.searchsorted(starts, a):np.searchsorted(starts, b)] = True
        sums = []
        for part in (np.where(inside, 0, worth), np.where(inside, worth, 0)):
            total = np.append(0, np.cumsum(part))
            width = min(CONTEXT_WORDS, len(words))
            sums.append(float((total[width:] - total[:-width]).max()))
        return math.log1p(sums[0]), math.log1p(sums[1]), math.log1p(float(worth[~inside].sum()))

    def score(self, text: str) -> float:
        bias, *rest = self.model.coefficients
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, bias + sum(c * x for c, x in zip(rest, self.features(text)))))))


def _own_words(text: str) -> set[str]:
    """The words that a text does not quote."""
    return set(_QUOTED.sub(" ", text).split())


def _stem_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many documents of each label a word beginning occurs."""
    for batch in batches:
        for part in text_slices(batch, 2 << 20):
            counts: Counter = Counter()
            for text, label in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                words = {normal(w) for w in _own_words(text)}
                counts.update((stem, label) for stem in {w[:n] for w in words for n in _STEMS if len(w) >= n})
            keys, n = list(counts), list(counts.values())
            yield pa.RecordBatch.from_arrays([pa.array([k[0] for k in keys], pa.string()), pa.array([k[1] for k in keys], pa.int32()),
                                              pa.array(n, pa.int64())], names=["stem", "label", "n"])


def _log_ratio(toxic: float, clean: float, n_toxic: int, n_clean: int) -> float:
    return math.log((toxic + 0.5) / (n_toxic + 1)) - math.log((clean + 0.5) / (n_clean + 1))


def _entries(stems: list[tuple[str, int]]) -> list[str]:
    """Of stems that go on into one another, the longest that is hardly rarer."""
    count = dict(stems)
    longer = {}
    for stem in sorted(count, key=len):
        shorter = next((stem[:n] for n in range(len(stem) - 1, 2, -1) if stem[:n] in count), None)
        if shorter is not None and count[stem] >= 0.9 * count[shorter]:
            longer[shorter] = stem
    kept: list[str] = []
    for stem in sorted(set(count) - set(longer), key=lambda s: (len(s), s)):
        if not any(stem.startswith(k) for k in kept):
            kept.append(stem)
    return kept


def fit(sample: DataFrame, lexicon_size: int = LEXICON_SIZE) -> ToxicityModel:
    """Learn lexicon, match weights and score from ``text, label`` rows.

    The driver sees the best stems, and three numbers and the matched entries
    of each document of the sample, which is bounded.  Without toxic examples
    the model finds nothing."""
    n = {r.label: r["count"] for r in sample.groupBy("label").count().collect()}
    n_toxic, n_clean = n.get(1, 0), n.get(0, 0)
    if not n_toxic:
        return ToxicityModel({})
    counts = sample.select("text", "label").mapInArrow(_stem_counts, "stem string, label int, n bigint").groupBy("stem").agg(
        F.sum(F.when(F.col("label") == 1, F.col("n")).otherwise(0)).alias("toxic"), F.sum(F.when(F.col("label") == 0, F.col("n")).otherwise(0)).alias("clean"))
    least = max(3, 0.01 * n_toxic)
    ratio = (F.col("toxic") + 0.5) / (n_toxic + 1) / ((F.col("clean") + 0.5) / (n_clean + 1))
    best = counts.where((F.col("toxic") >= least) & (ratio >= 12)).orderBy(F.desc("toxic"), "stem").limit(lexicon_size).collect()
    trie = Trie(_entries([(r.stem, r.toxic) for r in best]))

    def matched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, list] = {}
        for batch in batches:
            found, labels = [], batch.column(1)
            for text in batch.column(0).to_pylist():
                all_of: set = set()
                for w in _own_words(text):
                    if w not in known:
                        known[w] = trie.matches(normal(w))
                    all_of.update(known[w])
                found.append([f"{entry}\t{edits}" for entry, edits in all_of])
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.list_(pa.string())), labels], names=["found", "label"])

    matches = sample.select("text", "label").mapInArrow(matched, "found array<string>, label int")
    seen = {}
    for r in matches.select(F.explode("found").alias("match"), "label").groupBy("match").agg(
            F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean")).collect():
        entry, edits = r.match.rsplit("\t", 1)
        seen[entry, int(edits)] = _log_ratio(r.toxic, r.clean, n_toxic, n_clean)
    weights = {match: worth for match, worth in seen.items() if worth > math.log(8)}
    for (entry, edits), worth in list(weights.items()):
        for more in range(1, allowed_edits(entry) + 1) if edits == 0 else ():
            if (entry, more) not in seen:                  # a misspelling that no text of the sample has
                weights[entry, more] = worth * 0.8 ** more
    model = ToxicityModel(weights)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = Matcher(model)
        for batch in batches:
            rows = [matcher.features(t) for t in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.float64()) for c in zip(*rows)] + [batch.column(1)], names=["a", "b", "c", "label"])

    rows = np.array([tuple(r) for r in sample.select("text", "label").mapInArrow(features, "a double, b double, c double, label int").collect()])
    model.coefficients = _logistic(rows[:, :3], rows[:, 3], model.coefficients)
    return model


def _logistic(x: np.ndarray, y: np.ndarray, start: list[float], pull: float = 1e-2) -> list[float]:
    """Logistic regression with balanced classes, held near ``start`` where
    the data do not say otherwise."""
    x = np.column_stack([np.ones(len(x)), x])
    begin = np.array(start)
    w = begin.copy()
    share = np.where(y == 1, 0.5 / max(1, (y == 1).sum()), 0.5 / max(1, (y == 0).sum()))
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (share * (p - y)) + pull * (w - begin)
        curve = (x * (share * p * (1 - p))[:, None]).T @ x + pull * np.eye(len(w))
        step = np.linalg.solve(curve, slope)
        w -= step
        if np.abs(step).max() < 1e-6:
            break
    return w.tolist()


def toxicity_score(model: ToxicityModel) -> Column:
    """The score, 0 to 1, of the column ``text``; NULL and empty texts score
    like any text without matches."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        matcher = model.matcher()
        return pd.Series([matcher.score(t) for t in texts], dtype="float64")
    return score(F.coalesce("text", F.lit("")))


def toxicity_model(spark: SparkSession, folder: str, per_value: int = TRAINING_DOCUMENTS) -> ToxicityModel:
    """Fitted on up to ``per_value`` labelled documents of each kind in ``folder``."""
    labels = spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet")
    return fit(training_sample(read_documents(spark, folder), labels, "toxic", per_value))


def score_documents(docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD) -> DataFrame:
    """``doc_id, held_out, score, predicted`` per row of ``docs``; ``predicted``
    is 1 from ``threshold`` on.  Rows delivered twice come back twice, and a
    NULL id stays NULL and is not held out."""
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), toxicity_score(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labels."""
    return score_documents(read_documents(spark, folder), toxicity_model(spark, folder))


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` without the rows that score ``threshold`` or more.

    All columns are kept.  NULL and empty texts hold no matches and stay; rows
    delivered twice stay or go together."""
    return docs.where(toxicity_score(model) < threshold)
