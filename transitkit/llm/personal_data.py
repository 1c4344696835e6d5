"""Personal data in text: exact patterns, completed by a skip-chain CRF.

Patterns find e-mail and IP addresses, card and phone numbers that are written
out in full.  Other tokens with an @ or many digits may be the same things
written otherwise.  They and the pattern matches are the variables of a
conditional random field.  Neighbours are linked, and so are items of equal core
wherever they stand: a number that a pattern marks once is linked to its other
places, with or without the country code and however it is spaced.  Loopy message
passing weighs these links against each item's own look.

All weights are counts over the whole corpus, labelled by the patterns; there, a
repeat has the label of the number it repeats.  Features are hashed into a fixed
number of buckets, so the weights have a fixed size however large the corpus is.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from transitkit.llm.rows import read_documents

KINDS = ("email", "ip", "card", "phone")
#: Least marginal probability of a span that the patterns do not find.
CERTAINTY = 0.9
#: Buckets for features: with five labels, the weights are five times as many numbers.
BUCKETS = 1 << 16
#: Pairs of equal core taken to differ and to agree before any are counted.
_PRIOR_PAIRS = (1.0, 400.0)

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_TOKEN = re.compile(r"[^\s,;:<>\"']+")
#: Digits with marks but no blanks between them; an opening bracket counts if it closes after the first digits.
_NUMBER = re.compile(r"(?<![\w@])(?:\((?=[0-9]++\)))?+[0-9]++(?:[().-]{1,3}+[0-9]++)*+(?![\w@])")
_GAP = re.compile(r"[().-]*[ \xa0]{1,3}[().-]*(?:[ \xa0]\(?)?")
_SIGNS = re.compile("[0-9@]")
_NOT_DIGIT = re.compile("[^0-9]")


def luhn(digits: str) -> bool:
    """Whether the last digit checks the others, as on payment cards."""
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    at = 0
    for m in _DOMAIN.finditer(text):
        start = m.start()
        while start > at and text[start - 1] in _LOCAL:
            start -= 1
        if start < m.start():
            yield start, m.end()
            at = m.end()


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, end, kind number) by start, then kind: leftmost matches of each
    kind that do not overlap, less those that fail the kind's check."""
    if not _SIGNS.search(text):
        return []
    found = [(a, b, 0) for a, b in _emails(text)] if "@" in text else []
    found += [(*m.span(), 1) for m in _IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) <= 255 for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 12:
            digits = _NOT_DIGIT.sub("", m[0])
            if 12 <= len(digits) <= 19 and luhn(digits):
                found.append((*m.span(), 2))
    if "+" in text:
        found += [(*m.span(), 3) for m in _PHONE.finditer(text) if 9 <= len(_NOT_DIGIT.sub("", m[0])) <= 15]
    return sorted(found, key=lambda s: (s[0], s[2]))


def _free(taken: list[tuple[int, int, int]], found: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Those of ``found`` that overlap nothing in ``taken``."""
    if not taken:
        return found
    spans = np.array(sorted(taken))
    reach = np.maximum.accumulate(spans[:, 1])
    before = np.searchsorted(spans[:, 0], [b for _, b in found])  # spans that start before the item ends
    return [(a, b) for (a, b), n in zip(found, before) if not n or reach[n - 1] <= a]


def _numbers(text: str, spans: list[tuple[int, int, int]]) -> list[tuple[int, int, int, str]]:
    """(start, end, label, core) of numbers outside ``spans``, blanks between
    their digits or not: repeats of marked card and phone numbers with those
    numbers' label and core, others of seven digits and up with label 0.  A
    repeat has at least the last seven digits of the marked one."""
    marked: dict[str, tuple[int, str]] = {}
    for a, b, kind in spans:
        if KINDS[kind] in ("card", "phone"):
            digits = _NOT_DIGIT.sub("", text[a:b])
            for k in range(len(digits) - 6):
                marked.setdefault(digits[k:], (kind + 1, core(digits)))
    parts = [(a, b, _NOT_DIGIT.sub("", text[a:b])) for a, b in _free(spans, [m.span() for m in _NUMBER.finditer(text)])]
    found: list[tuple[int, int, int, str]] = []
    rest: list[tuple[int, int, str]] = []
    i = 0
    while i < len(parts):
        joined, repeated, last = "", None, i
        for k in range(i, len(parts)):
            joined += parts[k][2]
            if len(joined) > 21 or k > i and not _GAP.fullmatch(text, parts[k - 1][1], parts[k][0]):  # 19 digits and two leading zeros
                break
            if known := marked.get(joined) or marked.get(joined.lstrip("0")):
                repeated, last = known, k
        if repeated:
            found.append((parts[i][0], parts[last][1], *repeated))
        else:
            rest.append(parts[i])
        i = last + 1
    run: list[tuple[int, int, str]] = []
    for part in [*rest, None]:
        if run and (part is None or max(len(run[-1][2]), len(part[2])) >= 7 or not _GAP.fullmatch(text, run[-1][1], part[0])):
            n = sum(len(digits) for _, _, digits in run)
            if n >= 7 and (n <= 19 or len(run) == 1):  # longer rows of short numbers are no card or phone number
                found.append((run[0][0], run[-1][1], 0, core(text[run[0][0]:run[-1][1]])))
            run = []
        if part:
            run.append(part)
    return found


def variables(text: str, spans: list[tuple[int, int, int]]) -> list[tuple[int, int, int, str]]:
    """The field's variables by start, as (start, end, label, core): pattern
    spans and repeats of marked numbers with their label, 1 and up, and further
    numbers of seven digits and tokens with an @ or seven digits, with 0."""
    if not _SIGNS.search(text):
        return []
    numbers = _numbers(text, spans)
    words = [m.span() for m in _TOKEN.finditer(text) if "@" in m[0] or len(_NOT_DIGIT.sub("", m[0])) >= 7]
    free = _free(spans + [n[:3] for n in numbers], words)
    return sorted([(a, b, kind + 1, core(text[a:b])) for a, b, kind in spans] + numbers + [(a, b, 0, core(text[a:b])) for a, b in free])


def core(word: str) -> str:
    """What equal items share however they are written: the last nine digits
    of a number, else the lower-case word."""
    digits = _NOT_DIGIT.sub("", word)
    return digits[-9:] if len(digits) >= 7 and "@" not in word else word.lower().strip(".()[]")


def looks(text: str, start: int, end: int) -> list[int]:
    """Buckets of an item's features: length in digits, marks inside, letters
    or none, and the word before.  The marks that the patterns insist on, such as
    a leading +, are left out."""
    word = text[start:end].lstrip("+(")
    before = text[max(0, start - 30):start].split()
    features = (f"digits {min(20, len(_NOT_DIGIT.sub('', word)))}", "marks " + "".join(sorted(set(re.sub("[0-9A-Za-z]", "", word)))[:4]),
                "letters" if re.search("[A-Za-z]", word) else "no letters",
                "after " + (before[-1].strip(".,:;()").lower()[:20] if before else ""))
    return [crc32(f.encode()) % BUCKETS for f in features]


def _links(nodes: list[tuple[int, int, int, str]]) -> tuple[list, list]:
    """Pairs of neighbours, and of each item and the next of equal core."""
    last: dict[str, int] = {}
    same = []
    for i, (*_, key) in enumerate(nodes):
        if key in last:
            same.append((last[key], i))
        last[key] = i
    return [(i, i + 1) for i in range(len(nodes) - 1)], same


@dataclass
class SkipChainField:
    """Log weights: of labels, of features (a row per bucket) by label, of
    neighbouring labels, and of equal labels on items of equal core."""
    labels: np.ndarray = field(default_factory=lambda: np.log(np.full(5, 0.2)))
    weights: np.ndarray = field(default_factory=lambda: np.zeros((BUCKETS, 5)))
    neighbours: np.ndarray = field(default_factory=lambda: np.zeros((5, 5)))
    agreement: float = float(np.log(_PRIOR_PAIRS[1] / _PRIOR_PAIRS[0]))

    def potentials(self, text: str, nodes: list[tuple[int, int, int, str]], given: set[tuple[int, int]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each item's own log weights by label, the linked pairs, and their log
        weights by both labels.  The items of ``given`` have their label for sure.
        An item's features say much the same thing, so their mean counts."""
        own = np.tile(self.labels, (len(nodes), 1))
        for i, (a, b, label, _) in enumerate(nodes):
            if (a, b) in given:
                own[i] = np.where(np.arange(5) == label, 0.0, -50.0)
            else:
                own[i] += self.weights[looks(text, a, b)].mean(axis=0)
        near, same = _links(nodes)
        pairs = np.array(near + same, dtype=np.int64).reshape(-1, 2)
        return own, pairs, np.concatenate([np.tile(self.neighbours, (len(near), 1, 1)), np.tile(self.agreement * np.eye(5), (len(same), 1, 1))])

    def more_spans(self, text: str, spans: list[tuple[int, int, int]], certainty: float = CERTAINTY) -> list[tuple[int, int, int]]:
        """Spans beyond ``spans`` whose marginal reaches ``certainty``."""
        nodes = variables(text, spans)
        given = {(a, b) for a, b, _ in spans}
        if all((a, b) in given for a, b, *_ in nodes):
            return []
        chance = marginals(*self.potentials(text, nodes, given))
        return [(a, b, int(k) - 1) for (a, b, *_), k, p in zip(nodes, chance.argmax(axis=1), chance.max(axis=1))
                if (a, b) not in given and k and p >= certainty]


def marginals(own: np.ndarray, pairs: np.ndarray, weight: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Each variable's probability by label, from messages along the pairs in
    both directions; exact where the pairs form no loop."""
    source, target = np.concatenate([pairs[:, 0], pairs[:, 1]]), np.concatenate([pairs[:, 1], pairs[:, 0]])
    weight = np.concatenate([weight, weight.transpose(0, 2, 1)])
    back = np.roll(np.arange(len(source)), len(pairs))
    messages = np.zeros((len(source), own.shape[1]))
    for _ in range(rounds):
        belief = own.copy()
        np.add.at(belief, target, messages)
        sent = np.logaddexp.reduce((belief[source] - messages[back])[:, :, None] + weight, axis=1)
        sent -= np.logaddexp.reduce(sent, axis=1, keepdims=True)
        moved = np.abs(sent - messages).max(initial=0)
        messages = 0.5 * messages + 0.5 * sent
        if moved < 1e-3:
            break
    belief = own.copy()
    np.add.at(belief, target, messages)
    return np.exp(belief - np.logaddexp.reduce(belief, axis=1, keepdims=True))


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts: Counter = Counter()
        for text in batch.column(0).to_pylist():
            nodes = variables(text, pattern_spans(text))
            for a, b, label, _ in nodes:
                counts["label", label, 0] += 1
                counts.update(("look", label, bucket) for bucket in looks(text, a, b))
            near, same = _links(nodes)
            counts.update(("near", nodes[i][2], nodes[j][2]) for i, j in near)
            counts.update(("same", int(nodes[i][2] == nodes[j][2]), 0) for i, j in same)
        yield pa.RecordBatch.from_arrays(
            [pa.array([k[0] for k in counts], pa.string()), pa.array([k[1] for k in counts], pa.int32()),
             pa.array([k[2] for k in counts], pa.int32()), pa.array(list(counts.values()), pa.int64())], names=["part", "a", "b", "n"])


def fit(docs: DataFrame) -> SkipChainField:
    """Count the field's weights on all documents.  The driver gets at most one
    row per bucket and label, and a few more."""
    counts = docs.where(F.col("text").rlike("[0-9@]")).select("text") \
        .mapInArrow(_counts, "part string, a int, b int, n bigint") \
        .groupBy("part", "a", "b").agg(F.sum("n").alias("n")).toArrow().to_pandas()
    part = dict(iter(counts.groupby("part")))
    none = counts.iloc[:0]
    labels, near, same = np.ones(5), np.ones((5, 5)), np.array(_PRIOR_PAIRS)
    for total, rows in ((labels, part.get("label", none)), (same, part.get("same", none))):
        total[rows["a"]] += rows["n"]
    rows = part.get("near", none)
    near[rows["a"], rows["b"]] += rows["n"]
    joint = near / near.sum()
    rows = part.get("look", none)
    by_look = np.zeros((BUCKETS, 5))
    by_look[rows["b"], rows["a"]] += rows["n"]
    seen = by_look.any(axis=1, keepdims=True)
    weights = np.where(seen, np.log((by_look + 0.5) / (labels + 1)), 0.0)
    return SkipChainField(np.log(labels / labels.sum()), weights, np.log(joint / np.outer(joint.sum(axis=1), joint.sum(axis=0))), float(np.log(same[1] / same[0])))


def _listed(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, end, kind in spans)


def find_personal_data(docs: DataFrame, model: SkipChainField) -> DataFrame:
    """``doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans`` per row of ``docs``.

    Counts and digest are of the pattern spans, ``spans`` lists those and the
    field's, as kind:start:end in characters.  NULL and empty texts have none.
    Rows delivered twice come back twice; other columns are ignored."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, digests, listed = [], [], []
            for text in batch.column(1).to_pylist():
                spans = pattern_spans(text)
                number = Counter(kind for _, _, kind in spans)
                counts.append([number[k] for k in range(4)])
                digests.append(hashlib.sha256(_listed(spans).encode()).hexdigest())
                listed.append(_listed(sorted(spans + model.more_spans(text, spans), key=lambda s: (s[0], s[2]))))
            yield pa.RecordBatch.from_arrays([batch.column(0), *[pa.array(c, pa.int64()) for c in zip(*counts)], pa.array(digests), pa.array(listed)],
                                             names=["doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans"])
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInArrow(run, "doc_id bigint, n_email bigint, n_ip bigint, n_card bigint, n_phone bigint, base_sha256 string, spans string")


def masked(text: str, spans: list[tuple[int, int, int]]) -> str:
    """``text`` with each span, or run of overlapping ones, replaced by its kind in brackets."""
    parts, at = [], 0
    for start, end, kind in sorted(spans):
        if start >= at:
            parts += [text[at:start], f"[{KINDS[kind]}]"]
        at = max(at, end)
    return "".join(parts) + text[at:]


def mask_personal_data(model: SkipChainField) -> Column:
    """The column ``text`` with personal data masked; NULL stays NULL."""
    @F.pandas_udf("string")
    def mask(texts: pd.Series) -> pd.Series:
        out = []
        for text in texts:
            spans = pattern_spans(text) if text else []
            out.append(masked(text, spans + model.more_spans(text, spans)) if text else text)
        return pd.Series(out, dtype="object")
    return mask("text")


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document, with weights counted on all of them."""
    docs = read_documents(spark, folder)
    return find_personal_data(docs, fit(docs))
