import random
import re
from itertools import product

import numpy as np

from transitkit.llm import personal_data as pd_

# All addresses and numbers here are made up for the tests.
TEXT = "Call +1 (415) 555-0123 or mail jo.doe@mail.example.com. Server 10.0.0.256 or 10.0.0.25, card 4111 1111 1111 1111."


def plain_spans(text):
    def luhn(d):
        return sum(int(c) if i % 2 == 0 else sum(map(int, str(2 * int(c)))) for i, c in enumerate(reversed(d))) % 10 == 0
    n = lambda s: re.sub("[^0-9]", "", s)
    rules = [(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
             (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
             (r"[0-9]([\x20-]?[0-9])+", lambda s: 12 <= len(n(s)) <= 19 and luhn(n(s))),
             (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 9 <= len(n(s)) <= 15)]
    return sorted(((*m.span(), k) for k, (r, ok) in enumerate(rules) for m in re.finditer(r, text) if ok(m[0])), key=lambda s: (s[0], s[2]))


def test_patterns_by_their_plain_form():
    rng = random.Random(9)
    assert [pd_.KINDS[k] for _, _, k in pd_.pattern_spans(TEXT)] == ["phone", "email", "ip", "card"]
    for text in [TEXT, "", "a@b.c@d.e", "1.2.3.4.5.6.7.8", "+1+1234567890", "é@x.yz a@@b.c", "000300.1.1.1 00012.1.1.1"]:
        assert pd_.pattern_spans(text) == plain_spans(text), text
    for _ in range(3000):
        text = "".join(rng.choice("a1234..@@+ --()é0") for _ in range(rng.randint(1, 60)))
        assert pd_.pattern_spans(text) == plain_spans(text), text


def test_repeats_carry_labels_across_a_document(spark):
    number = lambda i: f"415555{i:04d}"
    rows = [(i, f"order {i * 7919 + 10_000_000} shipped. Call +1{number(i)} now. " + f"Again: +1{number(i)}.") for i in range(300)]
    model = pd_.fit(spark.createDataFrame(rows, "doc_id bigint, text string"))
    text = f"Call +1{number(7)} now. Much later the file has {number(7)} once more, and order 77777777 shipped."
    found = model.more_spans(text, pd_.pattern_spans(text))
    assert [(text[a:b], pd_.KINDS[k]) for a, b, k in found] == [(number(7), "phone")]


def test_repeats_in_other_forms_are_marked():
    model = pd_.SkipChainField()
    marked = "Call +1 (415) 555-0123, card 4111 1111 1111 1111. "
    for repeat, kind in [("415 555 0123", "phone"), ("(415) 555-0123", "phone"), ("415.555.0123", "phone"), ("1 415 555 0123", "phone"), ("555 0123", "phone"),
                         ("0415 5550123", "phone"), ("(415)555-0123", "phone"), ("4111.1111.1111.1111", "card"), ("4111  1111  1111  1111", "card")]:
        for text in [f"{marked}Again {repeat}.", f"First {repeat}, then: {marked}", f"{marked}In 24 {repeat} 3 times, 4th", f"{marked}tel={repeat} 10.0.0.25"]:
            found = model.more_spans(text, pd_.pattern_spans(text))
            assert (repeat, kind) in [(text[a:b], pd_.KINDS[k]) for a, b, k in found], text
    for other in ["415 555 0124", "(415) 555-9123", "12 34 56 78 90 " * 50, "0123"]:
        assert not model.more_spans(marked + other, pd_.pattern_spans(marked + other)), other


def test_weights_count_every_document_in_a_fixed_size(spark):
    docs = spark.range(30_000).selectExpr("id as doc_id", "concat('word', translate(id, '0123456789', 'abcdefghij'), ' ', 10000000 + id) as text")
    model = pd_.fit(docs)
    assert np.isclose(np.exp(model.labels[0]), 30_001 / 30_005)
    after = np.exp(model.weights[:, 0]) * 30_002 - 0.5   # documents per bucket
    assert model.weights.shape == (pd_.BUCKETS, 5)
    assert np.isclose(after[model.weights[:, 0] != 0].sum(), 4 * 30_000)
    twice = pd_.fit(docs.union(docs))
    digits = pd_.looks("x 12345678", 2, 10)[0]
    assert np.isclose(twice.weights[digits][0], np.log(60_000.5 / 60_002), atol=1e-3)  # a word or two may share the bucket


def all_labellings(own, pairs, weight):
    """Marginals by adding up the weight of every labelling."""
    total = np.zeros_like(own)
    for labels in product(range(own.shape[1]), repeat=len(own)):
        w = np.exp(sum(own[i, k] for i, k in enumerate(labels)) + sum(m[labels[i], labels[j]] for (i, j), m in zip(pairs, weight)))
        for i, k in enumerate(labels):
            total[i, k] += w
    return total / total.sum(axis=1, keepdims=True)


def test_marginals_match_all_labellings():
    rng = np.random.default_rng(1)
    chain, loop = [(0, 1), (1, 2), (1, 3), (3, 4)], [(0, 1), (1, 2), (2, 3), (0, 3), (1, 3)]
    for pairs, strength, allowed in ((chain, 2.0, 2e-3), (loop, 0.3, 0.02)):
        own, weight = rng.normal(size=(5, 3)), strength * rng.normal(size=(len(pairs), 3, 3))
        assert np.abs(pd_.marginals(own, np.array(pairs), weight) - all_labellings(own, pairs, weight)).max() < allowed


def test_field_of_a_text_matches_all_labellings(spark):
    docs = spark.createDataFrame([(i, f"Call +1415555{i:04d}, order {i * 7919 + 10_000_000}, again 415 555 {i:04d}.") for i in range(100)], "doc_id bigint, text string")
    model = pd_.fit(docs)
    text = "Call +14155550007, order 77777777, again 415 555 0007."
    spans = pd_.pattern_spans(text)
    nodes = pd_.variables(text, spans)
    parts = model.potentials(text, nodes, {(a, b) for a, b, _ in spans})
    assert len(nodes) == 3 and len(parts[1]) == 3
    assert np.abs(pd_.marginals(*parts) - all_labellings(*parts)).max() < 0.05


def test_report_and_masking(spark):
    rows = [(1, TEXT), (1, TEXT), (None, None), (3, ""), (4, "no data at all"), (5, "9" * 30_000 + " @" * 2000)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id bigint, text string, spans int")
    model = pd_.fit(docs)
    got = sorted((r.doc_id or 0, r.n_email, r.n_ip, r.n_card, r.n_phone) for r in pd_.find_personal_data(docs, model).collect())
    assert got == [(0, 0, 0, 0, 0), (1, 1, 1, 1, 1), (1, 1, 1, 1, 1), (3, 0, 0, 0, 0), (4, 0, 0, 0, 0), (5, 0, 0, 0, 0)]
    texts = [r[0] for r in docs.select(pd_.mask_personal_data(model)).collect()]
    assert texts[0] == "Call [phone] or mail [email]. Server 10.0.0.256 or [ip], card [card]." and texts[2] is None
    assert pd_.find_personal_data(docs.limit(0), pd_.fit(docs.limit(0))).count() == 0
