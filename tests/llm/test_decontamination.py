import hashlib
import random
import re

from transitkit.llm import decontamination as dc


def plain_words(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def brute_force(docs, items, window):
    phrases = []
    for item, text in items:
        w = plain_words(text)
        phrases += [(str(item) if item is not None else "", w[s:s + window]) for s in range(max(1, len(w) - window + 1))] if w else []
    out = []
    for doc, text in docs:
        w = plain_words(text)
        hit, found = set(), set()
        for item, p in phrases:
            for s in range(len(w) - len(p) + 1):
                if w[s:s + len(p)] == p:
                    hit |= set(range(s, s + len(p)))
                    found.add(item)
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        out.append((doc, len(w), len(hit), len(found), digest, bool(hit)))
    return sorted(out, key=repr)


def test_matches_brute_force(spark):
    rng = random.Random(8)
    items = [(i, " ".join(rng.choice(["the", "of", "Été", f"r{rng.randint(0, 30)}"]) for _ in range(rng.randint(0, 12)))) for i in range(12)]
    items += [(3, "odd one"), (None, "nameless item here"), (90, None), (91, "Zebra!")]
    docs = [(i, " ... ".join(rng.choice([t or "" for _, t in items] + ["a filler of the text"]) for _ in range(4)).upper() if i % 5 else None)
            for i in range(40)]
    docs += [(None, "a ZEBRA-crossing"), (7, docs[7][1]), (77, "")]
    got = dc.contamination(spark.createDataFrame([(*d, "x") for d in docs], "doc_id bigint, text string, term string").repartition(3),
                           spark.createDataFrame(items, "item_id bigint, text string"), window=5).collect()
    rows = [(r._id if r._id != -(1 << 63) else None, *r[2:-1]) for r in got]
    assert sorted(rows, key=repr) == brute_force(docs, items, 5)
    assert all(r.n_near >= r.n_items for r in got) and any(r.n_near > r.n_items for r in got)


def plain_matches(docs, phrases, slack):
    """Starts of each phrase from every place of its rarest word, the other words up to ``slack`` places off."""
    texts = {i: plain_words(t) for i, t in docs}
    count = {}
    for w in texts.values():
        for word in w:
            count[word] = count.get(word, 0) + 1
    found = set()
    for item, phrase in phrases:
        first = min(range(len(phrase)), key=lambda k: (count.get(phrase[k], 0), k))
        rank = sorted((count.get(p, 0), k) for k, p in enumerate(phrase))[0][1]
        assert count.get(phrase[first], 0) == count.get(phrase[rank], 0)
        ties = {k for k, p in enumerate(phrase) if count.get(p, 0) == count.get(phrase[first], 0)}
        if len(ties) > 1:
            continue  # any of them may be taken first
        for doc, w in texts.items():
            for place in (i for i, word in enumerate(w) if word == phrase[first]):
                start = place - first
                if start >= 0 and all(p in w[max(0, start + k - (slack if k != first else 0)):start + k + (slack if k != first else 0) + 1]
                                      for k, p in enumerate(phrase)):
                    found.add((doc, item, start, w[start:start + len(phrase)] == phrase))
    return found


def test_proximity_matches_plain_version(spark):
    rng = random.Random(11)
    words = "a b c d e f g h".split()
    docs = [(i, " ".join(rng.choices(words, weights=range(1, 9), k=rng.randint(0, 60)))) for i in range(60)]
    phrases = [(str(i), rng.choices(words, weights=range(1, 9), k=3)) for i in range(30)]
    index = dc.position_index(spark.createDataFrame(docs, "doc_id bigint, text string").repartition(3))
    windows = spark.createDataFrame(phrases, "item string, phrase array<string>")
    for slack in (0, 1, 2):
        expected = plain_matches(docs, phrases, slack)
        items = {m[1] for m in expected}
        got = {(r._id, r["item"], r.start, r.exact) for r in dc.find_passages(index, windows, slack).collect() if r["item"] in items}
        assert len(expected) > 50 and got == expected


def test_proximity_allows_words_to_move(spark):
    docs = spark.createDataFrame([(1, "x alpha big beta gamma"), (2, "alpha beta gamma"), (3, "alpha one two three beta gamma")], "doc_id bigint, text string")
    windows = dc.benchmark_windows(spark.createDataFrame([(1, "alpha beta gamma")], "item_id bigint, text string"))
    index = dc.position_index(docs)
    assert {(r._id, r.exact) for r in dc.find_passages(index, windows).collect()} == {(2, True)}
    assert {(r._id, r.exact) for r in dc.find_passages(index, windows, slack=1).collect()} == {(1, False), (2, True)}


def test_documents_with_clashing_columns_are_dropped_whole(spark):
    rows = [(1, "holds the test phrase", 5, "a"), (1, "holds the test phrase", 6, "b"), (2, None, 7, "c"), (None, "", 8, "d"), (None, "free", 9, "e")]
    docs = spark.createDataFrame(rows, "doc_id int, text string, _id int, _id_of_hit string")
    kept = dc.drop_contaminated(docs, spark.createDataFrame([("x", "Test Phrase")], "item_id string, text string"))
    assert kept.schema == docs.schema
    assert sorted(map(tuple, kept.collect()), key=lambda r: r[2]) == rows[2:]


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id bigint, text string")
    none = spark.createDataFrame([], "item_id bigint, text string")
    assert dc.contamination(docs, none).first().contaminated is False
    assert dc.contamination(docs.limit(0), none).count() == 0


def test_runs_without_python_on_the_executors(spark, capsys):
    docs = spark.createDataFrame([(1, "some text")], "doc_id bigint, text string")
    dc.contamination(docs, spark.createDataFrame([(1, "text")], "item_id bigint, text string")).explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)
