import hashlib
import random

import pytest

from transitkit.llm.conversation_prefixes import prefix_trie

COLUMNS = "conv_id bigint, turn bigint, role string, text string"


def plain_trie(conversations):
    """Every opening of every conversation, counted one by one."""
    members = {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    children = {p: [c for c in members if len(c) == len(p) + 1 and c[:len(p)] == p] for p in members}

    def total(path, value):
        return value(path) + sum(total(c, value) for c in children[path])

    return sorted((min(ids), len(p), min(members[p[:-1]]) if p else None, len(ids), len(children[p]),
                   total(p, lambda q: not children[q]),
                   total(p, lambda q: (len(members[q]) - 1) * len(q[-1][1].encode()) if q else 0),
                   hashlib.sha256(",".join(str(i) for i in sorted(ids) if len(conversations[i]) == len(p)).encode()).hexdigest())
                  for p, ids in members.items())


def invented(rng, count):
    """Short conversations made up for the test; many begin alike."""
    turns = [("user", "Hi."), ("user", "é?"), ("assistant", ""), ("", "Hi.")]
    return {i * 3: [rng.choice(turns[:rng.randint(1, 4)]) for _ in range(rng.randint(0, 6))] for i in range(count)}


def table(spark, conversations, parts=4):
    rows = [(c, t, r or None, x or None, "x") for c, turns in conversations.items() for t, (r, x) in enumerate(turns)]
    return spark.createDataFrame(rows, COLUMNS + ", path string").repartition(parts), \
        spark.createDataFrame([(c,) for c in conversations] * 2, "conv_id int")


@pytest.mark.parametrize("block", [50_000, 1, 3])
def test_matches_plain_version(spark, block):
    for seed in range(2):
        conversations = invented(random.Random(seed), 150)
        assert sorted(map(tuple, prefix_trie(*table(spark, conversations), block).collect())) == plain_trie(conversations)


@pytest.mark.parametrize("conversations", [
    {}, {4: []}, {4: [], 2: []}, {7: [("user", "One.")]}, {1: [("user", "a")] * 3, 2: [("user", "a")] * 5, 3: [("user", "a")] * 5}])
def test_few_conversations(spark, conversations):
    for block in (50_000, 1):
        assert sorted(map(tuple, prefix_trie(*table(spark, conversations), block).collect())) == plain_trie(conversations)


def test_null_ids_and_turns(spark):
    rows = [(None, 1, "user", "a"), (1, None, "user", "a"), (1, 0, "user", "b"), (1, 0, "user", "b")]
    df = spark.createDataFrame(rows, COLUMNS)
    got = prefix_trie(df, df).collect()
    assert sorted((r.depth, r.n_convs, r.conv_id) for r in got) == [(0, 2, 1), (1, 2, 1), (2, 1, 1), (3, 1, 1)]
