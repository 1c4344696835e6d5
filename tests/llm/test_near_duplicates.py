import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from transitkit.llm import near_duplicates as nd
from transitkit.llm.rows import NULL_ID
from transitkit.llm.components import connected_components
from transitkit.llm.hamming import signed, table_masks


def plain_fingerprint(text, k=4):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + k]) for i in range(max(1, len(words) - k + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(nodes, linked):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n
    for i, a in enumerate(nodes):
        for b in nodes[i + 1:]:
            if linked(a, b):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {n: find(n) for n in nodes}


def test_fingerprint_by_definition():
    rng = random.Random(5)
    for n in [0, 1, 3, 4, 5, 50, 700]:
        text = " ".join(rng.choice(["The", "été", "fox", "a,", "runs"]) for _ in range(n))
        assert nd.fingerprint(text.encode()) == plain_fingerprint(text)


def test_chunks_of_long_text_add_up(monkeypatch):
    text = " ".join(str(i * i) for i in range(100))
    monkeypatch.setattr(nd, "_CHUNK", 7)
    assert nd.fingerprint(text.encode()) == plain_fingerprint(text)


@pytest.mark.parametrize("radius", [0, 1, 3, 4, 7])
def test_bit_planes_find_every_close_pair(radius):
    rng = np.random.default_rng(radius)
    values = rng.integers(0, 1 << 63, 130, dtype=np.uint64)
    for i in range(1, 130, 2):
        for b in rng.integers(0, 64, rng.integers(0, 9)):
            values[i] = values[i - 1] ^ (np.uint64(1) << np.uint64(b)) if b % 2 else values[i]
    planes = nd.bit_planes(values)
    for distance in (1, 2, 64, 65, 129):
        lanes = np.zeros(192, dtype=bool)
        lanes[:130 - distance] = True
        got = nd._set_bits(nd.within_radius(planes, distance, np.packbits(lanes, bitorder="little").view("<u8"), radius))
        want = [i for i in range(130 - distance) if int(values[i] ^ values[i + distance]).bit_count() <= radius]
        assert got.tolist() == want


def test_tables_share_a_key_within_the_radius():
    rng = random.Random(1)
    for radius, extra in [(4, 2), (4, 3), (3, 1)]:
        masks = table_masks(radius, extra)
        for _ in range(200):
            x = rng.getrandbits(64)
            y = x
            for b in rng.sample(range(64), radius):
                y ^= 1 << b
            assert any(x & m == y & m for m in masks)


def test_links_join_all_close_fingerprints_even_in_split_groups(spark):
    rng = random.Random(2)
    centres = [rng.getrandbits(64) for _ in range(6)]
    values = set(centres)
    for _ in range(300):
        v = rng.choice(centres[:3])
        for b in rng.sample(range(64), rng.randint(0, 6)):
            v ^= 1 << b
        values.add(v)
    values = sorted(signed(v) for v in values)
    nodes = spark.createDataFrame([(v,) for v in values], "node bigint")
    want = components(values, lambda a, b: ((a ^ b) & (1 << 64) - 1).bit_count() <= 4)
    for part in (8192, 10):
        got = {r.node: r.root for r in connected_components(nd.near_links(nodes, 4, part=part)).collect()}
        assert {n: got.get(n, n) for n in values} == want


def test_components_of_a_long_chain_and_a_hub(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(1000, i) for i in range(1001, 1100)] + [(7, 7)]
    df = spark.createDataFrame(edges, "a bigint, b bigint")
    roots = {r.node: r.root for r in connected_components(df).collect()}
    assert {roots[i] for i in range(100, 161)} == {100} and {roots[i] for i in range(1000, 1100)} == {1000}


def test_documents(spark):
    rng = random.Random(3)
    base = [" ".join(rng.choice("abcdefghij") * 2 for _ in range(200)) for _ in range(8)]
    rows = [(i, base[i % 8] if i < 20 else base[i % 8].replace("aa", "xx", 1)) for i in range(40)]
    rows += [(None, None), (50, ""), (51, " \n"), (52, base[0]), (52, base[0]), (53, "one")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").withColumn("fingerprint", F.lit("clash"))
    prints = {(i, t): plain_fingerprint(t) for i, t in rows}
    want = components(sorted(set(prints.values())), lambda a, b: (a ^ b).bit_count() <= 4)
    least = {}
    for (i, _), p in prints.items():
        least[want[p]] = min(least.get(want[p], 1 << 62), NULL_ID if i is None else i)
    got = nd.near_duplicates(docs).collect()
    assert len(got) == len(rows)
    by_id = {r._id: (r.fingerprint, r.component_id) for r in got}
    for (i, _), p in prints.items():
        assert by_id[NULL_ID if i is None else i] == (signed(p), least[want[p]])
    kept = nd.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id if r.doc_id is not None else NULL_ID for r in kept.collect()) == sorted(set(least.values()))


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id bigint, text string")
    assert nd.near_duplicates(empty).count() == 0
    assert nd.drop_near_duplicates(empty).count() == 0
