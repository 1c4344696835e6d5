import random

from transitkit.llm.fingerprints import add_fingerprints, fingerprint, likeness, neighbour_counts, within_radius
from transitkit.llm.windows import WordHashes
from pyspark.sql import functions as F


def bits(a, b):
    return (int(a, 16) ^ int(b, 16)).bit_count()


def test_edited_texts_stay_closer_than_others():
    rng = random.Random(1)
    text = lambda: " ".join(f"w{rng.randrange(500)}" for _ in range(300))
    hashes, closer = WordHashes(), 0
    for _ in range(100):
        a, b = text(), text()
        x, y, z = (fingerprint(t.encode(), hashes).hex() for t in (a, a[:len(a) // 2] + b[:len(a) // 2], b))
        closer += bits(x, y) < bits(x, z)
    assert closer >= 95
    assert fingerprint(b" \n", hashes) == bytes(16)


def test_tables_find_all_within_the_radius(spark):
    rng = random.Random(2)
    values = [rng.getrandbits(128) for _ in range(40)]
    for v in values[:40]:
        for n in (1, 4, 8, 9, 12):
            w = v
            for b in rng.sample(range(128), n):
                w ^= 1 << b
            values.append(w)
    prints = [f"{v:032x}" for v in values]
    df = spark.createDataFrame([(p,) for p in prints] + [(None,), (prints[0],)], "fingerprint string")
    queries = df.limit(40)
    got = {(r.query, r.fingerprint, r.distance) for r in within_radius(df, queries, 8).collect()}
    assert got == {(q, p, bits(q, p)) for q in prints[:40] for p in prints if bits(q, p) <= 8}


def test_columns_and_odd_rows(spark):
    df = spark.createDataFrame([(1, None, "A b"), (None, "", "a B")], "doc_id bigint, text string, other string")
    rows = add_fingerprints(df, {"text": "x", "other": "y"}).withColumn("near", likeness(F.col("x"), F.col("x"))).collect()
    assert rows[0].asDict().keys() == {"doc_id", "x", "y", "near"}
    assert rows[0].x == "0" * 32 and rows[0].y == rows[1].y and rows[0].near == 1.0
    assert add_fingerprints(df.limit(0), {"text": "x"}).count() == 0


def test_neighbours_are_counted_with_copies(spark):
    rng = random.Random(6)
    base = [rng.getrandbits(128) for _ in range(5)]
    values = [b ^ (1 << rng.randrange(128)) ^ (1 << rng.randrange(128)) for b in base for _ in range(12)] * 2
    prints = [f"{v:032x}" for v in values]
    df = spark.createDataFrame([(p,) for p in prints], "fingerprint string")
    got = {r.fingerprint: r.n_near for r in neighbour_counts(df, df.limit(30), 3).collect()}
    assert got == {q: sum(bits(q, p) <= 3 for p in prints) for q in set(prints[:30])}
