import random
import re

import pytest

from transitkit.llm import mixing

COLUMNS = "doc_id bigint, source string, text string"


def plain_targets(sizes, weights, share, most):
    """Shares by weight; whoever is above the limit is fixed there, and the rest share again."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, rest, total = {}, set(sizes), share * sum(sizes.values())
    while rest:
        unit = total / sum(weight[s] for s in rest)
        above = {s for s in rest if unit * weight[s] > most * sizes[s]}
        if not above:
            return target | {s: unit * weight[s] for s in rest}
        target |= {s: most * sizes[s] for s in above}
        total -= sum(most * sizes[s] for s in above)
        rest -= above
    return target


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_targets_match_repeated_sharing(spark, seed):
    rng = random.Random(seed)
    rows = [(rng.choice(["b", "a", None, "", "Z", "é", "c"]), rng.choice([0, 1, 5, 400])) for _ in range(40)]
    sizes = {}
    for source, size in rows:
        sizes[source] = sizes.get(source, 0) + size
    for share in (0.3, 1.5, 2):
        got = mixing.source_targets(spark.createDataFrame(rows, "source string, size bigint"), share=share)
        assert {r.source: r.target for r in got.collect()} == pytest.approx(plain_targets(sizes, (5, 2, 1), share, 2))


def documents(rng, count):
    sources = ["web"] * 5 + ["books", "code", None]
    return [(i, rng.choice(sources), " ".join("w" * rng.randint(1, 3) for _ in range(int(rng.paretovariate(1)) % 500))) for i in range(count)]


def test_words_taken_come_near_the_targets(spark):
    rows = documents(random.Random(5), 900) + [(900, "web", None), (901, "empty", ""), (902, "web", "\t\x1c one word\n")]
    df = spark.createDataFrame(rows, COLUMNS)
    sized = df.select("doc_id", "source", mixing.word_count(df.text).alias("size"))
    got = mixing.draw_copies(sized).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: r.size for r in got} == {i: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, _, t in rows}
    for source in {r.source for r in got}:
        mine = [r for r in got if r.source == source]
        assert {r.source_size for r in mine} == {sum(r.size for r in mine)}
        assert abs(sum(r.copies * r.size for r in mine) - mine[0].target) <= max(r.size for r in mine)
        rate = mine[0].target / max(1, mine[0].source_size)
        assert {r.copies for r in mine} <= {int(rate), int(rate) + 1} and max(r.copies for r in mine) <= 2
    again = mixing.draw_copies(sized.repartition(7)).collect()
    assert sorted(got, key=str) == sorted(again, key=str)


def test_mix_repeats_whole_rows(spark):
    rows = [(*r, "kept", 7) for r in documents(random.Random(6), 60)]
    df = spark.createDataFrame(rows + rows[:5], COLUMNS + ", copies string, size int")
    mix = mixing.mix_documents(df)
    assert mix.schema == df.schema
    taken = [tuple(r) for r in mix.collect()]
    assert set(taken) <= set(rows)
    assert max(taken.count(r) for r in rows[5:]) <= 2


def test_empty_table_and_impossible_shares(spark):
    empty = spark.createDataFrame([], COLUMNS)
    assert mixing.mix_documents(empty).count() == 0
    with pytest.raises(ValueError):
        mixing.mix_documents(empty, share=3)


def test_runs_without_python_on_the_executors(spark, capsys):
    mixing.mix_documents(spark.createDataFrame([(1, "a", "some text")], COLUMNS)).explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)
