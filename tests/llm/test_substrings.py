import hashlib
import random

import pytest

from transitkit.llm.substrings import remove_repeats


def brute_force(rows, window):
    """Every window compared with every earlier one."""
    docs = sorted({(i if i is not None else -(1 << 63), t or "") for i, t in rows}, key=lambda r: r[0])
    seen, gone = set(), {}
    for doc_id, text in docs:
        words = text.encode().split()
        mark = [False] * len(words)
        for s in range(len(words) - window + 1):
            w = tuple(words[s:s + window])
            if w in seen:
                mark[s:s + window] = [True] * window
            seen.add(w)
        gone[doc_id, text] = mark
    out = []
    for i, t in rows:
        t = t or ""
        mark = gone[i if i is not None else -(1 << 63), t]
        kept = [w for w, m in zip(t.encode().split(), mark) if not m]
        out.append((i, len(mark), sum(mark), hashlib.sha256(b" ".join(kept)).hexdigest()))
    return sorted(out, key=repr)


def check(spark, rows, window, parts=3):
    df = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(parts)
    got = [tuple(r) for r in remove_repeats(df, window).drop("kept_text").collect()]
    assert sorted(got, key=repr) == brute_force(rows, window)


@pytest.mark.parametrize("window", [2, 5, 8, 20])
def test_matches_brute_force(spark, window):
    rng = random.Random(window)
    passages = [" ".join(rng.choice("abcdefgh") for _ in range(rng.randint(1, 40))) for _ in range(12)]
    rows = [(i, "\n".join(rng.choice(passages) for _ in range(rng.randint(0, 6)))) for i in range(60)]
    check(spark, rows, window)


def test_odd_rows(spark):
    text = " ".join(f"w{i}" for i in range(30))
    rows = [(None, text), (3, None), (4, ""), (5, text), (5, text), (6, "x " * 500), (7, f"é {text}\x1c")]
    check(spark, rows, 20)


def test_empty_table_and_clashing_columns(spark):
    empty = spark.createDataFrame([], "doc_id bigint, text string")
    assert remove_repeats(empty).count() == 0
    odd = spark.createDataFrame([(1, "a b", 9, "s")], "doc_id bigint, text string, n_words int, _id string")
    assert remove_repeats(odd).first().n_words == 2
