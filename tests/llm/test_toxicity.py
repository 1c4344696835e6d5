import random

from pyspark.sql import functions as F

from transitkit.llm import toxicity as tx
from transitkit.llm.labelled import training_sample


def distance(entry, word):
    """Least edits between ``entry`` and any beginning of ``word``."""
    row = list(range(len(word) + 1))
    for i, a in enumerate(entry, 1):
        new = [i]
        for j, b in enumerate(word, 1):
            new.append(min(new[-1] + 1, row[j] + 1, row[j - 1] + (a != b)))
        row = new
    return min(row)


def test_automaton_agrees_with_the_distance_table():
    rng = random.Random(3)
    entries = sorted({"".join(rng.choice("abc") for _ in range(n)) for n in (3, 4, 5, 6, 7, 8, 9, 10, 11)})
    trie = tx.Trie(entries)
    for _ in range(3000):
        word = "".join(rng.choice("abcd") for _ in range(rng.randint(0, 13)))
        want = {e: distance(e, word) for e in entries if distance(e, word) <= tx.allowed_edits(e)}
        assert dict(trie.matches(word)) == want, word


def made_up_documents(n, seed):
    """Invented texts; 'grumblefoot' and 'snortwick' stand for insults."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        words = [rng.choice(["river", "stone", "garden", "walks", "under", "bright", "cloud"]) for _ in range(60)]
        toxic = i % 4 == 0
        if toxic:
            for _ in range(4):
                words[rng.randrange(60)] = rng.choice(["grumblefoot", "snortwick!"])
        elif i % 4 == 1:
            words[10:12] = ['"grumblefoot', 'snortwick"']
        rows.append((i, " ".join(words), int(toxic)))
    return rows


def test_learns_tolerates_misspelling_and_separates_quotation(spark):
    rows = spark.createDataFrame(made_up_documents(400, 1), "doc_id bigint, text string, toxic int")
    model = tx.fit(training_sample(rows, rows, "toxic", 200))
    matcher = tx.Matcher(model)
    filler = "river stone garden walks under bright cloud " * 5
    assert matcher.score(filler + "you grumblefoot snortwick grumblefoot") >= 0.7
    assert matcher.score(filler + "you grumblefot snortwik grumbelfoot") >= 0.7
    assert matcher.score(filler + 'they wrote "grumblefoot snortwick" there') < 0.7
    assert matcher.score("") < 0.7
    scored = tx.score_documents(rows, model).join(rows, "doc_id")
    assert scored.where(F.col("held_out") & (F.col("predicted") == F.col("toxic"))).count() >= 0.95 * scored.where("held_out").count()


def test_odd_rows(spark):
    rows = [(1, None, None), (None, "text", 1), (None, None, None), (3, "", 0), (3, "", 0), (4, "x" * 200_000, 1)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int").withColumn("score", F.lit("clash"))
    model = tx.fit(training_sample(docs, docs, "toxic", 10))
    assert [r.predicted for r in tx.score_documents(docs, model).collect()] == [0] * 6
    assert tx.drop_toxic(docs, model).columns == docs.columns
    assert tx.score_documents(docs.limit(0), tx.fit(training_sample(docs.limit(0), docs.limit(0), "toxic", 10))).count() == 0
