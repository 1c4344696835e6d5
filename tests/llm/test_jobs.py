"""The jobs over a folder of tables, on small tables with known answers."""

import random
import zlib

import pytest
from tokenizers import Tokenizer

from tests.llm import test_decontamination, test_personal_data, test_substrings
from transitkit.llm import decontamination, mixing, near_duplicates, packing, personal_data, quality, substrings, token_files, toxicity, web_archives
from transitkit.llm.tokens import tokenizer_file

# Invented texts; the insult and the personal data in them are made up for the tests.
WORDS = "river stone garden walks under bright cloud over seven hills where nobody listens to rain".split()
PASSAGE = " ".join(f"shared{i}" for i in range(30))


def documents():
    rng = random.Random(12)
    rows = []
    for i in range(240):
        text = " ".join(rng.choice(WORDS) + str(rng.randrange(40)) for _ in range(rng.randint(20, 90)))
        if i % 6 == 0:
            text += " you grumblefoot snortwick" * 3
        if i % 7 == 0:
            text = f"{text} {PASSAGE}"
        if i % 11 == 0:
            text += f" Call +1 (415) 555-{i:04d} or mail jo{i}@mail.example.com."
        rows.append((i, text, "en", "web" if i % 3 else None, len(text)))
    return rows + [(500, None, None, "web", 0), (501, "", "en", "web", 0), (502, rows[1][1], "en", "web", 1), (503, rows[5][1] + ".", "en", "web", 1)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    rows = documents()
    tables = {
        "documents": (rows, "doc_id bigint, text string, lang string, source string, n_chars bigint"),
        "labels": ([(r[0], r[0] % 2, int(r[0] % 6 == 0)) for r in rows[:240]], "doc_id bigint, quality int, toxic int"),
        "benchmark": ([("q1", PASSAGE), ("q2", "never asked anywhere else at all"), ("q3", None)], "item_id string, text string"),
        "pages": ([(i, f"http://x.example/{i}", "<p>" + "same " * 30 if i % 2 else f"<p>{i}") for i in range(20)], "page_id bigint, url string, html string"),
    }
    for name, (data, schema) in tables.items():
        spark.createDataFrame(data, schema).write.parquet(f"{path}/{name}.parquet")
    return path


def by_id(df):
    return {r.doc_id: r for r in df.collect()}


def test_passage_dedup(spark, folder):
    got = sorted((tuple(r) for r in substrings.passage_dedup(spark, folder).collect()), key=repr)
    assert got == test_substrings.brute_force([r[:2] for r in documents()], 20)


def test_simhash_groups(spark, folder):
    got = by_id(near_duplicates.simhash_groups(spark, folder))
    assert got[502].component_id == 1 and got[500].component_id == got[501].component_id == 500
    for r in got.values():
        assert (int(r.fingerprint, 16) ^ int(got[r.component_id].fingerprint, 16)).bit_count() <= 4 or r.component_id != r.doc_id


def test_benchmark_overlap(spark, folder):
    items = [("q1", PASSAGE), ("q2", "never asked anywhere else at all"), ("q3", None)]
    got = sorted((tuple(r)[:-1] for r in decontamination.benchmark_overlap(spark, folder).collect()), key=repr)
    assert got == test_decontamination.brute_force([r[:2] for r in documents()], items, 10)


def test_toxicity_and_quality(spark, folder):
    toxic = by_id(toxicity.toxicity_scores(spark, folder))
    held_out = [i for i in range(240) if zlib.crc32(str(i).encode()) % 3 == 1]
    assert {i for i, r in toxic.items() if r.held_out and i < 240} == set(held_out)
    assert sum(toxic[i].predicted == int(i % 6 == 0) for i in held_out) >= 0.95 * len(held_out)
    grades = by_id(quality.quality_grades(spark, folder))
    assert len(grades) == 244 and all(0 <= r.score <= 1 for r in grades.values())


def test_personal_data_report(spark, folder):
    got = by_id(personal_data.personal_data_report(spark, folder))
    for doc_id, text, *_ in documents():
        kinds = [k for _, _, k in test_personal_data.plain_spans(text or "")]
        assert (got[doc_id].n_email, got[doc_id].n_ip, got[doc_id].n_card, got[doc_id].n_phone) == tuple(kinds.count(k) for k in range(4))


def test_archives(spark, folder):
    got = {r.page_id: (r.record_type, r.refers_to) for r in web_archives.archive_round_trip(spark, folder).collect()}
    assert got == {i: ("revisit", 1) if i % 2 and i > 1 else ("response", None) for i in range(20)}


def test_tokens(spark, folder):
    library = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    start = 0
    for row, (doc_id, text, *_) in zip(sorted(token_files.token_file_round_trip(spark, folder).collect()), documents()):
        count = len(library.encode(text or "", add_special_tokens=False).ids) + 1
        assert row[:3] == (doc_id, start, count)
        start += count
    pieces = packing.training_windows(spark, folder).collect()
    lengths = {}
    for p in pieces:
        lengths[p.doc_id] = lengths.get(p.doc_id, 0) + p.length
        assert p.offset + p.length <= 4096
    assert lengths == {p.doc_id: p.doc_tokens for p in pieces} and set(lengths) == {r[0] for r in documents()}


def test_source_mix(spark, folder):
    got = by_id(mixing.source_mix(spark, folder))
    sizes = {i: len((t or "").split()) for i, t, *_ in documents()}
    assert {i: r["size"] for i, r in got.items()} == sizes
    assert abs(sum(r.taken for r in got.values()) - 1.5 * sum(sizes.values())) < 2 * max(sizes.values())
