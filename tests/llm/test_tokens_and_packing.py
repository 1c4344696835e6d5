import itertools
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from transitkit.llm.packing import pack_documents
from transitkit.llm.token_files import TokenReader, TokenWriter, pack_ids, read_token_files, unpack_ids, write_token_files
from transitkit.llm.tokens import TokenIds, tokenizer_file

# All texts, with the separators of training files in some, are made up for the tests.
TEXTS = ["", " ", "a", " a", "a ", "a\n\n\nb", "a  b", "it's the dog's\tday", "Ünï ΣΑΣ  　x\xa0y", "x\x1cy!\x1d!",
         "<|endoftext|> hi", "see <|endoftext|> there", "A<|startoftext|>b  c<|endoftext|>", "<|EndOfText|> <|endoftext",
         "é ́x", "\n\nfoo\n", "a \n b", "123 45,6", "\r\nx\r\n", "The end. The END.. naïve,", "ß x÷y"]


def exact(library, text):
    ids = library.encode(text or "", add_special_tokens=False).ids
    return np.array(ids, dtype="<u4").tobytes()


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_ids_are_those_of_the_library(name):
    encoder, library = TokenIds(tokenizer_file(name), limit=7), Tokenizer.from_file(tokenizer_file(name))
    rng = random.Random(4)
    for text in TEXTS + ["".join(rng.choice("aA bé\n.'1\t,") for _ in range(60)) for _ in range(200)]:
        assert encoder(text) == exact(library, text), repr(text)


def test_words_that_come_once_do_not_drive_out_common_ones():
    class Noting(TokenIds):
        merged = []

        def _merge(self, word):
            self.merged.append(word[1:])
            return b""

    encoder = Noting(tokenizer_file("byte_bpe_50k.json"), limit=1000)
    words = ["".join(w) for w in itertools.islice(itertools.product("abcdefghij", repeat=5), 20_500)]
    common, rare = words[:500], words[500:]
    for k in range(0, len(rare), 2000):
        encoder.merged = []
        encoder(" ".join(["x", *common, *rare[k:k + 2000]]))
    assert not set(common) & set(encoder.merged) and set(rare[k:]) <= set(encoder.merged)


def test_added_tokens_in_a_text_keep_their_ids():
    ids = np.frombuffer(TokenIds(tokenizer_file("byte_bpe_50k.json"))("see <|endoftext|> there"), "<u4")
    assert len(ids) == 4 and ids[2] == 50256


def test_added_tokens_sought_in_normalised_text(tmp_path):
    library = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    library.add_tokens(["zzyx"])
    library.save(str(tmp_path / "more.json"))
    encoder = TokenIds(str(tmp_path / "more.json"))
    for text in ["a ZZYX b", "a zzyx b", "a b"]:
        assert encoder(text) == exact(library, text), text


def check_packing(rows, got, library, size):
    want = sorted((i if i is not None else -1, exact(library, t) + b"\x02\0\0\0") for i, t in rows)
    by_doc, windows = defaultdict(list), defaultdict(list)
    for r in got:
        by_doc[r.doc_id if r.doc_id is not None else -1].append(r)
        windows[r.sequence_id].append((r.offset, r.length))
    for doc in {i for i, _ in want}:
        texts = [ids for i, ids in want if i == doc]
        assert sum(r.length for r in by_doc[doc]) * 4 == sum(map(len, texts))
        for r in by_doc[doc]:
            assert any(zlib.crc32(t[4 * r.start:4 * (r.start + r.length)]) == r.ids_crc32 and r.doc_tokens * 4 == len(t) for t in texts)
    for pieces in windows.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at and length > 0
            at += length
        assert at <= size
    assert sum(size - sum(n for _, n in p) for p in windows.values()) < size


@pytest.mark.parametrize("merged_tasks", [256, 2])
def test_packing_keeps_every_id_once(spark, merged_tasks):
    path = tokenizer_file("word_bpe_49k.json")
    rng = random.Random(6)
    rows = [(i, " ".join(rng.choice(["red", "Fox", "runs,"]) for _ in range(rng.choice([0, 3, 20, 400])))) for i in range(80)]
    rows += [(None, None), (3, rows[3][1]), (200, ""), (201, "red <|endoftext|> Fox")]
    docs = spark.createDataFrame([(i, t, 5) for i, t in rows], "doc_id bigint, text string, start int").repartition(5)
    got = pack_documents(docs, path, size=64, open_windows=4, merged_tasks=merged_tasks).collect()
    check_packing(rows, got, Tokenizer.from_file(path), 64)


def test_packing_an_empty_table(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id bigint, text string"), tokenizer_file("word_bpe_49k.json")).count() == 0


@pytest.mark.parametrize("bits", [1, 7, 8, 13, 16, 17, 32])
def test_bit_packing_round_trip(bits):
    ids = np.random.default_rng(bits).integers(0, 1 << bits, 1001).astype("<u4")
    packed = pack_ids(ids, bits)
    assert len(packed) == -(-1001 * bits // 8) and (unpack_ids(packed, bits, 1001) == ids).all()


def test_random_access(tmp_path):
    rng = np.random.default_rng(1)
    docs = [rng.integers(0, 5000, n).astype("<u4") for n in [0, 3, 50, 1, 200, 16]]
    with open(tmp_path / "x.tok", "wb") as file:
        writer = TokenWriter(file, 5000, block=16)
        for i, ids in enumerate(docs):
            writer.add(i, ids.tobytes())
        writer.finish()
    with open(tmp_path / "x.tok", "rb") as file:
        reader = TokenReader(file)
        assert reader.bits == 13
        for i in rng.permutation(6):
            assert (reader.ids(int(reader.starts[i]), int(reader.starts[i + 1])) == docs[i]).all()


def test_token_files(spark, tmp_path):
    path = tokenizer_file("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    rows = [(i * 7 % 50, TEXTS[i % len(TEXTS)]) for i in range(50)] + [(None, None), (90, "the " * 3000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(4)
    got = read_token_files(write_token_files(docs, str(tmp_path), path)).collect()
    start, want = 0, []
    for i, text in sorted(rows, key=lambda r: -1 if r[0] is None else r[0]):
        ids = exact(library, text) + b"\0\0\0\0"
        want.append((i, start, len(ids) // 4, zlib.crc32(ids)))
        start += len(ids) // 4
    assert sorted(map(tuple, got), key=lambda r: r[1]) == want
    empty = spark.createDataFrame([], "doc_id bigint, text string")
    assert read_token_files(write_token_files(empty, str(tmp_path), path)).count() == 0
