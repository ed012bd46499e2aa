"""Token counts and packing against the tokenizers themselves."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest

from folio.llm import packing, token_counts, word_values
from tests.llm.rows import ODD, documents, words


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    spaces = [" ", " ", " ", "  ", "   ", "\n", " \n", "\t", ". ", ", "]
    return ODD + ["".join(x + rng.choice(spaces) for x in words(rng, rng.randrange(400))) for _ in range(40)]


def test_token_counts(spark, texts, monkeypatch):
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = SentencePieceProcessor(model_file=path)
    ids = [*range(len(texts)), 3, None]
    texts = [*texts, texts[3], "no id"]
    monkeypatch.setattr(token_counts, "common_words", lambda t: word_values.common_words(t, 40))
    rows = token_counts.count_tokens(documents(spark, texts, ids), path).collect()
    assert len(rows) == len(texts)
    got = sorted((-1 if r.doc_id is None else r.doc_id, r.n_bytes, r.n_tokens) for r in rows)
    want = sorted((-1 if i is None else i, len((t or "").encode()), len(model.encode(t or ""))) for i, t in zip(ids, texts))
    assert got == want


def test_common_words_are_bounded(spark):
    table = spark.createDataFrame([(str(i), 1 + 1000 // (i + 1)) for i in range(2000)], "word string, n long")
    kept = word_values.common_words(table, 100)
    assert 50 < kept.count() <= 100
    assert word_values.common_words(table, 10_000).count() == 2000


def test_packing(spark, texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    docs = documents(spark, texts).repartition(5)
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in packing.pack_documents(docs, path, length=128).collect():
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(texts):
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        at = 0
        for r in sorted(pieces[i], key=lambda r: r.start):
            assert (r.start, r.doc_tokens) == (at, len(ids))
            assert r.ids_crc32 == zlib.crc32(ids[at:at + r.length].tobytes()), text
            at += r.length
        assert at == len(ids)
    for parts in sequences.values():
        at = 0
        for offset, n in sorted(parts):
            assert offset == at
            at += n
        assert at <= 128
    assert sorted(sequences) == list(range(len(sequences)))


def test_packing_wastes_little():
    rng = random.Random(2)
    for draw in (lambda: rng.randint(1, 1024), lambda: rng.choice([100, 101]), lambda: min(1024, int(rng.expovariate(1 / 300)) + 1)):
        histogram = defaultdict(int)
        for _ in range(20_000):
            histogram[draw()] += 1
        packs = packing.pack_patterns(histogram, 1024)
        placed = defaultdict(int)
        for count, pack in packs:
            assert sum(pack) <= 1024
            for n in pack:
                placed[n] += count
        assert placed == histogram
        tokens = sum(n * k for n, k in histogram.items())
        assert tokens / sum(1024 * n for n, _ in packs) > 0.97


def test_nothing_to_pack_or_count(spark):
    none = documents(spark, ["a"]).limit(0)
    folder = os.environ["TOKENIZER_DIR"]
    assert packing.pack_documents(none, f"{folder}/byte_bpe_50k.json").collect() == []
    assert token_counts.count_tokens(none, f"{folder}/piece_bpe_32k.model").collect() == []
