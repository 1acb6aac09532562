"""Token files, SentencePiece ids and shards."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from auditlake.llm.pieces import decode_pieces, encode_pieces
from auditlake.llm.sharding import interleaved_shards
from auditlake.llm.token_files import read_tokens, with_checksums, write_tokens
from auditlake.session import work_dir
from tests.llm.rows import ODD_TEXTS, documents, prose

# Invented texts at which a tokenizer might treat a word otherwise than its text.
TRICKY = [
    "It's DON'T we'LL 'tis O'Neil's", "Å é T̈ İ KK", "x<|endoftext|>y <|ENDOFTEXT|> Hello",
    "ÀÉ straße İstanbul ΣΑΣ", "a1b2 3.14, (x)... --y__z", "word word word", "Über,über;ÜBER",
]


@pytest.fixture(scope="module")
def folder() -> str:
    return os.environ["TOKENIZER_DIR"]


def test_token_files_hold_the_ids_of_whole_texts(spark, folder):
    rng = random.Random(7)
    texts = TRICKY + ODD_TEXTS + [prose(rng, 200) for _ in range(30)]
    file = os.path.join(folder, "word_bpe_49k.json")
    path = work_dir(spark, "test-tokens")
    write_tokens(documents(spark, texts).repartition(5), file, 1, path)
    rows = with_checksums(read_tokens(spark, path)).orderBy("doc_id").collect()
    start, tokenizer = 0, Tokenizer.from_file(file)
    for row, text in zip(rows, texts, strict=True):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        assert (row.start, row.n_tokens) == (start, len(ids)), text
        assert row.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes()), text
        start += len(ids)


def test_token_files_of_no_documents(spark, folder):
    path = work_dir(spark, "test-tokens")
    write_tokens(documents(spark, []), os.path.join(folder, "word_bpe_49k.json"), 1, path)
    assert with_checksums(read_tokens(spark, path)).count() == 0


def test_pieces_are_the_models_without_dropout(spark, folder):
    rng = random.Random(8)
    texts = [t for t in TRICKY + ODD_TEXTS if "▁" not in (t or "")] + [prose(rng, 100) for _ in range(10)]
    file = os.path.join(folder, "piece_bpe_32k.model")
    model = SentencePieceProcessor(model_file=file)
    for row in encode_pieces(documents(spark, texts), file, dropout=0).collect():
        assert row.ids == model.encode(texts[row.doc_id] or ""), texts[row.doc_id]


def test_varied_pieces_decode_to_the_same_text(spark, folder):
    rng = random.Random(9)
    texts = TRICKY + ODD_TEXTS + [prose(rng, 100)] * 8
    file = os.path.join(folder, "piece_bpe_32k.model")
    docs = documents(spark, texts)
    runs = [
        {r.doc_id: r for r in decode_pieces(encode_pieces(d, file, 0.3, seed), file).collect()}
        for d, seed in ((docs, 1), (docs.repartition(3), 1), (docs, 2))
    ]
    for i, text in enumerate(texts):
        assert all(run[i].text == (text or "") for run in runs)
        assert runs[0][i].ids == runs[1][i].ids
    assert len({tuple(runs[0][i].ids) for i in range(len(texts) - 8, len(texts))}) > 4
    assert runs[0][len(texts) - 1].ids != runs[2][len(texts) - 1].ids


def test_every_occurrence_of_a_word_is_segmented_on_its_own(spark, folder):
    file = os.path.join(folder, "piece_bpe_32k.model")
    model = SentencePieceProcessor(model_file=file)
    ids = encode_pieces(documents(spark, ["international " * 500]), file, 0.3).first().ids
    pieces = "".join(f"{p}|" for p in model.id_to_piece(ids))
    assert len(set(pieces.split("▁"))) > 20


def test_shards_match_the_mixture(spark):
    rng = random.Random(10)
    sources = ["hot"] * 700 + ["small"] * 48 + [None] * 160 + ["rare"]
    rng.shuffle(sources)
    docs = spark.createDataFrame([(i, s, 9, "x") for i, s in enumerate(sources)], "doc_id long, source string, slot int, place string")
    rows = interleaved_shards(docs, shards=16).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(sources)))
    sizes = Counter(r.shard for r in rows)
    assert sorted(sizes) == list(range(16))
    assert max(sizes.values()) - min(sizes.values()) <= 1
    for shard, size in sizes.items():
        own = [r for r in rows if r.shard == shard]
        assert sorted(r.slot for r in own) == list(range(size))
        for source, n in Counter(sources).items():
            assert abs(sum(r.source == source for r in own) - n / 16) <= 2
    assert interleaved_shards(docs.limit(0)).count() == 0
