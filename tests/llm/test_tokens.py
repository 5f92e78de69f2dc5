"""Token ids against the tokenizers library, and exact round trips through files."""

from __future__ import annotations

import hashlib
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from clickwise.llm.bpe import HalvesEncoder, TreeEncoder, default_tokenizer, encode_texts
from clickwise.llm.huffman import HuffmanCode, code_lengths
from clickwise.llm.token_files import WordBatchEncoder, read_token_files, write_token_files


def library(name):
    return Tokenizer.from_file(default_tokenizer(name))


def test_encode_and_decode(docs, texts):
    tokenizer = library("byte_bpe_50k.json")
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for r in encode_texts(docs, default_tokenizer("byte_bpe_50k.json")).collect():
        ids = tokenizer.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert list(r.ids) == ids and r.n_tokens == len(ids)
        assert r.ids_sha256 == digest(",".join(map(str, ids)))
        assert r.decoded_sha256 == digest(tokenizer.decode(ids, skip_special_tokens=False))


def test_long_stretches_are_joined_exactly():
    tokenizer, draw = library("byte_bpe_50k.json"), random.Random(3)
    texts = ["".join(draw.choice(letters) for _ in range(n)) for letters in ("abc", "theandingtion", "éèüß", "中文字符", "01", "!?.", " ") for n in (40, 333, 1200)]
    want = [e.ids for e in tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert TreeEncoder(tokenizer, part_chars=16).encode(texts) == want


@pytest.mark.parametrize("part_size", [3, 16, 100])
def test_halves_are_joined_exactly(texts, part_size):
    tokenizer, draw = library("byte_bpe_50k.json"), random.Random(4)
    bits = [" ", "  ", "\n", "\t ", "'s", "'", "ll", "word", "Ünï", "中文", "12", "?!", "\xa0", "\u3000", "\u200b", "🙂", "<|endoftext|>", "<|endo", "|>"]
    mixed = ["".join(draw.choices(bits, k=n)) for n in (2, 9, 40, 90) for _ in range(60)]
    mixed += [("some words, and it's <|endoftext|> more " * 9)[k:] for k in range(40)]
    mixed += [t[:3000] for t in texts.values() if t]
    encoder = HalvesEncoder(tokenizer, part_size=part_size)
    got = [encoder.ids_of(np.array(p, np.int64)).tolist() for p in encoder.encode_column(pa.array(["", *mixed, None]))]
    assert got == [[], *(e.ids for e in tokenizer.encode_batch(mixed, add_special_tokens=False)), []]


def test_token_files(spark, docs, texts, no_docs):
    tokenizer, path, start = library("word_bpe_49k.json"), default_tokenizer("word_bpe_49k.json"), 0
    got = sorted(read_token_files(write_token_files(spark, docs, path)).collect())
    assert [r.id for r in got] == sorted([*texts, 3])
    for r in got:
        ids = [*tokenizer.encode(texts[r.id] or "", add_special_tokens=False).ids, 1]
        assert (r.start, r.n_tokens, np.frombuffer(r.ids, "<u4").tolist()) == (start, len(ids), ids)
        start += len(ids)
    assert read_token_files(write_token_files(spark, no_docs, path)).count() == 0


def test_words_encoded_together_have_their_own_ids():
    tokenizer, draw = library("word_bpe_49k.json"), random.Random(5)
    encode, alphabet = WordBatchEncoder(tokenizer), "abzÉçßİσΣ한क़中'1 !"
    texts = ["".join(draw.choice(alphabet) for _ in range(draw.randint(0, 5))) for _ in range(900)]
    for some in ([], ["plain"] * 450, texts, *(texts[k : k + 3] for k in range(0, 900, 3))):
        assert encode(some) == [e.ids for e in tokenizer.encode_batch(some, add_special_tokens=False)]


@pytest.mark.parametrize("counts", [[1], [5, 5], [2**k for k in range(30)], [1] * 300, [1, 1, 1, 10**9]])
def test_code_is_complete_and_limited(counts):
    lengths = code_lengths(np.array(counts), 12)
    assert lengths.max() <= 12 and (len(counts) == 1 or sum(2.0**-lengths) == 1)
    code = HuffmanCode.from_counts(np.arange(len(counts)) * 3, np.array(counts), 12)
    ids = (np.random.default_rng(1).integers(0, len(counts), 1000) * 3).astype(np.uint32)
    data, blocks = code.encode(ids)
    sizes = np.minimum(256, len(ids) - np.arange(len(blocks)) * 256)
    assert zlib.crc32(code.decode(data, blocks, sizes).tobytes()) == zlib.crc32(ids.tobytes())
