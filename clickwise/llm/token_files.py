"""Token ids of documents in compact binary files, Huffman-coded with one global code.

A file holds a range of documents in id order::

    magic  n_docs  n_symbols  n_blocks  n_payload      (8 bytes each)
    symbols, code lengths                              (uint32, uint8)
    document ids, ids per document                     (int64, int64)
    32-bit word at which each document begins          (int64)
    first bit of each block within its document        (uint32)
    payload                                            (32-bit words, big-endian)

The block table lets a reader decode every 256 ids on their own.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickwise.llm.bpe import default_tokenizer, load_tokenizer
from clickwise.llm.files import new_file, new_folder, open_file, task_per_file
from clickwise.llm.huffman import BLOCK_IDS, HuffmanCode
from clickwise.llm.pieces import PieceEncoder
from clickwise.llm.tables import read_text_table, text_or_empty
from clickwise.session import run_dir

MAGIC = int.from_bytes(b"TOKHUF01", "little")
END_ID = 1


def _ignores_case_and_space(tokenizer) -> bool:
    plain = lambda text: tokenizer.encode(text, add_special_tokens=False).ids
    return plain("A b") == plain("a  B\n") == plain(" a") + plain("b")


class WordBatchEncoder:
    """Encodes lists of short texts; those made of letters alone go many to a call.

    Where a vocabulary marks the last id of each word, joined words can be told apart
    again. A text that turns out to be more than one word adds a mark, so if there are as
    many marks as texts, each text is one word; otherwise all are encoded on their own.
    """

    JOINED = 200

    def __init__(self, tokenizer):
        self.tokenizer = tokenizer
        suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
        vocab = tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocab.values()) + 1, bool)
        if suffix and _ignores_case_and_space(tokenizer):
            self.ends_word[[i for token, i in vocab.items() if token.endswith(suffix)]] = True

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def __call__(self, texts: list[str]) -> list[list[int]]:
        words = [k for k, text in enumerate(texts) if text.isalpha()] if self.ends_word.any() else []
        joined = [" ".join([texts[k] for k in words[i : i + self.JOINED]]) for i in range(0, len(words), self.JOINED)]
        flat = [i for ids in self._ids(joined) for i in ids]
        stops = (np.flatnonzero(self.ends_word[flat]) + 1).tolist() if flat else []
        if len(stops) != len(words):
            return self._ids(texts)
        out: list[list[int]] = [[]] * len(texts)
        for k, a, b in zip(words, [0, *stops], stops):
            out[k] = flat[a:b]
        others = [k for k, text in enumerate(texts) if not text.isalpha()] if words else range(len(texts))
        for k, ids in zip(others, self._ids([texts[k] for k in others])):
            out[k] = ids
        return out


@lru_cache(maxsize=1)
def _piece_encoder(path: str) -> PieceEncoder:
    """One per Python worker, so that its later tasks know the words of earlier ones."""
    tokenizer = load_tokenizer(path)
    return PieceEncoder(tokenizer, WordBatchEncoder(tokenizer), loose=_ignores_case_and_space(tokenizer), cached=1_000_000)


def _encode(path: str, end_id: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind, encoder = _id_type(path), _piece_encoder(path)
        for batch in batches:
            out = [pa.array([], pa.binary())]
            for _, pieces, first in encoder.slices(batch.column(1)):
                ids, ends = encoder.ids_of(pieces).astype(kind), np.r_[0, np.cumsum(encoder.counts[pieces])][first]
                flat = np.insert(ids, ends[1:], end_id)
                bounds = ((ends + np.arange(len(ends))) * flat.itemsize).astype(np.int32)
                out.append(pa.BinaryArray.from_buffers(pa.binary(), len(ends) - 1, [None, pa.py_buffer(bounds), pa.py_buffer(flat)]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.concat_arrays(out)], ["id", "ids"])

    return run


def _id_type(path: str) -> type:
    return np.uint16 if load_tokenizer(path).get_vocab_size() <= 1 << 16 else np.uint32


def _count(kind: type):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            found = np.bincount(np.frombuffer(b"".join(batch.column(0).to_pylist()), kind))
            total = np.pad(total, (0, max(0, len(found) - len(total))))
            total[: len(found)] += found
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["symbol", "n"])

    return run


def _write(folder: str, code: HuffmanCode, kind: type):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:  # one file a batch keeps memory bounded
            if not batch.num_rows:
                continue
            part = batch.column("slice")[0].as_py()
            found = [np.frombuffer(x, kind) for x in batch.column("ids").to_pylist()]
            n = np.array([len(x) for x in found], np.int64)
            data, starts = zip(*map(code.encode, found))
            sizes, blocks = np.array([len(x) >> 2 for x in data], np.int64), np.concatenate(starts)
            head = np.array([MAGIC, len(data), len(code.symbols), len(blocks), sizes.sum()], np.int64)
            uri, out = new_file(folder, ".tok")
            with out:
                for x in (head, code.symbols, code.lengths, batch.column("id").to_numpy(), n, np.cumsum(sizes) - sizes):
                    out.write(x.tobytes())
                for x in (blocks.tobytes(), *data):
                    out.write(x)
            first = batch.column("id")[0]
            yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([first.as_py()], pa.int64()), pa.array([uri]), pa.array([int(n.sum())])], ["slice", "first", "path", "n"])

    return run


def write_token_files(spark: SparkSession, docs: DataFrame, tokenizer_path: str, end_id: int = END_ID, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text, end it with ``end_id`` and write files in ascending id order.

    Returns the list of files: ``path, start, n``, where ``start`` counts the ids in all
    earlier files. Null and empty texts hold the end id alone. Repeated rows are each
    written; rows without an id are left out.
    """
    rows = docs.filter(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"), text_or_empty(text_col).alias("text"))
    stored = f"{run_dir(spark, 'token-ids')}/ids"
    rows.mapInArrow(_encode(tokenizer_path, end_id), "id long, ids binary").write.option("compression", "zstd").parquet(stored)
    encoded, kind = spark.read.parquet(stored), _id_type(tokenizer_path)
    counts = encoded.select("ids").mapInArrow(_count(kind), "symbol long, n long").groupBy("symbol").agg(F.sum("n").alias("n")).toPandas()  # one row per vocabulary entry at most
    code = HuffmanCode.from_counts(counts["symbol"].to_numpy(np.int64), counts["n"].to_numpy(np.int64))
    # Ids are coded after the shuffle: before it, sampling the ranges would code them twice.
    ordered = encoded.repartitionByRange("id").withColumn("slice", F.spark_partition_id()).sortWithinPartitions("id")
    listed = f"{run_dir(spark, 'token-ids')}/files"
    ordered.mapInArrow(_write(new_folder(spark, "token-files"), code, kind), "slice int, first long, path string, n long").write.parquet(listed)
    before = Window.orderBy("slice", "first").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    return spark.read.parquet(listed).select("path", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"), "n")


def _read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            with open_file(path) as file:
                take = lambda n, kind: np.frombuffer(file.read(n * np.dtype(kind).itemsize), kind)
                magic, n_docs, n_symbols, n_blocks, n_payload = take(5, np.int64).tolist()
                if magic != MAGIC:
                    raise ValueError(f"{path} is not a token file")
                symbols, lengths = take(n_symbols, np.uint32), take(n_symbols, np.uint8)
                code = HuffmanCode(symbols, lengths)
                ids, n, words = (take(n_docs, np.int64) for _ in range(3))
                blocks, payload = take(n_blocks, np.uint32), file.read(4 * n_payload)
            per_doc = -(-n // BLOCK_IDS)
            last = np.cumsum(per_doc) - 1
            counts = np.full(n_blocks, BLOCK_IDS)
            counts[last[n > 0]] = (n - (per_doc - 1) * BLOCK_IDS)[n > 0]
            tokens = code.decode(payload, blocks + np.repeat(words, per_doc) * 32, counts).astype("<u4")
            ends = np.r_[0, np.cumsum(n)]
            for a in range(0, n_docs, 1000):
                b = min(n_docs, a + 1000)
                own = [tokens[x:y] for x, y in zip(ends[a:b], ends[a + 1 : b + 1])]
                columns = [pa.array(ids[a:b]), pa.array(start + ends[a:b]), pa.array(n[a:b]), pa.array([x.tobytes() for x in own], pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["id", "start", "n_tokens", "ids"])


def read_token_files(files: DataFrame) -> DataFrame:
    """``id, start, n_tokens, ids`` of every document in ``files(path, start)``.

    ``ids`` is the document's ids as little-endian unsigned 32-bit integers.
    """
    return task_per_file(files.select("path", "start")).mapInArrow(_read, "id long, start long, n_tokens long, ids binary")


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents of a data folder to token files and read them back."""
    files = write_token_files(spark, read_text_table(spark, data_dir, "documents"), default_tokenizer("word_bpe_49k.json"))
    return read_token_files(files).select(F.col("id").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
