"""Token files: documents' ids in canonical length-limited Huffman codes.

A token file set is a folder with two Parquet tables.  `codebook` has the
code length of every id that occurs; the codes follow from the lengths, as
in any canonical code.  `documents` has a row for each document, in ascending
order over its files: the id, the number of ids in all documents before it,
its own number of ids, its code bits, and a checkpoint for each block of 256
ids: the bit at which the block begins.  Blocks are decoded independently of
each other, so a reader decodes many at once through one table, and can
begin at any block.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlens.llm.text_arrays import text_bytes, text_groups
from tierlens.llm.tokens import binary_column, encode_documents, id_type, ids_of, tokenizer_file
from tierlens.operators.sizing import scratch_path
from tierlens.sources.tables import load

BLOCK_IDS = 256
#: Longest code, and so the size of the decoding table (2 to this power).
LONGEST_CODE = 20
IDS_PER_FILE = 8_000_000


def code_lengths(counts: np.ndarray, longest: int = LONGEST_CODE) -> np.ndarray:
    """Lengths of the best prefix code of at most `longest` bits, for counts in ascending order (package-merge)."""
    n = len(counts)
    if n > 1 << longest:
        raise ValueError(f"{n} ids don't fit in codes of {longest} bits")
    if n < 2:
        return np.ones(n, dtype=np.int64)
    levels = []
    items = counts.astype(np.float64)
    single = np.ones(n, dtype=bool)
    for _ in range(longest - 1):
        levels.append(single)
        pairs = items[: len(items) // 2 * 2].reshape(-1, 2).sum(axis=1)
        items = np.concatenate((counts, pairs))
        order = np.argsort(items, kind="stable")
        items, single = items[order], order < n
    levels.append(single)
    lengths = np.zeros(n, dtype=np.int64)
    taken = 2 * n - 2
    for single in reversed(levels):
        own = int(single[:taken].sum())
        lengths[:own] += 1
        taken = 2 * (taken - own)
    return lengths


class Codebook:
    """Codes from code lengths: shorter codes first, then by id."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray):
        order = np.lexsort((ids, lengths))
        self.ids, lengths = ids[order], lengths[order].astype(np.int64)
        self.longest = int(lengths.max(initial=1))
        room = np.int64(1) << (self.longest - lengths)
        first = np.cumsum(room) - room
        size = int(self.ids.max(initial=0)) + 1
        self.code, self.length = np.zeros(size, dtype=np.uint64), np.zeros(size, dtype=np.int64)
        self.code[self.ids], self.length[self.ids] = (first >> (self.longest - lengths)).astype(np.uint64), lengths
        self._table_id, self._table_length = np.repeat(self.ids, room), np.repeat(lengths, room)

    def encode(self, ids: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Code bytes of all documents, their first bytes (and the end), then checkpoints and their first numbers (and the end)."""
        length, code = self.length[ids], self.code[ids]
        before = np.concatenate(([0], np.cumsum(length)))
        bits = np.diff(before[offsets])
        starts = np.concatenate(([0], np.cumsum((bits + 7) // 8)))
        counts = np.diff(offsets)
        place = before[:-1] + np.repeat(starts[:-1] * 8 - before[offsets[:-1]], counts)
        words = np.zeros(int(starts[-1]) // 8 + 2, dtype=np.uint64)
        word, over = place >> 6, (place & 63) + length - 64
        if len(ids):
            fits = np.where(over <= 0, code << np.maximum(-over, 0).astype(np.uint64), code >> np.maximum(over, 0).astype(np.uint64))
            first = np.flatnonzero(np.diff(word, prepend=-1))
            words[word[first]] = np.bitwise_or.reduceat(fits, first)
            split = over > 0
            words[word[split] + 1] |= code[split] << (64 - over[split]).astype(np.uint64)
        blocks = -(-counts // BLOCK_IDS)
        ends = np.concatenate(([0], np.cumsum(blocks)))
        doc = np.repeat(np.arange(len(counts)), blocks)
        at = offsets[doc] + (np.arange(ends[-1]) - ends[doc]) * BLOCK_IDS
        return words.astype(">u8").view(np.uint8)[: starts[-1]], starts, (place[at] - starts[doc] * 8).astype("<u4"), ends

    def decode(self, data: np.ndarray, starts: np.ndarray, checkpoints: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """The ids of all documents, one after the other, from what `encode` has returned and the ids' numbers."""
        blocks = -(-counts // BLOCK_IDS)
        doc = np.repeat(np.arange(len(counts)), blocks)
        number = np.arange(len(doc)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
        out = np.empty(int(counts.sum()), dtype=np.uint32)
        size = np.minimum(counts[doc] - number * BLOCK_IDS, BLOCK_IDS)
        order = np.argsort(-size, kind="stable")
        place = (starts[doc] * 8 + checkpoints)[order]
        to = ((np.cumsum(counts) - counts)[doc] + number * BLOCK_IDS)[order]
        longer = np.searchsorted(-size[order], -np.arange(BLOCK_IDS))  # blocks of more than so many ids
        padded = np.concatenate((data, np.zeros(4, dtype=np.uint8))).astype(np.uint32)
        window = padded[:-3] << 24 | padded[1:-2] << 16 | padded[2:-1] << 8 | padded[3:]
        mask = (1 << self.longest) - 1
        for step in range(BLOCK_IDS):
            n = int(longer[step])
            if not n:
                break
            at = place[:n]
            entry = (window[at >> 3].astype(np.int64) >> (32 - self.longest - (at & 7))) & mask
            out[to[:n] + step] = self._table_id[entry]
            place[:n] += self._table_length[entry]
        return out


def write_token_files(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int = 0, id_column: str = "doc_id", text: str = "text") -> None:
    """Encode every whole text, add `end_id`, and write a token file set to `folder`, which must not exist.

    A null text counts as empty.  Documents with a null id come first; rows
    with equal ids stay next to each other.  An empty table gives empty files.
    """
    spark, width = docs.sparkSession, id_type(tokenizer_path)
    path = scratch_path(spark, "encoded")
    rows = docs.select(F.col(id_column).cast("bigint").alias("doc_id"), F.col(text).alias("text"))
    encode_documents(rows, ["doc_id"], tokenizer_path, end_id).drop("tokens_before").write.option("compression", "zstd").parquet(path)
    encoded = spark.read.parquet(path)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, dtype=np.int64)
        for batch in batches:
            own = np.bincount(ids_of(batch.column(0), width)[0])
            total = np.pad(total, (0, max(0, len(own) - len(total))))
            total[: len(own)] += own
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["id", "count"])

    # At most a row for each id of the vocabulary.
    counts = encoded.select("ids").mapInArrow(count, "id bigint, count bigint").groupBy("id").agg(F.sum("count").alias("count")).toPandas().sort_values(["count", "id"])
    ids, lengths = counts["id"].to_numpy(dtype=np.int64), code_lengths(counts["count"].to_numpy(dtype=np.int64))
    spark.createDataFrame(list(zip(ids.tolist(), lengths.tolist())), "id bigint, code_length bigint").coalesce(1).write.parquet(f"{folder}/codebook")
    codebook = spark.sparkContext.broadcast((ids, lengths))

    # Ranges of document ids, one for each file, and the ids before each.
    files = max(1, -(-int(counts["count"].sum()) // IDS_PER_FILE))
    inner = encoded.select(F.percentile_approx("doc_id", [i / files for i in range(1, files)] or [0.5], F.lit(10_000)).alias("b")).first()["b"] or []
    bounds = np.unique(np.array(inner if files > 1 else [], dtype=np.int64))

    def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        book = Codebook(*codebook.value)
        for batch in batches:
            range_of = np.searchsorted(bounds, batch.column(0).fill_null(np.iinfo(np.int64).min).to_numpy(), side="left").astype(np.int32)
            ids, offsets = ids_of(batch.column(2), width)
            for i, end in text_groups(offsets):
                data, starts, checkpoints, blocks = book.encode(ids[offsets[i] : offsets[end]], offsets[i : end + 1] - offsets[i])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(range_of[i:end]), batch.column(0).slice(i, end - i), batch.column(1).slice(i, end - i), binary_column(checkpoints, blocks), binary_column(data, starts)],
                    names=["range", "doc_id", "n_tokens", "checkpoints", "bits"],
                )

    def number(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done = None
        for batch in batches:
            tokens = batch.column(2).to_numpy()
            if len(tokens):
                done = before[batch.column(0)[0].as_py()] if done is None else done
                start = done + np.cumsum(tokens) - tokens
                done += int(tokens.sum())
                yield pa.RecordBatch.from_arrays([batch.column(1), pa.array(start), *batch.columns[2:]], names=["doc_id", "start", "n_tokens", "checkpoints", "bits"])

    limits = F.array(*(F.lit(int(b)) for b in bounds)).cast("array<bigint>")
    held = encoded.select(F.when(F.col("doc_id").isNull(), 0).otherwise(F.size(F.filter(limits, lambda b: b < F.col("doc_id")))).alias("range"), "n_tokens")
    sums = dict(held.groupBy("range").agg(F.sum("n_tokens")).collect())  # a row for each file
    before = np.concatenate(([0], np.cumsum([sums.get(i, 0) for i in range(len(bounds) + 1)]))).tolist()
    coded = encoded.mapInArrow(deal, "range int, doc_id bigint, n_tokens bigint, checkpoints binary, bits binary")
    (
        coded.repartitionById(len(bounds) + 1, F.col("range"))
        .sortWithinPartitions("doc_id", "n_tokens", "bits")
        .mapInArrow(number, "doc_id bigint, start bigint, n_tokens bigint, checkpoints binary, bits binary")
        .write.option("compression", "uncompressed")
        .parquet(f"{folder}/documents")
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Decode a token file set: doc_id, start, n_tokens, and ids as little-endian 32-bit integers."""
    lengths = spark.read.parquet(f"{folder}/codebook").toPandas()  # at most a row for each id of the vocabulary
    codebook = spark.sparkContext.broadcast((lengths["id"].to_numpy(dtype=np.int64), lengths["code_length"].to_numpy(dtype=np.int64)))

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        book = Codebook(*codebook.value)
        for batch in batches:
            counts = batch.column(2).to_numpy()
            checkpoints, blocks = ids_of(batch.column(3), "<u4")
            data, starts = text_bytes(batch.column(4))
            for i, end in text_groups(starts):
                own = counts[i:end]
                ids = book.decode(data[starts[i] : starts[end]], starts[i : end + 1] - starts[i], checkpoints[blocks[i] : blocks[end]], own)
                kept = [batch.column(c).slice(i, end - i) for c in range(3)]
                yield pa.RecordBatch.from_arrays([*kept, binary_column(ids, np.concatenate(([0], np.cumsum(own))))], names=["doc_id", "start", "n_tokens", "ids"])

    return spark.read.parquet(f"{folder}/documents").mapInArrow(decode, "doc_id bigint, start bigint, n_tokens bigint, ids binary")


def token_file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents table as token files and read them back: each document's place, size and checksum."""
    folder = scratch_path(spark, "token-files")
    write_token_files(load(spark, data_dir, "documents"), folder, tokenizer_file("byte_bpe_50k.json"))
    return read_token_files(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
