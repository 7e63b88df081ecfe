"""Packing documents into fixed windows that hold every source in its share.

Each source is a queue of tokens.  Deficit round-robin serves the queues in
quanta: in every round a queue earns credit in proportion to its tokens,
spends it in whole quanta and carries the rest (its deficit) into the next
round.  Rounds are one window long, so each run of windows holds the sources
in their shares to within a quantum each, and all queues end together.

The credit after r rounds has a closed form.  A task can therefore place its
own documents, wherever in the corpus they stand, from two kinds of numbers:
the tokens of each queue, and those that earlier partitions hold of it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierlens.llm.text_arrays import text_groups
from tierlens.llm.tokens import binary_column, encode_documents, id_type, ids_of, tokenizer_file
from tierlens.operators.sizing import materialize
from tierlens.sources.tables import load

_CELLS = 1 << 20


class RoundRobin:
    """The order in which whole quanta leave the queues.

    `quanta` holds the whole quanta of each queue, `slots` the quanta of a round.
    """

    def __init__(self, quanta: np.ndarray, slots: int):
        self._quanta = quanta
        self._rate = quanta * (slots / max(1, quanta.sum()))
        self._rounds = -(-int(quanta.sum()) // slots)

    def _spent(self, rounds: np.ndarray, queue: np.ndarray | slice) -> np.ndarray:
        """Quanta that queues have sent after so many rounds; the rest of their credit is carried on."""
        spent = np.minimum(np.floor(rounds * self._rate[queue]), self._quanta[queue])
        return np.where(rounds >= self._rounds, self._quanta[queue], spent).astype(np.int64)

    def places(self, queue: np.ndarray, number: np.ndarray) -> np.ndarray:
        """Place in the whole order of quantum `number` of `queue` (arrays of equal length)."""
        out = np.empty(len(queue), dtype=np.int64)
        step = max(1, _CELLS // max(1, len(self._quanta)))
        for i in range(0, len(queue), step):
            q, k = queue[i : i + step], number[i : i + step]
            last = np.minimum(np.ceil((k + 1) / self._rate[q]), self._rounds).astype(np.int64)
            last += self._spent(last, q) <= k  # a rounding error of the division
            last -= self._spent(last - 1, q) > k
            before = self._spent(last[:, None] - 1, slice(None))
            sent = self._spent(last[:, None], slice(None)) - before
            earlier = np.arange(len(self._quanta))[None, :] < q[:, None]
            out[i : i + step] = before.sum(axis=1) + (sent * earlier).sum(axis=1) + k - self._spent(last - 1, q)
        return out


class Layout:
    """Places of all queues' tokens in the packed stream: whole quanta by round-robin, then what is left of each queue."""

    def __init__(self, tokens: np.ndarray, window: int, quantum: int):
        whole = tokens // quantum
        self.window, self.quantum = window, quantum
        self._order = RoundRobin(whole, window // quantum)
        self._whole = whole
        left = tokens - whole * quantum
        self._rest = whole.sum() * quantum + np.cumsum(left) - left

    def pieces(self, queue: np.ndarray, start: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, ...]:
        """Cut documents, given by their place in their queue, at the ends of quanta and windows.

        Returns for each piece: the number of its document, its first token
        there, its length and its place in the packed stream.
        """
        first = start // self.quantum
        count = (start + length - 1) // self.quantum - first + 1
        doc = np.repeat(np.arange(len(queue)), count)
        number = first[doc] + np.arange(len(doc)) - np.repeat(np.cumsum(count) - count, count)
        low = np.maximum(number * self.quantum, start[doc])
        high = np.minimum((number + 1) * self.quantum, (start + length)[doc])
        q = queue[doc]
        place = self._rest[q]
        whole = number < self._whole[q]
        place[whole] = self._order.places(q[whole], number[whole]) * self.quantum
        place += low - number * self.quantum
        size = high - low
        room = self.window - place % self.window
        over = np.flatnonzero(size > room)
        at = over + 1
        doc, low, place = np.insert(doc, at, doc[over]), np.insert(low, at, low[over] + room[over]), np.insert(place, at, place[over] + room[over])
        rest = size[over] - room[over]
        size[over] = room[over]
        return doc, low - start[doc], np.insert(size, at, rest), place


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int = 0, window: int = 1024, quantum: int = 256, id_column: str = "doc_id", source: str = "source", text: str = "text", id_bytes: int = 4) -> DataFrame:
    """Pack the tokens of all documents into windows of `window` tokens.

    Returns a row for each piece: `id_column`, start and length in the
    document, doc_tokens (with the end id), sequence_id, offset in that
    sequence, and ids as little-endian integers of `id_bytes` bytes.  Every
    sequence but the last is full.  `quantum` must divide `window`.

    A null text counts as empty: its document is the end id alone.  A null
    source is a source of its own.  Repeated rows are packed each.  An empty
    table gives no rows.  Other columns are left out.
    """
    width = id_type(tokenizer_path)
    if np.dtype(width).itemsize > id_bytes:
        raise ValueError("the vocabulary needs more bytes for an id")
    rows = docs.select(F.col(id_column).alias("doc_id"), F.xxhash64(source).alias("queue"), F.col(text).alias("text"))
    encoded = materialize(encode_documents(rows, ["doc_id", "queue"], tokenizer_path, end_id).withColumn("part", F.spark_partition_id()), "encoded")
    held = encoded.groupBy("queue", "part").agg(F.sum("n_tokens").alias("tokens"))
    earlier = Window.partitionBy("queue").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    held = materialize(held.select("queue", "part", "tokens", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("before")).coalesce(8), "queues")
    totals = held.groupBy("queue").agg(F.sum("tokens").alias("tokens")).orderBy("queue").toPandas()  # one row for each source
    queues = totals["queue"].to_numpy(dtype=np.int64)
    layout = Layout(totals["tokens"].to_numpy(dtype=np.int64), window, quantum)

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            queue, start, tokens = (batch.column(i).to_numpy() for i in range(1, 4))
            queue = np.searchsorted(queues, queue)
            all_ids, offsets = ids_of(batch.column(4), width)
            for i, end in text_groups(offsets):
                doc, first, length, where = layout.pieces(queue[i:end], start[i:end], tokens[i:end])
                doc += i
                # The pieces cover the documents' ids in order, without gaps.
                ids = binary_column(all_ids[offsets[i] : offsets[end]].astype(f"<u{id_bytes}"), np.concatenate(([0], np.cumsum(length))))
                numbers = (first, length, tokens[doc], where // window, where % window)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(doc)), *map(pa.array, numbers), ids],
                    names=["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"],
                )

    placed = encoded.join(held, ["queue", "part"]).select("doc_id", "queue", (F.col("before") + F.col("tokens_before")).alias("start"), "n_tokens", "ids")
    kind = dict(encoded.dtypes)["doc_id"]
    pieces = placed.mapInArrow(place, f"doc_id {kind}, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids binary")
    return pieces.withColumnRenamed("doc_id", id_column)


def sequences(pieces: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Put pieces together: sequence_id, the documents in each sequence, where they begin, and its token ids."""
    parts = F.array_sort(F.collect_list(F.struct("offset", id_column, "ids")))
    return (
        pieces.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id",
            F.col(f"parts.{id_column}").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
            F.aggregate("parts.ids", F.lit(b""), lambda a, x: F.concat(a, x)).alias("ids"),
        )
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the documents table into sequences of 1,024 tokens: where each piece lies, and a checksum of its ids."""
    pieces = pack_documents(load(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
