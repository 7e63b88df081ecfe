"""Token ids of document texts, by a tokenizer file of the `tokenizers` library.

A byte-level BPE file is slow on long texts but a corpus repeats its words.
So each text is cut where no token can reach across (before a blank that a
word follows, after a line feed, between a letter and punctuation), every
distinct piece is encoded once by the library, and the ids are put together
again.  The ids are those of encoding the whole text.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierlens.llm.text_arrays import text_bytes, text_groups

GROUP_BYTES = 4 << 20
#: Distinct pieces that a worker remembers; it starts afresh beyond that.
REMEMBERED_PIECES = 1_000_000

_LETTER = np.zeros(256, dtype=bool)
_LETTER[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]] = True
_CUT_AFTER_LETTER = np.zeros(256, dtype=bool)
_CUT_AFTER_LETTER[[ord(c) for c in '\n!"#$%&()*+,-./:;<=>?@[\\]^_{|}~']] = True
#: Bytes that begin a character other than a blank, in any Unicode text (blanks begin with C2, E1, E2 and E3).
_SOLID = np.zeros(256, dtype=bool)
_SOLID[[*range(0x21, 0x7F), *range(0xC3, 0xE0), *range(0xE4, 0xF5)]] = True


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _piece_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Positions in `data` where a token surely begins, each text's first among them."""
    start = np.zeros(len(data) + 1, dtype=bool)
    followed = _SOLID[data]
    followed[offsets[:-1][offsets[:-1] < len(data)]] = False  # the last blank of a text isn't followed by the next text
    start[:-2] |= (data[:-1] == 0x20) & followed[1:]
    start[1:-1] |= (data[:-1] == 0x0A) & followed[1:]
    letter = _LETTER[data]
    letter[1:] |= (data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7)  # accented Latin letters
    start[1:-1] |= letter[:-1] & _CUT_AFTER_LETTER[data[1:]]
    start[offsets] = True
    start[-1] = False
    return np.flatnonzero(start)


class PieceEncoder:
    """Encodes texts piece by piece; keeps what it has encoded for later batches of the same worker."""

    _made: dict[str, PieceEncoder] = {}
    remembered = REMEMBERED_PIECES

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        self._known: dict[bytes, bytes] = {}

    @classmethod
    def of(cls, tokenizer_json: str) -> PieceEncoder:
        if tokenizer_json not in cls._made:
            cls._made.clear()
            cls._made[tokenizer_json] = cls(tokenizer_json)
        return cls._made[tokenizer_json]

    def _starts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return _piece_starts(data, offsets)

    def _ids(self, pieces: list[str]) -> list[list[int]]:
        return [encoding.ids for encoding in self._tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids (uint32) of all texts in `data`, one after the other, and the number of ids of each text."""
        if not len(data):
            return np.zeros(0, dtype=np.uint32), np.zeros(len(offsets) - 1, dtype=np.int64)
        starts = self._starts(data, offsets)
        ends = np.append(starts, len(data)).astype(np.int64)
        pieces = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(ends), pa.py_buffer(data)]).dictionary_encode()
        distinct = pieces.dictionary.to_pylist()
        known = self._known
        if len(known) > self.remembered:
            known.clear()
        new = [p for p in distinct if p not in known]
        for piece, ids in zip(new, self._ids([p.decode() for p in new])):
            known[piece] = np.array(ids, dtype=np.uint32).tobytes()
        found = [known[p] for p in distinct]
        sizes = np.fromiter(map(len, found), dtype=np.int64, count=len(found)) // 4
        flat = np.frombuffer(b"".join(found), dtype=np.uint32)
        which = pieces.indices.to_numpy()
        counts = sizes[which]
        before = np.concatenate(([0], np.cumsum(counts)))
        first = (np.cumsum(sizes) - sizes)[which]
        ids = flat[np.repeat(first - before[:-1], counts) + np.arange(before[-1])]
        return ids, np.diff(before[np.searchsorted(starts, offsets)])


def binary_column(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """An Arrow binary column over the bytes of `data`; `offsets` count items of it."""
    ends = (offsets * data.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(data))])


def encode_documents(docs: DataFrame, columns: list[str], tokenizer_path: str, end_id: int, text: str = "text") -> DataFrame:
    """Each row's `columns`, n_tokens, tokens_before and ids: the text's token ids and `end_id`, as little-endian integers.

    tokens_before counts the ids of the partition's earlier rows with the
    same value in the last of `columns`.  Ids take two bytes each if the
    vocabulary fits in them, else four (see `id_type`).  A null text counts
    as empty and gives `end_id` alone.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        tokenizer_json = docs.sparkSession.sparkContext.broadcast(f.read())
    width = id_type(tokenizer_path)

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder.of(tokenizer_json.value)
        so_far: Counter = Counter()
        for batch in batches:
            data, offsets = text_bytes(batch.column(len(columns)))
            for first, last in text_groups(offsets, GROUP_BYTES):
                ids, counts = encoder.encode(data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
                ends = np.cumsum(counts)
                ids = np.insert(ids.astype(width), ends, end_id)
                kept = [batch.column(i).slice(first, last - first) for i in range(len(columns))]
                ends = np.concatenate(([0], ends + np.arange(1, len(ends) + 1)))
                before = []
                for value, n in zip(kept[-1].to_pylist(), np.diff(ends).tolist()):
                    before.append(so_far[value])
                    so_far[value] += n
                yield pa.RecordBatch.from_arrays(
                    [*kept, pa.array(np.diff(ends)), pa.array(before, pa.int64()), binary_column(ids, ends)],
                    names=[*columns, "n_tokens", "tokens_before", "ids"],
                )

    rows = docs.select(*columns, F.coalesce(text, F.lit("")).alias("__text"))
    types = dict(rows.dtypes)
    schema = ", ".join([*(f"`{c}` {types[c]}" for c in columns), "n_tokens bigint", "tokens_before bigint", "ids binary"])
    return rows.mapInArrow(encode, schema)


def ids_of(column: pa.Array, width: str) -> tuple[np.ndarray, np.ndarray]:
    """The ids in a binary column, one row after the other, and each row's first position (and the end)."""
    data, offsets = text_bytes(column)
    return data.view(width), offsets // np.dtype(width).itemsize


def id_type(tokenizer_path: str) -> str:
    """The NumPy type that holds the ids of a tokenizer file."""
    from tokenizers import Tokenizer

    return "<u2" if Tokenizer.from_file(tokenizer_path).get_vocab_size() <= 1 << 16 else "<u4"
