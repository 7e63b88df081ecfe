"""Aligning the tokens of two tokenizers over a corpus.

Both tokenizers cut the same bytes.  Wherever a token of each ends at the same
byte, a group of tokens ends, and the two tokens are linked.  Counted over the
whole corpus, the links tell which tokens of the two vocabularies stand for
each other.

Inside Spark tasks the work is done on Arrow columns: token lists are
flattened with their parent indices, token sizes become ends by segmented
cumulative sums, and a hash join on (document, end) finds the shared ends.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlens.llm.text_arrays import text_bytes, text_groups
from tierlens.llm.tokens import PieceEncoder, binary_column, tokenizer_file
from tierlens.operators.sizing import materialize
from tierlens.sources.tables import load

#: Text bytes, and links, that a task works on at a time.
GROUP_BYTES = 1 << 20
GROUP_LINKS = 1 << 20
#: Distinct pieces that a worker remembers for each of the two tokenizers.
REMEMBERED_PIECES = 250_000


class ByteLevelEncoder(PieceEncoder):
    """A byte-level tokenizer file that remembers less, as it shares its worker with another tokenizer."""

    _made: dict[str, ByteLevelEncoder] = {}
    remembered = REMEMBERED_PIECES


class SentencePieceEncoder(PieceEncoder):
    """Encodes texts that begin with a blank by a sentencepiece model, which adds that blank itself.

    No piece of such a model reaches from a word into the blank after it, so
    texts are cut there.
    """

    _made: dict[bytes, SentencePieceEncoder] = {}
    remembered = REMEMBERED_PIECES

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.processor = SentencePieceProcessor(model_proto=model)
        self._known: dict[bytes, bytes] = {}

    def _starts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        plain = (data > 0x20) & (data < 0x7F)
        start = np.zeros(len(data) + 1, dtype=bool)
        start[1:-2] = plain[:-2] & (data[1:-1] == 0x20) & plain[2:]
        start[offsets] = True
        start[-1] = False
        return np.flatnonzero(start)

    def _ids(self, pieces: list[str]) -> list[list[int]]:
        return self.processor.encode([piece[1:] for piece in pieces], num_threads=1)


def _byte_level_alphabet() -> dict[str, int]:
    """The characters that stand for bytes in byte-level vocabularies: printable ones for themselves, the others from U+0100 on."""
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(others)}


def byte_level_tokens(tokenizer_json: str) -> pa.Array:
    """The bytes of each token of a byte-level tokenizer file, by id."""
    from tokenizers import Tokenizer

    alphabet = _byte_level_alphabet()
    tokenizer = Tokenizer.from_str(tokenizer_json)
    entries = (tokenizer.id_to_token(i) or "" for i in range(tokenizer.get_vocab_size()))
    return pa.array([bytes(alphabet[c] for c in entry) if all(c in alphabet for c in entry) else entry.encode() for entry in entries], pa.large_binary())


def sentencepiece_tokens(processor) -> pa.Array:
    """The bytes of each piece of a sentencepiece model, by id."""
    pieces = [(i, processor.id_to_piece(i)) for i in range(processor.get_piece_size())]
    return pa.array([bytes([int(p[3:5], 16)]) if processor.is_byte(i) else p.replace("▁", " ").encode() for i, p in pieces], pa.large_binary())


def _same_bytes(ids: np.ndarray, counts: np.ndarray, tokens: pa.Array, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Whether each text's tokens, joined, are the text."""
    joined, ends = text_bytes(tokens.take(pa.array(ids)))
    at = ends[np.concatenate(([0], np.cumsum(counts)))]
    return np.array([np.array_equal(joined[a:b], data[c:d]) for a, b, c, d in zip(at[:-1], at[1:], offsets[:-1], offsets[1:])], dtype=bool)


def _ends(ids: np.ndarray, counts: np.ndarray, tokens: pa.Array, name: str) -> pa.Table:
    """Each token's document, its last byte there (exclusive), and its place among all tokens."""
    lists = pa.LargeListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(counts)))), pa.array(ids))
    document = pc.list_parent_indices(lists)
    upto = pc.cumulative_sum(pc.binary_length(tokens).take(pc.list_flatten(lists))).to_numpy()
    first = np.cumsum(counts) - counts
    before = np.concatenate(([0], upto))[first]
    return pa.table({"document": document, "end": upto - before[document.to_numpy()], name: np.arange(len(ids))})


def _joined(ids: np.ndarray, last: np.ndarray) -> pa.Array:
    """The ids of each group as text, with commas between; `last` holds the place of each group's last id."""
    ends = pa.array(np.concatenate(([0], last + 1)).astype(np.int32))
    return pc.binary_join(pa.ListArray.from_arrays(ends, pc.cast(pa.array(ids), pa.string())), ",")


def align_texts(texts: pa.Array, first: PieceEncoder, first_tokens: pa.Array, second: PieceEncoder, second_tokens: pa.Array) -> dict[str, pa.Array]:
    """n_first, n_second, groups, n_links and links of each text (see `align_documents`)."""
    filled = pc.greater(pc.binary_length(texts), 0)
    data, offsets = text_bytes(pc.if_else(filled, pc.binary_join_element_wise("", texts, " "), ""))
    (a, n_a), (b, n_b) = first.encode(data, offsets), second.encode(data, offsets)
    sound = _same_bytes(a, n_a, first_tokens, data, offsets) & _same_bytes(b, n_b, second_tokens, data, offsets)
    a, b = a[np.repeat(sound, n_a)].astype(np.int64), b[np.repeat(sound, n_b)].astype(np.int64)
    n_a, n_b = n_a * sound, n_b * sound
    shared = _ends(a, n_a, first_tokens, "first").join(_ends(b, n_b, second_tokens, "second"), ["document", "end"], join_type="inner", use_threads=False)
    # A later shared end is later in both tokenizers' order, so each column can be sorted by itself.
    last_a, last_b = (np.sort(shared[name].to_numpy()) for name in ("first", "second"))
    groups = np.bincount(shared["document"].to_numpy(), minlength=len(texts))
    borders = np.concatenate(([0], np.cumsum(groups)))
    codes = a[last_a] * len(second_tokens) + b[last_b]
    width = "<u4" if len(first_tokens) * len(second_tokens) <= 1 << 32 else "<u8"
    both = pc.binary_join_element_wise(_joined(a, last_a), _joined(b, last_b), "|")
    return {
        "n_first": pa.array(n_a),
        "n_second": pa.array(n_b),
        "groups": pc.binary_join(pa.ListArray.from_arrays(pa.array(borders.astype(np.int32)), both), ";"),
        "n_links": pa.array(groups),
        "links": binary_column(codes.astype(width), borders),
    }


def link_codes(links: pa.Array, n_links: pa.Array) -> np.ndarray:
    """The links of all rows, one after the other."""
    data, _ = text_bytes(links)
    return data.view("<u4" if len(data) == 4 * (pc.sum(n_links).as_py() or 0) else "<u8").astype(np.int64)


def _counted(parts: list[pa.Table]) -> pa.Table:
    """How often each link occurs, from tables (link, n)."""
    return pa.concat_tables(parts).group_by("link", use_threads=False).aggregate([("n", "sum")]).select(["link", "n_sum"]).rename_columns(["link", "n"])


def align_documents(docs: DataFrame, byte_level_path: str, sentencepiece_path: str, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Align the tokens of a byte-level tokenizer file and a sentencepiece model in each text.

    Both encode a blank and the text, without special tokens; the strings of
    special tokens in a text are plain text.  Returns for each row:
    `id_column`, n_first and n_second (tokens), groups (`a1,a2|b1;a3|b2,b3`:
    ids of both tokenizers between shared ends), n_links and links: a number
    for each shared end that stands for the two tokens there (see
    `link_codes`).  One row in some thousands also holds counts, how often
    each link occurs in these rows; `link_counts` adds them up.

    Null and empty texts have no tokens; nor has a text that a tokenizer
    doesn't give back byte for byte.  Repeated rows are aligned each.  An
    empty table gives no rows.  Other columns are left out.
    """
    context = docs.sparkSession.sparkContext
    with open(byte_level_path, encoding="utf-8") as f, open(sentencepiece_path, "rb") as g:
        models = context.broadcast((f.read(), g.read()))

    def align(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, second = ByteLevelEncoder.of(models.value[0]), SentencePieceEncoder.of(models.value[1])
        vocabularies = byte_level_tokens(models.value[0]), sentencepiece_tokens(second.processor)
        for batch in batches:
            _, offsets = text_bytes(batch.column(1))
            counts: list[pa.Table] = []
            for i, end in text_groups(offsets, GROUP_BYTES):
                found = align_texts(batch.column(1).slice(i, end - i), first, vocabularies[0], second, vocabularies[1])
                links = link_codes(found["links"], found["n_links"])
                counts = [_counted([*counts, pa.table({"link": links, "n": np.ones(len(links), dtype=np.int64)})])]
                own = counts[0] if end == batch.num_rows else counts[0].slice(0, 0)
                link = own["link"].to_numpy()
                entries = pa.StructArray.from_arrays([pa.array(link), pa.array(link // len(vocabularies[1])), pa.array(link % len(vocabularies[1])), pa.array(own["n"].to_numpy())], names=["link", "first", "second", "n"])
                ends = np.full(end - i + 1, len(link), dtype=np.int32)
                ends[0] = 0
                columns = found | {"counts": pa.ListArray.from_arrays(pa.array(ends), entries)}
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(i, end - i), *columns.values()], names=["id", *columns])

    rows = docs.select(F.col(f"`{id_column}`").alias("id"), F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"))
    kind = dict(rows.dtypes)["id"]
    counts = "array<struct<link: bigint, first: bigint, second: bigint, n: bigint>>"
    return rows.mapInArrow(align, f"id {kind}, n_first bigint, n_second bigint, groups string, n_links bigint, links binary, counts {counts}").withColumnRenamed("id", id_column)


def link_counts(aligned: DataFrame) -> DataFrame:
    """The vocabularies' alignment: link, its tokens first and second, and how often they are linked in all rows."""
    parts = aligned.select(F.explode("counts").alias("c"))
    return parts.groupBy("c.link", "c.first", "c.second").agg(F.sum("c.n").alias("n"))


def link_support(aligned: DataFrame, counts: DataFrame, columns: list[str]) -> DataFrame:
    """Each row's `columns`, n_links, n_best and count_sum.

    n_best counts the links whose tokens are linked most often among all
    links of the second token (ties included); count_sum adds up how often
    each link's tokens are linked in the corpus.

    The counts are sent to all tasks.  Of two linked tokens one ends with the
    other, so there are at most as many kinds of links as the tokens of both
    vocabularies have bytes: less than a million, however large the corpus.
    """
    most = counts.groupBy("second").agg(F.max("n").alias("most"))
    table = counts.join(most, "second").select("link", "n", (F.col("n") == F.col("most")).cast("bigint").alias("best")).toArrow().combine_chunks()
    shared = aligned.sparkSession.sparkContext.broadcast(table)

    def look_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = [c.combine_chunks() for c in shared.value.columns]
        for batch in batches:
            n_links = batch.column(len(columns))
            for i, end in text_groups(np.concatenate(([0], np.cumsum(n_links.to_numpy()))), GROUP_LINKS):
                own = n_links.slice(i, end - i)
                at = pc.index_in(pa.array(link_codes(batch.column(len(columns) + 1).slice(i, end - i), own)), value_set=known[0])
                border = np.concatenate(([0], np.cumsum(own.to_numpy())))
                upto = [np.concatenate(([0], np.cumsum(values.take(at).to_numpy()))) for values in (known[2], known[1])]
                sums = [pa.array(u[border[1:]] - u[border[:-1]]) for u in upto]
                yield pa.RecordBatch.from_arrays([*(batch.column(c).slice(i, end - i) for c in range(len(columns))), own, *sums], names=[*columns, "n_links", "n_best", "count_sum"])

    types = dict(aligned.dtypes)
    schema = ", ".join([*(f"`{c}` {types[c]}" for c in columns), "n_links bigint, n_best bigint, count_sum bigint"])
    return aligned.select(*columns, "n_links", "links").mapInArrow(look_up, schema)


def tokenizer_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align two public tokenizers over all documents: sizes, a digest of each document's groups, and its links' support in the corpus."""
    aligned = align_documents(load(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
    digest = F.when(F.col("n_first") > 0, F.sha2("groups", 256)).otherwise("")
    kept = materialize(aligned.select("doc_id", F.col("n_first").alias("n_a"), F.col("n_second").alias("n_b"), digest.alias("groups_sha256"), "n_links", "links", "counts"), "aligned")
    found = link_support(kept, link_counts(kept), ["doc_id", "n_a", "n_b", "groups_sha256"])
    return found.select("doc_id", "n_a", "n_b", F.col("n_links").alias("n_groups"), "n_links", "n_best", "count_sum", "groups_sha256")
