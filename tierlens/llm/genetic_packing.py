"""Packing documents into as few sequences as possible, by a grouping genetic algorithm.

Documents are cut only where they are longer than a sequence; what is left of
them has to be fitted together.  Documents of equal length are
interchangeable, so a packing is a list of bins, each a list of lengths.  Two
packings make a new one: whole well-filled bins of one are injected into the
other, bins that would hold the same documents twice are dissolved, and the
displaced documents go where they fit best.

The documents are dealt to islands that evolve packings of their own.  After
each epoch the best packing of an island migrates to the next one, which
takes over the bins that it can fill with its own documents.
"""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlens.llm.text_arrays import text_groups
from tierlens.llm.tokens import binary_column, encode_documents, id_type, ids_of, tokenizer_file
from tierlens.operators.sizing import materialize
from tierlens.sources.tables import load

#: Documents of an island, on average.
ISLAND_DOCUMENTS = 16_384
EPOCHS = 3
GENERATIONS = 4
POPULATION = 4
#: A bin is well filled if at most this share of it is empty.
WELL_FILLED = 1 / 256

Packing = list[list[int]]


def best_fit(bins: Packing, lengths: Iterable[int], capacity: int) -> Packing:
    """Put each length into the fullest bin that has room for it, or into a new one."""
    by_room: list[Packing] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit n is set if a bin has room for exactly n
    for held in bins:
        room = capacity - sum(held)
        by_room[room].append(held)
        rooms |= 1 << room
    for length in lengths:
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            held = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            held, room = [], capacity
            bins.append(held)
        held.append(length)
        by_room[room - length].append(held)
        rooms |= 1 << (room - length)
    return bins


def _take(held: list[int], left: Counter) -> bool:
    """Take a bin's documents out of those left, if all of them are."""
    for i, length in enumerate(held):
        if left[length] <= 0:
            for taken in held[:i]:
                left[taken] += 1
            return False
        left[length] -= 1
    return True


def crossover(parent: Packing, donor: Packing, lengths: Counter, capacity: int, share: float, chance: random.Random) -> Packing:
    """Inject a `share` of the donor's well-filled bins into the parent, and fit in what that displaces."""
    left = lengths.copy()
    least = capacity * (1 - WELL_FILLED)
    child = [held[:] for held in donor if sum(held) >= least and chance.random() < share and _take(held, left)]
    child += [held[:] for held in parent if _take(held, left)]
    return best_fit(child, sorted(left.elements(), reverse=True), capacity)


def _cost(packing: Packing, capacity: int) -> tuple[int, int]:
    """Fewer bins are better, then fuller ones beside emptier ones."""
    return len(packing), -sum(sum(held) ** 2 for held in packing)


def evolve(lengths: Counter, known: list[Packing], capacity: int, seed: int) -> Packing:
    """The best packing of so many documents of each length, from `known` packings of these or other documents."""
    chance = random.Random(seed)
    falling = sorted(lengths.elements(), reverse=True)
    fewest = -(-sum(falling) // capacity)
    population = [best_fit([], falling, capacity)]
    population += [crossover([], packing, lengths, capacity, 1.0, chance) for packing in known]
    while len(population) < POPULATION and min(map(len, population)) > fewest:
        population.append(best_fit([], sorted(falling, key=lambda n: -n * chance.uniform(0.7, 1)), capacity))
    for _ in range(GENERATIONS):
        population.sort(key=lambda packing: _cost(packing, capacity))
        if len(population[0]) == fewest:
            break
        del population[POPULATION:]
        pairs = [chance.sample(population, 2) for _ in range(POPULATION)]
        population += [crossover(parent, donor, lengths, capacity, 0.5, chance) for parent, donor in pairs]
    return min(population, key=lambda packing: _cost(packing, capacity))


def _evolve_islands(lengths: DataFrame, islands: int, capacity: int) -> DataFrame:
    """The best packing of each island; `lengths` holds island, length and n, how many of its documents are so long."""

    def epoch(seed: int):
        def run(counts: pd.DataFrame, packings: pd.DataFrame) -> pd.DataFrame:
            if counts.empty:
                return pd.DataFrame({"island": [], "packing": []})
            island = int(counts["island"].iloc[0])
            known = [[held.tolist() for held in packing] for packing in packings["packing"]]
            best = evolve(Counter(dict(zip(counts["length"].tolist(), counts["n"].tolist()))), known, capacity, seed * islands + island)
            return pd.DataFrame({"island": [island], "packing": [best]})

        return run

    schema = "island bigint, packing array<array<int>>"
    best = lengths.sparkSession.createDataFrame([], schema)
    for number in range(EPOCHS if islands > 1 else 1):
        migrants = best.select(F.pmod(F.col("island") + 1, F.lit(islands)).alias("island"), "packing")
        evolved = lengths.groupBy("island").cogroup(best.unionByName(migrants).groupBy("island")).applyInPandas(epoch(number), schema)
        best = materialize(evolved, "packings")
    return best


def _match(capacity: int):
    """Give the documents of an island their places in its packing."""

    def run(docs: pd.DataFrame, packings: pd.DataFrame) -> pd.DataFrame:
        packing = list(packings["packing"].iloc[0]) if len(packings) else []
        sizes = np.array([len(held) for held in packing], dtype=np.int64)
        slots = np.concatenate([np.zeros(0, dtype=np.int64), *packing]).astype(np.int64)
        sequence = np.repeat(np.arange(len(packing)), sizes)
        upto = np.cumsum(slots) - slots
        offset = upto - upto[np.repeat(np.cumsum(sizes) - sizes, sizes)]
        tokens = docs["n_tokens"].to_numpy()
        rest = tokens % capacity
        out = pd.DataFrame({"row": docs["row"], "rest_sequence": 0, "rest_offset": 0})
        fitted = np.argsort(rest, kind="stable")[np.count_nonzero(rest == 0) :]
        slot = np.argsort(slots, kind="stable")
        first = int(docs["island"].iloc[0]) << 32
        out.iloc[fitted, 1] = first + sequence[slot]
        out.iloc[fitted, 2] = offset[slot]
        whole = tokens // capacity
        out["first_sequence"] = first + len(packing) + np.cumsum(whole) - whole
        return out

    return run


def fit_documents(docs: DataFrame, tokenizer_path: str, end_id: int = 0, window: int = 2048, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Pack the tokens of all documents into sequences of at most `window` tokens, as few as can be found.

    Returns a row for each piece: `id_column`, piece (from 0), start and
    length in the document, sequence_id, offset in that sequence, and ids as
    little-endian 32-bit integers.  Only documents of more than `window`
    tokens, with `end_id` after each, are cut; all their pieces but the last
    fill a sequence each.

    A null text counts as empty: its document is the end id alone.  Repeated
    rows are packed each.  An empty table gives no rows.  Other columns are
    left out.
    """
    width = id_type(tokenizer_path)
    rows = docs.select(F.col(f"`{id_column}`").alias("id"), F.lit(0).alias("all"), F.col(f"`{text}`").alias("text"))
    encoded = encode_documents(rows, ["id", "all"], tokenizer_path, end_id).select("id", "n_tokens", "ids")
    encoded = materialize(encoded.withColumn("row", F.monotonically_increasing_id()), "encoded")
    islands = max(1, round(encoded.count() / ISLAND_DOCUMENTS))
    dealt = encoded.select("row", "n_tokens", F.pmod(F.xxhash64("row"), F.lit(islands)).alias("island"))
    rests = dealt.select("island", (F.col("n_tokens") % window).cast("int").alias("length")).where("length > 0")
    best = _evolve_islands(rests.groupBy("island", "length").agg(F.count(F.lit(1)).alias("n")), islands, window)
    places = dealt.groupBy("island").cogroup(best.groupBy("island")).applyInPandas(_match(window), "row bigint, rest_sequence bigint, rest_offset bigint, first_sequence bigint")

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            all_tokens, all_rests, all_offsets, all_firsts = (batch.column(i).to_numpy() for i in range(1, 5))
            all_ids, borders = ids_of(batch.column(5), width)
            for i, end in text_groups(borders):
                tokens = all_tokens[i:end]
                count = -(-tokens // window)
                doc = np.repeat(np.arange(len(tokens)), count)
                piece = np.arange(len(doc)) - (np.cumsum(count) - count)[doc]
                length = np.minimum(tokens[doc] - piece * window, window)
                whole = length == window
                sequence = np.where(whole, all_firsts[i:end][doc] + piece, all_rests[i:end][doc])
                offset = np.where(whole, 0, all_offsets[i:end][doc])
                ids = binary_column(all_ids[borders[i] : borders[end]].astype("<u4"), np.concatenate(([0], np.cumsum(length))))
                numbers = (piece.astype(np.int32), piece * window, length, sequence, offset)
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(doc + i)), *map(pa.array, numbers), ids], names=["id", "piece", "start", "length", "sequence_id", "offset", "ids"])

    placed = encoded.join(places, "row").select("id", "n_tokens", "rest_sequence", "rest_offset", "first_sequence", "ids")
    kind = dict(encoded.dtypes)["id"]
    return placed.mapInArrow(cut, f"id {kind}, piece int, start bigint, length bigint, sequence_id bigint, offset bigint, ids binary").withColumnRenamed("id", id_column)


def fitted_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the documents table into as few sequences of up to 2,048 tokens as possible: where each piece lies, and a checksum of its ids."""
    pieces = fit_documents(load(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
    return pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
