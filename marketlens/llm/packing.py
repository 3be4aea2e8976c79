"""Packing of tokenized documents into sequences of fixed length.

Documents longer than a sequence are cut; all other pieces stay whole. Placing
them in as few sequences as possible is bin packing, solved by a grouping
genetic algorithm: an individual is a set of bins, not a list of items.
Crossover injects the fullest bins of one parent into the other, drops bins that
hold a piece twice, lets displaced pieces change places with smaller ones where that fills
a bin better, and places the others by best fit.

Pieces are dealt at random into shards of bounded size. Several islands, each a
task of its own, evolve a packing of every shard; the best packing of a shard
then migrates to all its islands for the next epoch.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from itertools import chain, combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.session import saved
from marketlens.llm.text_arrays import frees_memory, text_blocks
from marketlens.llm.token_ids import ENCODED_BYTES, default_tokenizer, encoder

SHARD_PIECES, ISLANDS, EPOCHS = 20_000, 2, 2
POPULATION, PATIENCE, DISSOLVED = 6, 8, 0.3
_PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long, ids binary"


def _pieces(path: str, length: int, keep_ids: bool):
    @frees_memory
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for docs, data, offsets in text_blocks(batches, limit=ENCODED_BYTES):
            rows = []
            for doc, ids in zip(docs.column("doc_id").to_pylist(), encoder(path).encode_block(data, offsets)):
                for piece, start in enumerate(range(0, len(ids), length)):
                    part = ids[start : start + length].tobytes()
                    rows.append((doc, piece, start, len(part) // 4, zlib.crc32(part), part if keep_ids else None))
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], [c.split()[0] for c in _PIECE.split(", ")])

    return run


def token_pieces(documents: DataFrame, length: int = 4096, tokenizer: str | None = None, keep_ids: bool = False) -> DataFrame:
    """Ids of each document, cut into pieces of at most ``length``; ``ids`` only if asked for."""
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return texts.mapInArrow(_pieces(tokenizer or default_tokenizer(), length, keep_ids), _PIECE)


def best_fit(bins: list[list[int]], items: Iterable[int], sizes: list[int], length: int) -> list[list[int]]:
    """Add ``items``, largest first, each to the fullest bin that still has room."""
    room: list[list[int]] = [[] for _ in range(length + 1)]
    open_rooms = 0
    for i, b in enumerate(bins):
        free = length - sum(sizes[x] for x in b)
        room[free].append(i)
        open_rooms |= 1 << free
    for item in sorted(items, key=lambda x: (-sizes[x], x)):
        size = sizes[item]
        fitting = open_rooms >> size
        if fitting:
            free = size + (fitting & -fitting).bit_length() - 1
            i = room[free].pop()
            if not room[free]:
                open_rooms ^= 1 << free
            bins[i].append(item)
        else:
            free, i = length, len(bins)
            bins.append([item])
        room[free - size].append(i)
        open_rooms |= 1 << (free - size)
    return bins


def exchange(bins: list[list[int]], loose: list[int], sizes: list[int], length: int) -> list[int]:
    """Fill bins up with ``loose`` items and return those still loose.

    In each bin none, one or two items change places with one or two loose ones that are
    larger together, whichever leaves the least room. What comes out is smaller, so it
    finds a place elsewhere more easily.
    """
    loose = sorted(loose, key=sizes.__getitem__)
    pool = np.array([sizes[x] for x in loose], np.int64)
    for b in bins:
        free = length - sum(sizes[x] for x in b)
        if not free or not len(pool):
            continue
        best = (0, (), ())
        for out in chain([()], ((x,) for x in b), combinations(b, 2) if len(b) < 6 else ()):
            taken = sum(sizes[x] for x in out)
            room = free + taken
            last = int(np.searchsorted(pool, room, "right")) - 1
            if last < 0:
                continue
            # the partner of an item is the largest one before it that still fits
            partner = np.minimum(np.searchsorted(pool, room - pool[: last + 1], "right"), np.arange(last + 1)) - 1
            pairs = np.where(partner < 0, 0, pool[: last + 1] + pool[partner])
            one = int(pairs.argmax())
            best = max(best, (int(pool[last]) - taken, out, (last,)), (int(pairs[one]) - taken, out, (one, int(partner[one]))), key=lambda x: x[0])
            if best[0] == free:
                break
        gain, out, into = best
        if gain:
            b[:] = [x for x in b if x not in out] + [loose[i] for i in into]
            pool = np.delete(pool, into)
            for i in sorted(into, reverse=True):
                del loose[i]
            for x in out:
                at = int(np.searchsorted(pool, sizes[x]))
                pool = np.insert(pool, at, sizes[x])
                loose.insert(at, x)
    return loose


def paired(sizes: list[int], length: int, share: float) -> list[list[int]]:
    """A packing with the largest ``share`` of the items two by two and the others filled up by exchange."""
    order = sorted(range(len(sizes)), key=lambda x: -sizes[x])
    top, rest = order[: int(len(order) * share)], order[int(len(order) * share) :]
    bins, last = [], len(top) - 1
    for first in range(len(top)):
        if first > last:
            break
        bins.append([top[first]])
        if first < last and sizes[top[first]] + sizes[top[last]] <= length:
            bins[-1].append(top[last])
            last -= 1
    least = -(-sum(sizes[x] for x in rest) // length)
    opened = [[x] for x in rest[:least]]
    return best_fit(bins + opened, exchange(opened, rest[least:], sizes, length), sizes, length)


def crossover(
    giver: list[list[int]], taker: list[list[int]], sizes: list[int], length: int, share: float, rng: np.random.Generator
) -> list[list[int]]:
    """Inject the fullest ``share`` of the giver's bins into the taker and repair it."""
    fill = lambda b: sum(sizes[x] for x in b)
    bins = [list(b) for b in sorted(giver, key=fill, reverse=True)[: max(1, int(len(giver) * share))]]
    placed = {x for b in bins for x in b}
    whole = [list(b) for b in taker if placed.isdisjoint(b)]
    displaced = [x for b in taker if not placed.isdisjoint(b) for x in b if x not in placed]
    # some bins are dissolved as well, the likelier the emptier, so that their pieces can close gaps
    free = np.array([length - fill(b) for b in whole])
    for b, gone in zip(whole, rng.random(len(whole)) * max(free.mean() if len(whole) else 0, 1) < DISSOLVED * free):
        if gone:
            displaced += b
        else:
            bins.append(b)
    return best_fit(bins, exchange(bins, displaced, sizes, length), sizes, length)


def evolve(sizes: list[int], length: int, seed: int, elite: list[list[int]] | None = None) -> list[list[int]]:
    """The packing with the fewest bins, after evolution has brought no gain for some generations."""
    rng = np.random.default_rng(seed)
    least = -(-sum(sizes) // length)

    def score(bins: list[list[int]]) -> tuple[int, float]:
        return len(bins), -sum(sum(sizes[x] for x in b) ** 2 for b in bins)

    people = [elite or best_fit([], range(len(sizes)), sizes, length)]
    if len(people[0]) <= least:
        return people[0]
    people += [paired(sizes, length, share) for share in rng.uniform(0, 0.5, POPULATION - 1)]
    people.sort(key=score)
    idle = 0
    while idle < PATIENCE and len(people[0]) > least:
        a, b = rng.choice(len(people), 2, replace=False)
        best = len(people[0])
        people.append(crossover(people[a], people[b], sizes, length, rng.uniform(0.2, 0.6), rng))
        people = sorted(people, key=score)[:POPULATION]
        idle = 0 if len(people[0]) < best else idle + 1
    return people[0]


def _island(length: int):
    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["length", "doc_id", "piece", "row"], ignore_index=True)
        elite = None
        if rows["bin"].notna().all():
            elite = [list(x) for x in rows.groupby("bin").indices.values()]
        bins = evolve(rows["length"].tolist(), length, key[0] * ISLANDS + key[1], elite)
        place, offset = np.zeros(len(rows), np.int64), np.zeros(len(rows), np.int64)
        sizes = rows["length"].to_numpy()
        for i, b in enumerate(bins):
            place[b] = i
            offset[b] = np.cumsum(sizes[b]) - sizes[b]
        return rows.assign(bin=place, offset=offset, bins=len(bins))

    return run


def pack(pieces: DataFrame, length: int = 4096) -> DataFrame:
    """Give every piece a ``sequence_id`` and its gapless ``offset`` there.

    Needs ``doc_id, piece, start, length, ids_crc32``. Repeated rows and null
    ids are packed like any others.
    """
    columns = ["doc_id", "piece", "start", "length", "ids_crc32"]
    pieces = saved(pieces.select(*columns, F.monotonically_increasing_id().alias("row")))
    shards = -(-pieces.filter(F.col("length") < length).count() // SHARD_PIECES) or 1
    full = pieces.filter(F.col("length") == length).select(*columns, (-1 - F.col("row")).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    best = pieces.filter(F.col("length") < length).select("*", F.pmod(F.xxhash64("doc_id", "piece", "row"), F.lit(shards)).alias("shard"), F.lit(None).cast("double").alias("bin"))
    packed = ", ".join(f"{n} {t}" for n, t in best.dtypes) + ", island int, offset long, bins long"
    for _ in range(EPOCHS):
        islands = best.withColumn("island", F.explode(F.array(*[F.lit(i) for i in range(ISLANDS)])))
        evolved = saved(islands.groupBy("shard", "island").applyInPandas(_island(length), packed))
        winner = evolved.groupBy("shard").agg(F.min(F.struct("bins", "island")).alias("w")).select("shard", "w.island")
        placed = evolved.join(winner, ["shard", "island"])
        best = placed.drop("island", "offset", "bins")
    return placed.select(*columns, (F.col("bin").cast("long") * shards + F.col("shard")).alias("sequence_id"), "offset").union(full)


def sequences(pieces: DataFrame, placed: DataFrame) -> DataFrame:
    """``sequence_id, ids``: the packed sequences, from pieces that carry their ids."""
    ids = pieces.select("doc_id", "piece", "ids").join(placed, ["doc_id", "piece"])
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(parts, F.lit(b""), lambda all_ids, p: F.concat(all_ids, p["ids"]))
    return ids.groupBy("sequence_id").agg(joined.alias("ids"))


def pack_documents(documents: DataFrame, length: int = 4096, tokenizer: str | None = None) -> DataFrame:
    """Tokenize and pack all documents; a null text is empty and holds the end id alone."""
    return pack(token_pieces(documents, length, tokenizer), length)


def run_packing(spark: SparkSession, root: str) -> DataFrame:
    """Pack all documents into sequences of 4096 ids."""
    return pack_documents(spark.read.parquet(f"{root}/documents.parquet"))
