"""Token files compressed by Re-Pair grammars, with random access to documents.

Documents are sorted by ``doc_id`` and written in blocks. Within a block, id
pairs that occur often are replaced by new symbols, again and again; the block
stores the rules, the length of each symbol's expansion and the remaining
sequence. A document is decoded from its own symbols alone: the stored lengths
say where it begins. Plain Re-Pair replaces one pair per pass; here each pass
replaces all pairs above a count at once, until no pair reaches it.

Layout: ``<folder>/blocks`` holds the blocks and ``<folder>/index`` the number of
ids before each block.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.ranking import ordered_index
from marketlens.llm.text_arrays import text_blocks
from marketlens.llm.token_ids import ENCODED_BYTES, END_ID, default_tokenizer, encoder
from marketlens.session import new_run_id, shared_folder

FIRST_SYMBOL = 1 << 20
LEAST_COUNT, BLOCK_BYTES = 24, 3 << 20
_SLOTS = 1 << 18
_BLOCK = "part int, block int, n_ids long, doc_ids binary, symbols binary, rules binary, lengths binary, sequence binary"


def compress(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sequence, rules (pairs of symbols) and expansion lengths; no rule holds an end id."""
    sequence = ids.astype(np.int64)
    rules, lengths = [np.zeros((0, 2), np.int64)], np.zeros(0, np.int64)
    while len(sequence) > 1:
        pairs = (sequence[:-1] << 32) | sequence[1:]
        inside = (sequence[:-1] != END_ID) & (sequence[1:] != END_ID)
        # only pairs in a slot with enough pairs of any kind need an exact count
        slot = ((pairs * 0x9E3779B97F4A7C1) >> 30) & (_SLOTS - 1)
        at = np.flatnonzero(inside & (np.bincount(slot[inside], minlength=_SLOTS) >= LEAST_COUNT)[slot])
        distinct, which, counts = np.unique(pairs[at], return_inverse=True, return_counts=True)
        often = counts >= LEAST_COUNT
        if not often.any():
            break
        names = np.cumsum(often) - 1 + FIRST_SYMBOL + len(lengths)
        at, which = at[often[which]], which[often[which]]
        # of overlapping pairs every second one is replaced, from the left
        begins = np.flatnonzero(np.diff(at, prepend=-9) > 1)
        run = np.repeat(begins, np.diff(begins, append=len(at)))
        chosen = (np.arange(len(at)) - run) % 2 == 0
        at, which = at[chosen], which[chosen]
        pair = np.stack([distinct[often] >> 32, distinct[often] & (2**32 - 1)], axis=1)
        rules.append(pair)
        inner = lengths[np.maximum(pair - FIRST_SYMBOL, 0)] if len(lengths) else 1
        lengths = np.concatenate([lengths, np.where(pair < FIRST_SYMBOL, 1, inner).sum(axis=1)])
        sequence[at] = names[which]
        keep = np.ones(len(sequence), bool)
        keep[at + 1] = False
        sequence = sequence[keep]
    return sequence.astype("<u4"), np.concatenate(rules).astype("<u4"), lengths.astype("<u4")


def expansions(rules: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All symbols' expansions in one array, and where each begins."""
    begins = np.concatenate([[0], np.cumsum(lengths.astype(np.int64))])
    flat = np.zeros(begins[-1], "<u4")
    for i, pair in enumerate(rules.tolist()):
        at = begins[i]
        for symbol in pair:
            if symbol < FIRST_SYMBOL:
                flat[at] = symbol
                at += 1
            else:
                a, b = begins[symbol - FIRST_SYMBOL], begins[symbol - FIRST_SYMBOL + 1]
                flat[at : at + b - a] = flat[a:b]
                at += b - a
    return flat, begins


def decode(sequence: np.ndarray, flat: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """The ids of any stretch of a block's sequence."""
    symbol = sequence >= FIRST_SYMBOL
    which = np.where(symbol, sequence.astype(np.int64) - FIRST_SYMBOL, 0)
    sizes = np.where(symbol, np.diff(begins, append=0)[which], 1)
    ends = np.cumsum(sizes)
    out = np.repeat(sequence, sizes)
    inner = np.repeat(symbol, sizes)
    place = np.arange(len(out)) - np.repeat(ends - sizes, sizes) + np.repeat(begins[which], sizes)
    out[inner] = flat[place[inner]]
    return out


def _encode_blocks(path: str):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part, block = TaskContext.get().partitionId(), 0
        held, docs, size = [], [], 0

        def flush() -> pa.RecordBatch:
            sequence, rules, lengths = compress(np.concatenate(held))
            ends = np.array([len(x) for x in held], np.int64).cumsum()
            sizes = np.where(sequence >= FIRST_SYMBOL, lengths[np.maximum(sequence.astype(np.int64) - FIRST_SYMBOL, 0)] if len(lengths) else 1, 1)
            symbols = np.diff(np.searchsorted(np.cumsum(sizes), ends) + 1, prepend=0)
            ids = np.array([(d is not None, d or 0) for d in docs], np.int64)
            row = (part, block, int(ends[-1]), ids.tobytes(), symbols.astype("<u4").tobytes(), rules.tobytes(), lengths.tobytes(), sequence.tobytes())
            types = [pa.int32(), pa.int32(), pa.int64(), *[pa.binary()] * 5]
            return pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip(row, types)], [c.split()[0] for c in _BLOCK.split(", ")])

        for rows, data, offsets in text_blocks(batches, limit=ENCODED_BYTES):
            held += encoder(path).encode_block(data, offsets)
            docs += rows.column("doc_id").to_pylist()
            size += len(data)
            if size > BLOCK_BYTES:
                yield flush()
                held, docs, size, block = [], [], 0, block + 1
        if held:
            yield flush()

    return run


def write_token_files(documents: DataFrame, folder: str, tokenizer: str | None = None) -> None:
    """Write the ids of every document, each closed by the end id, in ascending ``doc_id``.

    Null texts are empty. Rows with a null ``doc_id`` come first and rows that
    repeat one are ordered by text. Other columns are ignored.
    """
    slots = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (
        documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
        .repartitionByRange(slots, "doc_id")
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(_encode_blocks(tokenizer or default_tokenizer()), _BLOCK)
        .write.parquet(f"{folder}/blocks")
    )
    sizes = documents.sparkSession.read.parquet(f"{folder}/blocks").select("part", "block", "n_ids")
    index = ordered_index(sizes, [F.col("part"), F.col("block")], sums=["n_ids"])
    index.select("part", "block", (F.col("running_n_ids") - F.col("n_ids")).alias("before")).write.parquet(f"{folder}/index")


def _decode_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            rules, lengths, sequence, symbols = (np.frombuffer(row[c], "<u4") for c in ("rules", "lengths", "sequence", "symbols"))
            flat, begins = expansions(rules.reshape(-1, 2), lengths)
            known, docs = np.frombuffer(row["doc_ids"], np.int64).reshape(-1, 2).T
            ends = np.cumsum(symbols.astype(np.int64))
            for i in range(0, len(docs), 256):
                ids = [decode(sequence[b - n : b], flat, begins) for b, n in zip(ends[i : i + 256], symbols[i : i + 256].astype(np.int64))]
                sizes = np.array([len(x) for x in ids], np.int64)
                starts = row["before"] + np.cumsum(sizes) - sizes
                row["before"] += int(sizes.sum())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(docs[i : i + 256], mask=known[i : i + 256] == 0), pa.array(starts), pa.array([x.tobytes() for x in ids], pa.binary())],
                    ["doc_id", "start", "ids"],
                )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, start, ids``: the ids as little-endian unsigned 32-bit integers."""
    blocks, index = spark.read.parquet(f"{folder}/blocks"), spark.read.parquet(f"{folder}/index")
    return blocks.join(index, ["part", "block"]).mapInArrow(_decode_blocks, "doc_id long, start long, ids binary")


def run_token_files(spark: SparkSession, root: str) -> DataFrame:
    """Write the token files of all documents, read them back and sum up each document's ids."""
    folder = f"{shared_folder(spark, 'token_files')}/run={new_run_id()}"
    write_token_files(spark.read.parquet(f"{root}/documents.parquet"), folder)
    return read_token_files(spark, folder).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )
