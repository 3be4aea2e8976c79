"""Removal of long repeated passages by a distributed merge sort of suffixes.

Every byte covered by a ``length``-byte string that also starts earlier in the
corpus is removed; the first occurrence stays. Sorting the suffixes of all
positions would write the corpus a hundred times over, so suffixes start only at
*anchors*: the smallest hashed ``CORE``-byte string of each ``length``-byte
window. Equal windows have equal anchors, so no repeat is missed.

1. Each anchor is matched by its core and its whole surroundings. A repeat of
   both settles the anchor: all its windows occur earlier. A core that occurs
   in one surrounding only has no further repeats.
2. The remaining anchors lie at the edges of repeats. Every task sorts their
   suffixes, front-codes the sorted run and sends it to the task that owns the
   core. There a loser tree merges the runs; it keeps the common prefix of each
   run's head with the last winner and compares only bytes beyond it.
3. The common prefixes that the merge yields, with hashes of the bytes to the
   left, tell for every window whether an equal one starts earlier.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.text_arrays import BYTE_CODE, frees_memory, mix, powers, text_blocks
from marketlens.session import saved

CORE = 32
_NONE = np.uint64(2**64 - 1)


def _sliding(values: np.ndarray, width: int, pick) -> np.ndarray:
    """``pick`` (minimum or maximum) over each ``width`` consecutive values."""
    have = 1
    while 2 * have <= width:
        values = pick(values[:-have], values[have:])
        have *= 2
    return pick(values[: len(values) - (width - have)], values[width - have :]) if width > have else values


def _inverse_powers(n: int) -> np.ndarray:
    base = int(powers(2)[1])
    steps = np.full(n, pow(base, -1, 2**64), np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


class _Hashes:
    """Hashes of any substring of a block, from one pass over its bytes."""

    inverse = np.ones(0, np.uint64)

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(BYTE_CODE[data] * powers(len(data)), out=self.sums[1:])
        if len(_Hashes.inverse) < len(data) + 1:
            _Hashes.inverse = _inverse_powers(len(data) + 1)

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return (self.sums[end] - self.sums[start]) * _Hashes.inverse[start]


def _anchors(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, _Hashes]:
    """Anchor positions of a block with their core hashes."""
    hashes = _Hashes(data)
    if len(data) < length:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), hashes
    n = len(data) - CORE + 1
    core = mix((hashes.sums[CORE:] - hashes.sums[:n]) * _Hashes.inverse[:n])
    width = length - CORE + 1
    least = _sliding(core, width, np.minimum)
    cut = offsets[1:-1]
    crossing = np.zeros(len(least) + 1, np.int32)
    np.add.at(crossing, np.clip(cut - length + 1, 0, len(least)), 1)
    np.add.at(crossing, np.clip(cut, 0, len(least)), -1)
    least[np.cumsum(crossing[:-1]) > 0] = 0
    padded = np.concatenate([np.zeros(width - 1, np.uint64), least, np.zeros(width - 1, np.uint64)])
    at = np.flatnonzero(core == _sliding(padded, width, np.maximum))
    return at, core[at], hashes


def _mark(length: int):
    reach = length - CORE

    @frees_memory
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in text_blocks(batches):
            at, core, hashes = _anchors(data, offsets, length)
            doc = np.searchsorted(offsets, at, "right") - 1
            left = np.maximum(offsets[doc], at - reach)
            right = np.minimum(offsets[doc + 1], at + length)
            around = mix(hashes.of(left, right) ^ (right - at).astype(np.uint64) ^ ((at - left).astype(np.uint64) << np.uint64(32)))
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)[doc]
            place = at - offsets[doc]
            order = np.lexsort((place, ids, around, core))
            again = np.zeros(len(at), bool)
            again[order[1:]] = (core[order[1:]] == core[order[:-1]]) & (around[order[1:]] == around[order[:-1]])
            yield pa.RecordBatch.from_arrays(
                [pa.array(x) for x in (core.view(np.int64), around.view(np.int64), ids, place.astype(np.int32), again)],
                ["core", "around", "doc_id", "place", "settled"],
            )

    return run


@frees_memory
def _match(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Settle anchors that repeat with their surroundings; keep those whose core has several."""
    held = [b for b in batches if b.num_rows]
    if not held:
        return
    rows = pa.Table.from_batches(held)
    del held
    core, around, ids, place, settled = (rows.column(i).to_numpy() for i in range(5))
    order = np.lexsort((place, ids, around, core))
    core, around = core[order], around[order]
    new_core = np.ones(len(order), bool)
    new_core[1:] = core[1:] != core[:-1]
    new = new_core.copy()
    new[1:] |= around[1:] != around[:-1]
    group = np.cumsum(new_core) - 1
    several = np.bincount(group, new)[group] > 1
    done = ~new | settled[order]
    keep = done | several
    yield pa.RecordBatch.from_arrays(
        [pa.array(x) for x in (ids[order][keep], place[order][keep], done[keep])], ["doc_id", "place", "settled"]
    )


def front_code(suffixes: np.ndarray) -> tuple[np.ndarray, bytes]:
    """Shared prefix lengths of sorted rows of equal width, and the bytes beyond them."""
    width = suffixes.shape[1]
    differ = suffixes[1:] != suffixes[:-1]
    shared = np.where(differ.any(axis=1), differ.argmax(axis=1), width)
    shared = np.concatenate([np.zeros(min(1, len(suffixes)), np.int64), shared])
    return shared, suffixes[np.arange(width) >= shared[:, None]].tobytes()


def _runs(length: int, slots: int):
    """Sorted, front-coded runs of the open anchors' suffixes, one for each owner."""
    reach = length - CORE

    def pack(ids: list, places: list, parts: list) -> Iterator[pa.RecordBatch]:
        if not ids:
            return
        around = np.concatenate(parts)
        doc, place = np.concatenate(ids), np.concatenate(places)
        right, left = np.ascontiguousarray(around[:, reach:]), around[:, :reach]
        # bytes from the anchor to the end of its text, as far as a window may reach
        ahead = np.count_nonzero(right, axis=1).astype(_counts(length))
        slot = (BYTE_CODE[right[:, :CORE]] * powers(CORE)).sum(axis=1, dtype=np.uint64)
        slot = (mix(slot) % np.uint64(slots)).astype(np.int64)
        order = np.lexsort((np.argsort(np.argsort(right.view(f"S{length}").ravel(), kind="stable")), slot))
        cuts = np.flatnonzero(np.diff(slot[order], prepend=-1, append=-1))
        out = []
        for a, b in zip(cuts[:-1], cuts[1:]):
            own = order[a:b]
            shared, rest = front_code(right[own])
            out.append((int(slot[own[0]]), shared.astype(_counts(length)).tobytes(), rest, left[own].tobytes(), ahead[own].tobytes(), doc[own].tobytes(), place[own].tobytes()))
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*out)], ["slot", "shared", "rest", "left", "ahead", "docs", "places"])

    @frees_memory
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, places, parts, held = [], [], [], 0
        for batch, data, offsets in text_blocks(batches):
            lists = batch.column("places")
            counts = lists.value_lengths().fill_null(0).to_numpy()
            at = lists.flatten().to_numpy().astype(np.int64)
            if not len(at):
                continue
            doc = np.repeat(np.arange(batch.num_rows), counts)
            spot = (at + offsets[doc])[:, None] + np.arange(-reach, length)
            within = (spot >= offsets[doc][:, None]) & (spot < offsets[doc + 1][:, None])
            # one more than the byte, so that 0 marks what lies outside the text
            parts.append(np.where(within, data[np.clip(spot, 0, len(data) - 1)] + np.uint8(1), np.uint8(0)))
            ids.append(batch.column("doc_id").fill_null(0).to_numpy()[doc])
            places.append(at)
            held += len(at)
            if held > 50_000:
                yield from pack(ids, places, parts)
                ids, places, parts, held = [], [], [], 0
        yield from pack(ids, places, parts)

    return run


def _counts(width: int) -> type:
    """The type that stores lengths up to ``width``."""
    return np.uint8 if width < 256 else np.uint32


def _decoded(shared: bytes, rest: bytes, width: int) -> Iterator[tuple[int, bytes]]:
    """Each suffix of a front-coded run with the prefix it shares with the one before."""
    last, at = b"", 0
    for n in np.frombuffer(shared, _counts(width)).tolist():
        last = last[:n] + rest[at : at + width - n]
        at += width - n
        yield n, last


def merge_runs(runs: list[tuple[bytes, bytes]], width: int) -> Iterator[tuple[int, int]]:
    """Merge front-coded runs: per suffix in order its run and the prefix shared with the last.

    Inner nodes of the tree hold losers with the length of the prefix that they
    share with the suffix that beat them. Of two candidates measured against the
    same earlier winner, the one that shares more with it is smaller; only equal
    lengths need a look at the bytes, and only from there on.
    """
    k = 1
    while k < len(runs):
        k *= 2
    readers = [_decoded(a, b, width) for a, b in runs]
    heads: list[bytes | None] = [None] * k
    shares = [0] * k
    losers = [0] * k

    def advance(i: int) -> None:
        shares[i], heads[i] = next(readers[i], (-1, None)) if i < len(readers) else (-1, None)

    def play(a: int, b: int) -> tuple[int, int]:
        """Winner and loser; the loser's shared prefix is then the one with the winner."""
        if shares[a] != shares[b]:
            return (a, b) if shares[a] > shares[b] else (b, a)
        x, y, n = heads[a], heads[b], shares[a]
        if x is None or y is None:
            return (a, b) if y is None else (b, a)
        while n < width and x[n] == y[n]:
            n += 1
        if n == width or x[n] < y[n]:
            shares[b] = n
            return a, b
        shares[a] = n
        return b, a

    def build(node: int) -> int:
        if node >= k:
            advance(node - k)
            return node - k
        winner, losers[node] = play(build(2 * node), build(2 * node + 1))
        return winner

    best = build(1)
    while heads[best] is not None:
        yield best, shares[best]
        advance(best)
        node = (best + k) // 2
        while node:
            best, losers[node] = play(best, losers[node])
            node //= 2


def _edges(length: int):
    """Merge the runs of a partition and bound the repeated windows at each anchor."""
    reach = length - CORE

    @frees_memory
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [r for b in batches for r in b.to_pylist()]
        if not rows:
            return
        merged = np.array(list(merge_runs([(r["shared"], r["rest"]) for r in rows], length)), np.int64)
        # the suffixes of a run leave the merge in the run's order
        order = np.argsort(np.argsort(merged[:, 0], kind="stable"), kind="stable")
        shared = merged[:, 1]
        doc, place = (np.concatenate([np.frombuffer(r[c], np.int64) for r in rows])[order] for c in ("docs", "places"))
        left = np.concatenate([np.frombuffer(r["left"], np.uint8).reshape(-1, reach) for r in rows])[order]
        ahead = np.concatenate([np.frombuffer(r["ahead"], _counts(length)) for r in rows])[order]
        del rows
        earliest = np.empty(len(order), np.int64)
        earliest[np.lexsort((place, doc))] = np.arange(len(order))
        furthest, nearest = np.full(len(order), -1), np.full(len(order), -1)
        before = np.zeros(len(order), np.uint64)
        open_left = np.ones(len(order), bool)
        for back in range(reach + 1):
            if back:
                byte = left[:, reach - back]
                open_left &= byte > 0
                before = mix(before * np.uint64(31) + byte)
            # windows that start `back` bytes before the anchor, in classes of equal text
            same = np.cumsum(shared < length - back).astype(np.uint64)
            key = mix(same + before)
            # both ends of a window lie inside its text
            own = np.flatnonzero(open_left & (ahead >= length - back))
            own = own[np.lexsort((earliest[own], key[own]))]
            repeat = own[1:][key[own[1:]] == key[own[:-1]]]
            furthest[repeat] = back
            nearest[repeat[nearest[repeat] < 0]] = back
        hit = np.flatnonzero(furthest >= 0)
        yield pa.RecordBatch.from_arrays(
            [pa.array(x) for x in (doc[hit], place[hit] - furthest[hit], place[hit] - nearest[hit] + length)],
            ["doc_id", "start", "end"],
        )

    return run


def _merged(starts: np.ndarray, ends: np.ndarray, size: int) -> list[tuple[int, int]]:
    """Union of spans, clipped to a text of ``size`` bytes."""
    if not len(starts):
        return []
    order = np.argsort(starts, kind="stable")
    starts, ends = np.maximum(starts[order], 0), np.maximum.accumulate(np.minimum(ends[order], size))
    first = np.concatenate([[True], starts[1:] > ends[:-1]])
    return list(zip(starts[first].tolist(), ends[np.append(first[1:], True)].tolist()))


def _cut(length: int):
    reach = length - CORE

    @frees_memory
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(i, 256) for b in batches for i in range(0, b.num_rows, 256)):
            sizes, left, removed = [], [], []
            texts = batch.column("text").cast(pa.binary()).fill_null(b"").to_pylist()
            lists = (batch.column(c).to_pylist() for c in ("settled", "starts", "ends"))
            for raw, settled, starts, ends in zip(texts, *lists):
                settled = np.array(settled or [], np.int64)
                starts = np.concatenate([settled - reach, np.array(starts or [], np.int64)])
                ends = np.concatenate([settled + length, np.array(ends or [], np.int64)])
                spans = _merged(starts, ends, len(raw))
                edges = [0, *(x for span in spans for x in span), len(raw)]
                left.append(b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2])))
                removed.append([{"start": a, "end": b} for a, b in spans])
                sizes.append(len(raw))
            span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(left, pa.binary()), pa.array(removed, pa.list_(span)), batch.column("carried")],
                ["doc_id", "n_bytes", "kept", "removed", "carried"],
            )

    return run


def remove_repeats(documents: DataFrame, length: int = 100, carry: Sequence[str] = ()) -> DataFrame:
    """Per document the bytes left and the removed spans: ``doc_id, n_bytes, kept, removed, carried``.

    ``kept`` is binary, as a repeat may begin or end inside a character. Earlier
    means a smaller ``doc_id``, or an earlier start in the same document. Null
    texts are empty; shorter texts stay whole; rows with a null ``doc_id`` stay
    whole and remove nothing elsewhere. Rows that repeat a ``doc_id`` count as
    one document. ``carried`` is a struct of the columns named in ``carry``; others
    are ignored.
    """
    if length <= CORE:
        raise ValueError(f"length must exceed {CORE}")
    slots = max(int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1)
    carried = F.struct(*[F.col(c) for c in carry]) if carry else F.lit(None).cast("boolean")
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text", carried.alias("carried"))
    marks = (
        texts.filter("doc_id IS NOT NULL")
        .select("doc_id", "text")
        .mapInArrow(_mark(length), "core long, around long, doc_id long, place int, settled boolean")
        .repartition(slots, "core")
        .mapInArrow(_match, "doc_id long, place int, settled boolean")
    )
    marks = saved(
        marks.groupBy("doc_id").agg(
            F.collect_set(F.when(F.col("settled"), F.col("place"))).alias("settled"),
            F.collect_set(F.when(~F.col("settled"), F.col("place"))).alias("places"),
        )
    )
    # both uses below read the same columns, so Spark shuffles the texts once
    marked = texts.join(marks, "doc_id", "left")
    edges = (
        marked.mapInArrow(_runs(length, slots), "slot long, shared binary, rest binary, left binary, ahead binary, docs binary, places binary")
        .repartition(slots, "slot")
        .mapInArrow(_edges(length), "doc_id long, start long, end long")
        .groupBy("doc_id")
        .agg(F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends"))
    )
    kind = texts.schema["carried"].dataType.simpleString()
    return marked.join(edges, "doc_id", "left").mapInArrow(
        _cut(length), f"doc_id long, n_bytes long, kept binary, removed array<struct<start:long,end:long>>, carried {kind}"
    )


@frees_memory
def _decoded_text(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [kept.as_py().decode(errors="ignore") for kept in batch.column("kept")]
        yield pa.RecordBatch.from_arrays([pa.array(texts, pa.string()), *batch.columns[1:]], ["text", "changed", "carried"])


def clean_documents(documents: DataFrame, length: int = 100) -> DataFrame:
    """The documents with repeats cut out of ``text``, and whether a row ``changed``.

    Characters cut in half go as well. A null text becomes empty.
    """
    others = [c for c in documents.columns if c != "text"]
    cut = remove_repeats(documents, length, others)
    kind = cut.schema["carried"].dataType.simpleString()
    texts = cut.select("kept", (F.size("removed") > 0).alias("changed"), "carried").mapInArrow(_decoded_text, f"text string, changed boolean, carried {kind}")
    return texts.select(*[F.col("text") if c == "text" else F.col("carried")[c].alias(c) for c in documents.columns], "changed")


def run_repeat_removal(spark: SparkSession, root: str) -> DataFrame:
    """Digest of ``remove_repeats`` over all documents: sizes, span count and hash of what is kept."""
    result = remove_repeats(spark.read.parquet(f"{root}/documents.parquet"))
    return result.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).cast("long").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
