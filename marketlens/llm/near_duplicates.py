"""Near-duplicate documents by MinHash bands, odd sketches and an exact check.

A document is the set of its distinct five-word shingles. Two documents are
linked when their sets overlap by at least a given percentage of their union;
groups are the connected components of the links.

* Documents with equal sets are folded into one *class* before anything else, so
  thousands of exact copies count as one row.
* MinHash values of each class form bands of four, as many as it takes for a pair
  at the threshold to share none with a probability below one in 100,000: 16
  bands at 85 % overlap, 22 at 80 %.
* An *odd sketch* folds 64 MinHash values into a parity bitmap. The population
  count of the XOR of two sketches estimates how many values differ, which
  drops most of the weaker pairs that share a band.
* Pairs that remain are confirmed on the full shingle sets.

Within a band all pairs of a large group would be far too many. First every
member is compared with a few hubs of its band. After the confirmed links are
joined into components, only members of *different* components are paired.

Pairs are never rows of their own. The members of a band fall into blocks of
bounded size, and a *cell* is where two blocks meet: one step compares their
sketches and lists possible partners, the next confirms these on the texts. Each
text goes to a cell once, however many partners it has there.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.components import components
from marketlens.llm.text_arrays import frees_memory, mix, shingle_sets, text_blocks, word_hashes
from marketlens.session import saved

HASHES, BAND_VALUES, SKETCH_WORDS, HUBS = 64, 4, 16, 2
BLOCK_MEMBERS, BLOCK_SHINGLES = 256, 1 << 20
_SIGNATURE = "doc_id long, n_shingles long, class_key binary, sketch array<long>, bands array<long>"


def band_count(percent: int) -> int:
    """Bands of which a pair at the threshold misses all once in 100,000 times at most."""
    return ceil(log(1e-5) / log(1 - min(percent / 100, 0.99) ** BAND_VALUES))


def multipliers(count: int) -> np.ndarray:
    """Two odd factors for each of ``count`` hash functions; more functions leave the first as they are."""
    parts = [np.random.default_rng(7 + i).integers(0, 2**63, (2, HASHES), dtype=np.uint64) for i in range(ceil(count / HASHES))]
    return np.concatenate(parts, axis=1)[:, :count] * np.uint64(2) + np.uint64(1)


def min_hashes(shingles: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function over a set."""
    least = np.full(factors.shape[1], 2**64 - 1, np.uint64)
    for i in range(0, len(shingles), 4096):
        part = (shingles[i : i + 4096] ^ factors[0][:, None]) * factors[1][:, None]
        np.minimum(least, part.min(axis=1), out=least)
    return least


def odd_sketches(signatures: np.ndarray) -> np.ndarray:
    """Parity bitmaps of MinHash signatures: bit = odd number of values hashed to it."""
    salted = mix(signatures ^ (np.arange(HASHES, dtype=np.uint64) << np.uint64(40)))
    bit = salted % np.uint64(64 * SKETCH_WORDS)
    out = np.zeros((len(signatures), SKETCH_WORDS), np.uint64)
    rows = np.repeat(np.arange(len(signatures)), HASHES)
    np.bitwise_xor.at(out, (rows, (bit >> np.uint64(6)).ravel().astype(np.int64)), np.uint64(1) << (bit & np.uint64(63)).ravel())
    return out


def _signatures(percent: int):
    n_bands = band_count(percent)
    factors = multipliers(max(n_bands * BAND_VALUES, HASHES))

    @frees_memory
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in text_blocks(batches):
            sizes, keys, signatures = [], [], []
            for shingles in shingle_sets(*word_hashes(data, offsets)):
                sizes.append(len(shingles))
                keys.append(b"".join(int(mix(shingles * np.uint64(m)).sum(dtype=np.uint64)).to_bytes(8, "little") for m in (3, 5)))
                signatures.append(min_hashes(shingles, factors))
            values = np.array(signatures, np.uint64)
            bands = np.zeros((len(values), n_bands), np.uint64)
            for i, column in enumerate(values[:, : n_bands * BAND_VALUES].reshape(len(values), n_bands, -1).transpose(2, 0, 1)):
                bands = mix(bands ^ column) + np.arange(n_bands, dtype=np.uint64) * np.uint64(i + 1)
            lists = [pa.FixedSizeListArray.from_arrays(pa.array(x.view(np.int64).ravel()), x.shape[1]).cast(pa.list_(pa.int64())) for x in (odd_sketches(values[:, :HASHES]), bands)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), *lists],
                ["doc_id", "n_shingles", "class_key", "sketch", "bands"],
            )

    return run


def _differing(a: str, b: str) -> Column:
    """Bits in which two sketches differ."""
    return reduce(lambda x, y: x + y, [F.bit_count(F.col(a)[i].bitwiseXOR(F.col(b)[i])) for i in range(SKETCH_WORDS)])


def _runs(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.RecordBatch]:
    """All rows of each key, from batches sorted by it."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch.column(key).to_numpy()
        edges = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
        for a, b in zip(edges[:-1], edges[1:]):
            if held and held[0].column(key)[0].as_py() != keys[a]:
                yield pa.concat_batches(held)
                held = []
            held.append(batch.slice(a, b - a))
    if held:
        yield pa.concat_batches(held)


def _matrix(column: pa.ListArray) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def _partners(percent: int):
    """Possible links within each cell: members of two components that sizes and sketches allow.

    A pair that shares several bands is listed in the first of them only.
    """
    most = _most_differing(percent)

    @frees_memory
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell in _runs(batches, "cell"):
            ids, band, block, size, component = (cell.column(c).to_numpy() for c in ("id", "band", "block", "n_shingles", "component"))
            sketch, bands = _matrix(cell.column("sketch")), _matrix(cell.column("bands"))
            one_block = block.min() == block.max()
            partners: dict[int, list[int]] = {}
            for i in range(len(ids)):
                near = (component > component[i]) & (one_block | (block != block[i]))
                near &= 100 * np.minimum(size, size[i]) >= percent * np.maximum(size, size[i])
                near = np.flatnonzero(near)
                near = near[np.bitwise_count(sketch[near] ^ sketch[i]).sum(axis=1, dtype=np.int64) <= most]
                near = near[bands[i][(bands[near] == bands[i]).argmax(axis=1)] == band[i]]
                if len(near):
                    partners.setdefault(i, []).extend(ids[near].tolist())
                    for j in near.tolist():
                        partners.setdefault(j, [])
            if partners:
                rows = list(partners)
                yield pa.RecordBatch.from_arrays(
                    [cell.column("cell").take(pa.array(rows)), pa.array(ids[rows]), pa.array(list(partners.values()), pa.list_(pa.int64()))],
                    ["cell", "id", "partners"],
                )

    return run


def _most_differing(percent: int) -> int:
    """Sketch bits that a pair at the threshold stays under, save for one in 100,000.

    ``d`` differing values flip ``2 d`` random bits, some of them back.
    """
    share, bits = 1 - percent / 100, 64 * SKETCH_WORDS
    most = min(HASHES * share + 4.3 * (HASHES * share * (1 - share)) ** 0.5, HASHES)
    return int(bits / 2 * (1 - (1 - 2 / bits) ** (2 * most))) + 1


def _linked(sets: dict[int, np.ndarray], partners: dict[int, list[int]], percent: int) -> pa.RecordBatch:
    """The pairs of a cell whose shingle sets overlap enough."""
    ids = list(sets)
    codes = np.unique(np.concatenate([sets[i] for i in ids]), return_inverse=True)[1]
    coded = dict(zip(ids, np.split(codes, np.cumsum([len(sets[i]) for i in ids])[:-1])))
    inside = np.zeros(len(codes), bool)
    links = []
    for a, others in partners.items():
        inside[coded[a]] = True
        for b in others:
            both = int(np.count_nonzero(inside[coded[b]]))
            if 100 * both >= percent * (len(coded[a]) + len(coded[b]) - both):
                links.append((a, b))
        inside[coded[a]] = False
    pairs = np.array(links, np.int64).reshape(-1, 2)
    return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])


def _confirm(percent: int):
    """Check the pairs of each cell; rows ``cell, id, partners, text`` come in order of cells."""

    @frees_memory
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, sets, partners = None, {}, {}
        for batch, data, offsets in text_blocks(batches):
            rows = zip(*(batch.column(c).to_pylist() for c in ("cell", "id", "partners")))
            for (at, own, others), shingles in zip(rows, shingle_sets(*word_hashes(data, offsets))):
                if at != cell and sets:
                    yield _linked(sets, partners, percent)
                    sets, partners = {}, {}
                cell, sets[own] = at, shingles
                if others:
                    partners[own] = others
        if sets:
            yield _linked(sets, partners, percent)

    return run


def near_duplicates(documents: DataFrame, percent: int = 85) -> DataFrame:
    """Per document ``doc_id, n_shingles, component_id, kept``; one document of each group is kept.

    ``component_id`` is the smallest ``doc_id`` of the group. A document without
    words (null, empty or blank text) has no shingles and stays alone. Rows that
    repeat a ``doc_id`` each get a row. Rows with a null ``doc_id`` take part
    in no group and are kept. Other columns are ignored.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = saved(texts.mapInArrow(_signatures(percent), _SIGNATURE))
    able = signed.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    classes = saved(
        able.groupBy("class_key").agg(F.min("doc_id").alias("id"), F.min_by(F.struct("n_shingles", "sketch", "bands"), "doc_id").alias("s"))
        .select("class_key", "id", "s.*")
    )
    bands = classes.select("id", "n_shingles", F.explode("bands").alias("band"))
    blocks = F.ceil(F.greatest(F.count(F.lit(1)) / BLOCK_MEMBERS, F.sum("n_shingles") / BLOCK_SHINGLES))
    shared = bands.groupBy("band").agg(F.count(F.lit(1)).alias("members"), blocks.alias("blocks")).filter("members > 1")
    banded = saved(bands.drop("n_shingles").join(shared, "band").join(classes.drop("class_key"), "id"))
    texts = saved(texts.withColumnRenamed("doc_id", "id").join(banded.select("id").distinct(), "id", "left_semi").dropDuplicates(["id"]))

    def confirmed(partners: DataFrame) -> DataFrame:
        """The links among the listed ``cell, id, partners``; every partner has a row in the cell."""
        rows = partners.join(texts, "id").select("cell", "id", "partners", "text")
        return saved(rows.repartition("cell").sortWithinPartitions("cell").mapInArrow(_confirm(percent), "a long, b long"))

    own = F.struct("id", "n_shingles", "sketch")
    hubs = banded.groupBy("band").agg(F.array(*[F.min_by(own, F.xxhash64("id", F.lit(i)) if i else F.col("id")) for i in range(HUBS)]).alias("hubs"))
    near = banded.join(hubs, "band").select("id", "n_shingles", "sketch", F.xxhash64("band", F.pmod(F.xxhash64("id"), "blocks")).alias("cell"), F.explode("hubs").alias("hub"))
    near = near.filter(
        (F.col("id") != F.col("hub.id"))
        & (100 * F.least("n_shingles", "hub.n_shingles") >= percent * F.greatest("n_shingles", "hub.n_shingles"))
        & (_differing("sketch", "hub.sketch") <= _most_differing(percent))
    )
    near = near.groupBy("id", F.col("hub.id").alias("hub")).agg(F.min("cell").alias("cell"))
    ends = F.explode(F.array(F.struct("id", F.col("hub").alias("partner")), F.struct(F.col("hub").alias("id"), F.lit(None).cast("long").alias("partner"))))
    links = confirmed(near.select("cell", ends.alias("end")).groupBy("cell", "end.id").agg(F.collect_set("end.partner").alias("partners")))
    joined = components(links)

    member = banded.join(joined, "id", "left").withColumn("component", F.coalesce("component", "id"))
    split = member.groupBy("band").agg(F.min("component").alias("least"), F.max("component").alias("most")).filter("least != most").select("band")
    member = member.join(split, "band").withColumn("block", F.pmod(F.xxhash64("id"), "blocks"))
    # every block meets every block of its band
    member = member.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    member = member.withColumn("cell", F.xxhash64("band", F.least("block", "other"), F.greatest("block", "other")))
    member = member.select("cell", "id", "band", "block", "n_shingles", "component", "sketch", "bands")
    across = member.repartition("cell").sortWithinPartitions("cell").mapInArrow(_partners(percent), "cell long, id long, partners array<long>")
    links = links.union(confirmed(across))
    groups = components(links)

    result = (
        signed.join(classes.select("class_key", "id"), "class_key", "left")
        .withColumn("id", F.when(F.col("n_shingles") > 0, F.col("id")))
        .join(groups, "id", "left")
        .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "id", "doc_id")).alias("component_id"))
    )
    return result.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def run_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicates(spark.read.parquet(f"{root}/documents.parquet"))
