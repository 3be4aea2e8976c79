"""Fill-in-the-middle training texts, made and undone by moving bytes.

A text is cut twice between units (words with the white space before them) and its
three parts change places around marks, so that a model learns to write the middle
last. All texts of a block move at once: every part has one displacement, a
difference array holds the change of displacement where a part begins, and its
running sum tells each byte where it goes. A numpy scatter builds the outputs. To
restore texts, the same sums are formed from the marks found in the output, and a
gather reads the bytes back in their old order.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from marketlens.llm.text_arrays import text_blocks

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
WINDOW = 1 << 20  # bytes whose places are worked out at a time
_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True
_NAME = np.zeros(256, bool)
_NAME[list(b"PSM")] = True


def unit_ends(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each unit ends, and the texts' offsets among the units.

    A unit is a run of white space with the word after it, or the white space at the end of a text.
    """
    blank = _SPACE[data]
    last = ~blank
    last[:-1] &= blank[1:]
    last[offsets[1:][np.diff(offsets) > 0] - 1] = True
    ends = np.flatnonzero(last) + 1
    return ends, np.searchsorted(ends, offsets, "right")


def find_marks(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Positions of all marks that lie within one text."""
    if len(data) < 3:
        return np.zeros(0, np.int64)
    at = np.flatnonzero((data[:-2] == PREFIX[0]) & _NAME[data[1:-1]] & (data[2:] == PREFIX[2]))
    return at[offsets[np.searchsorted(offsets, at, "right")] >= at + 3]


def places(size: int, starts: np.ndarray, shifts: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
    """For each window of ``size`` bytes the place of every byte, moved by its part's shift.

    ``starts`` is in order; of several parts that start at one byte, the last holds it.
    """
    changes, shift = np.diff(shifts, prepend=0), 0
    for a in range(0, size, WINDOW):
        b = min(a + WINDOW, size)
        i, j = np.searchsorted(starts, [a, b])
        moved = np.zeros(b - a, np.int64)
        np.add.at(moved, starts[i:j] - a, changes[i:j])
        moved[0] += shift
        np.cumsum(moved, out=moved)
        shift = moved[-1]
        yield slice(a, b), moved + np.arange(a, b)


def _interleave(*columns: np.ndarray) -> np.ndarray:
    return np.stack(columns, axis=1).ravel()


def rearrange(data: np.ndarray, offsets: np.ndarray, first: np.ndarray, second: np.ndarray, form: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Outputs and their offsets for texts cut at ``first`` and ``second``.

    ``form`` is 0 for an unchanged text, 1 for prefix, suffix, middle and 2 for
    suffix, prefix, middle.
    """
    start, end = offsets[:-1], offsets[1:]
    formed = form > 0
    to = np.concatenate([[0], np.cumsum(end - start + 9 * formed)])
    begin = to[:-1]
    prefix_to = np.where(form == 2, begin + 6 + end - second, begin + 3)
    suffix_to = np.where(form == 2, begin + 3, begin + 6 + first - start)
    middle_to = begin + 9 + (first - start) + (end - second)
    shifts = [np.where(formed, s, begin - start) for s in (prefix_to - start, middle_to - first, suffix_to - second)]
    out = np.empty(to[-1], np.uint8)
    for window, place in places(len(data), _interleave(start, first, second), _interleave(*shifts)):
        out[place] = data[window]
    for mark, place in ((PREFIX, prefix_to), (SUFFIX, suffix_to), (MIDDLE, middle_to)):
        for i, byte in enumerate(mark):
            out[place[formed] - 3 + i] = byte
    return out, to


def put_back(data: np.ndarray, offsets: np.ndarray, form: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts that ``rearrange`` was given, from its outputs and their forms."""
    start, end = offsets[:-1], offsets[1:]
    formed = form > 0
    marks = find_marks(data, offsets)
    nth = np.searchsorted(marks, start[formed])
    inner, last = end.copy(), end.copy()  # second and third mark; an unchanged text is one part
    inner[formed], last[formed] = marks[nth + 1], marks[nth + 2]
    one, two = start + 3 * formed, inner + 3 * formed
    prefix, prefix_end = np.where(form == 2, two, one), np.where(form == 2, last, inner)
    suffix, suffix_end = np.where(form == 2, one, two), np.where(form == 2, inner, last)
    middle = last + 3 * formed
    to = np.concatenate([[0], np.cumsum(end - start - 9 * formed)])
    middle_to = to[:-1] + prefix_end - prefix
    suffix_to = middle_to + end - middle
    out = np.empty(to[-1], np.uint8)
    starts = _interleave(to[:-1], middle_to, suffix_to)
    for window, place in places(len(out), starts, _interleave(prefix, middle, suffix) - starts):
        out[window] = data[place]
    return out, to


def _strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(pa.string(), len(offsets) - 1, [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)])


FORMS = np.array(["plain", "psm", "spm"], object)


def fill_in_middle(documents: DataFrame, seed: int = 42, percent: int = 50, suffix_first: int = 80) -> DataFrame:
    """``doc_id, n, form, prefix_chars, middle_chars, output`` for every row of ``documents``.

    ``percent`` of the texts are rearranged, and of these ``suffix_first`` percent as
    ``spm`` (suffix, prefix, middle), the others as ``psm``. ``n`` counts units. The
    cuts and the form depend on ``seed`` and ``doc_id`` only, so repeated rows get
    equal outputs. A text that is null, empty or holds a mark stays as it is
    (``plain``, null lengths; null becomes empty). A null ``doc_id`` draws like an
    empty one. Other columns are ignored.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in text_blocks(batches):
            draw = np.asarray(batch.column("draws").flatten()).reshape(-1, 4)
            ends, units = unit_ends(data, offsets)
            n, start = np.diff(units), offsets[:-1]
            form = np.where(draw[:, 2] % 100 >= percent, 0, np.where(draw[:, 3] % 100 < suffix_first, 2, 1))
            form[np.searchsorted(offsets, find_marks(data, offsets), "right") - 1] = 0
            form[n == 0] = 0
            cuts = np.sort(draw[:, :2] % (n + 1)[:, None], axis=1).T
            before = np.concatenate([[0], ends])
            first, second = (np.where(cut > 0, before[units[:-1] + cut], start) for cut in cuts)
            out, to = rearrange(data, offsets, first, second, form)
            lead = (data & 0xC0) != 0x80  # one for each code point
            chars = [[int(np.count_nonzero(lead[a:b])) if f else None for a, b, f in zip(x, y, form)] for x, y in ((start, first), (first, second))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n), pa.array(FORMS[form], pa.string()), *(pa.array(c, pa.int64()) for c in chars), _strings(out, to)],
                ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"],
            )

    doc_id = F.col("doc_id").cast("long")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))).cast("binary"), 256)
    draws = F.array(*[F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)])
    schema = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"
    return documents.select(doc_id.alias("doc_id"), "text", draws.alias("draws")).mapInArrow(run, schema)


def restore_texts(outputs: DataFrame) -> DataFrame:
    """Add ``restored``, the text before rearrangement, from the columns ``output`` and ``form``."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in text_blocks(batches, "output"):
            names = np.array(batch.column("form").to_pylist(), object)
            restored = _strings(*put_back(data, offsets, (names == "psm") + 2 * (names == "spm")))
            yield pa.RecordBatch.from_arrays([*batch.columns, restored], [*batch.schema.names, "restored"])

    kept = outputs.drop("restored")
    return kept.mapInArrow(run, StructType([*kept.schema, StructField("restored", StringType())]))


def run_fill_in_middle(spark: SparkSession, root: str) -> DataFrame:
    """Rearrange all documents, restore them from the outputs and give digests of both."""
    done = restore_texts(fill_in_middle(spark.read.parquet(f"{root}/documents.parquet")))
    digests = [F.sha2(F.col(c).cast("binary"), 256).alias(f"{c}_sha256") for c in ("output", "restored")]
    return done.select("doc_id", "n", "form", "prefix_chars", "middle_chars", *digests)
