"""Token ids of whole texts, with a cache of word parts in front of the tokenizer."""

from __future__ import annotations

import os
from codecs import charmap_decode
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

END_ID = 1
ENCODED_BYTES = 4 << 20
_CACHED_PARTS = 500_000

_SPACE, _LETTER, _SIGN, _OTHER = range(4)
_KIND = np.full(256, _OTHER, np.uint8)
# An apostrophe may belong to a contraction, a bracket to a special token.
_KIND[list(b'0123456789.,;:!?()*%&$#@/+=-"|')] = _SIGN
_KIND[[9, 10, 13, 32]] = _SPACE
_KIND[[*range(65, 91), *range(97, 123)]] = _LETTER
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
# The bytes of a to z and of ß to ÿ without the division sign
_LETTER_BYTES = bytes([*range(97, 123), 0xC3, *range(0x9F, 0xB7), *range(0xB8, 0xC0)])


def default_tokenizer() -> str:
    """The word-level BPE file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _runs(changed: np.ndarray, inside: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where parts begin: at a change and at the start of a text, but never on white space."""
    first = inside.copy()
    first[1:] &= changed
    edges = offsets[:-1][offsets[:-1] < len(first)]
    first[edges] = inside[edges]
    return first


def word_parts(data: np.ndarray, offsets: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """The parts of all texts in a row, and the texts' offsets among them.

    A word is cut into runs of letters, in lower case, and runs of signs and digits. Letters
    are those that any normal form leaves alone and that have one lower case: A-Z and accented
    Latin ones. A word with any other character is one part and stays as it is.
    """
    kind, lower = _KIND[data], _LOWER[data]
    accented = np.flatnonzero(data[:-1] == 0xC3)
    second = data[accented + 1]
    letter = (second != 0x97) & (second != 0xB7)
    accented, second = accented[letter], second[letter]
    kind[accented] = kind[accented + 1] = _LETTER
    lower[accented[second < 0x9F] + 1] += 32
    inside = kind != _SPACE
    other = kind == _OTHER
    if other.any():
        words = np.flatnonzero(_runs(~inside[:-1], inside, offsets))
        whole = np.repeat(np.logical_or.reduceat(other, words), np.diff(words, append=len(data)))
        at = np.flatnonzero(whole & inside[words[0] :]) + words[0]
        kind[at], lower[at] = _OTHER, data[at]
    first = _runs(kind[1:] != kind[:-1], inside, offsets)
    lower = lower[inside]
    begins = np.append(np.flatnonzero(first[inside]), len(lower)).astype(np.int32)
    parts = pa.Array.from_buffers(pa.binary(), len(begins) - 1, [None, pa.py_buffer(begins), pa.py_buffer(lower)])
    return parts, np.searchsorted(np.flatnonzero(first), offsets)


def _joined(ids: np.ndarray, ends: np.ndarray, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The stretches ``which`` of ``ids`` in a row, and where each of them ends."""
    sizes = np.diff(ends, prepend=0)[which]
    stops = np.cumsum(sizes)
    return ids[np.repeat(ends[which] - stops, sizes) + np.arange(sizes.sum())], stops


class WordEncoder:
    """Encodes texts by the parts of their words, each distinct part of a block once.

    Only for tokenizers that lower-case, drop white space and split letters from signs, so
    that the ids of a text are those of its parts in a row. A new part made of letters goes
    straight to the BPE model, which skips the tokenizer's patterns; any other is encoded whole.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        as_bytes = ByteLevel(add_prefix_space=False, use_regex=False)
        symbols = [chr(i) for i in range(256)]
        for c in map(chr, range(0xC0, 0x100)):
            for byte, symbol in zip(c.encode(), as_bytes.pre_tokenize_str(c)[0][0]):
                symbols[byte] = symbol
        self.symbols = "".join(symbols)
        # known parts, their ids in a row and where those of each part end; no part is a space, which stands for the end id
        self.parts, self.ids, self.ends = pa.array([b" "]), np.array([END_ID], "<u4"), np.array([1])

    def _learn(self, new: pa.Array) -> None:
        tokenize, parts = self.model.tokenize, new.to_pylist()
        found = [
            None if part.translate(None, _LETTER_BYTES) else [t.id for t in tokenize(charmap_decode(part, "strict", self.symbols)[0])]
            for part in parts
        ]
        others = [i for i, ids in enumerate(found) if ids is None]
        for i, encoded in zip(others, self.tokenizer.encode_batch_fast([parts[i].decode() for i in others], add_special_tokens=False)):
            found[i] = encoded.ids
        self.parts = pa.concat_arrays([self.parts, new])
        self.ends = np.append(self.ends, np.cumsum([*map(len, found)], dtype=np.int64) + len(self.ids))
        self.ids = np.append(self.ids, np.fromiter(chain.from_iterable(found), "<u4"))

    def encode_block(self, data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
        """Ids of each text, then the end id, for texts given as UTF-8 bytes and offsets."""
        parts, text_ends = word_parts(data, offsets)
        parts = parts.dictionary_encode()
        known = pc.index_in(parts.dictionary, self.parts)
        if len(self.parts) > _CACHED_PARTS:
            # parts of these texts are the likeliest to come again
            kept = np.append(0, known.drop_null())
            self.parts = self.parts.take(pa.array(kept))
            self.ids, self.ends = _joined(self.ids, self.ends, kept)
            known = pc.index_in(parts.dictionary, self.parts)
        place = known.fill_null(-1).to_numpy().copy()
        place[place < 0] = len(self.parts) + np.arange(known.null_count)
        if known.null_count:
            self._learn(parts.dictionary.filter(known.is_null()))
        ids, stops = _joined(self.ids, self.ends, np.insert(place[parts.indices.to_numpy()], text_ends[1:], 0))
        return np.split(ids, stops[text_ends[1:] + np.arange(len(text_ends) - 1)][:-1])

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text, then the end id, as unsigned 32-bit integers."""
        raw = [t.encode() for t in texts]
        return self.encode_block(np.frombuffer(b"".join(raw), np.uint8), np.cumsum([0, *map(len, raw)]))


@lru_cache(maxsize=2)
def encoder(path: str) -> WordEncoder:
    """One encoder for each worker process and file."""
    return WordEncoder(path)
