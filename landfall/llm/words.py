"""Words and word shingles of whole texts as 64-bit hashes, computed in Arrow batches.

A text is cut at byte level, so the cost is a few array passes over its bytes
and no Python object is made per word. Every byte of a multi-byte UTF-8
character is above 0x7F, so a character class that treats all non-ASCII
characters alike is exact on bytes. Texts are taken in blocks of bounded size;
a text longer than a block is a block of its own and is never cut.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 18

_ODD = 0x9E3779B97F4A7C15
_INVERSE = pow(_ODD, -1, 1 << 64)
_U = np.uint64


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits (a bijection, so no value is lost)."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def constants(n: int, seed: int) -> np.ndarray:
    """``n`` odd 64-bit multipliers, the same on every machine."""
    return mix(np.arange(1, n + 1, dtype=_U) * _U(_ODD) + _U(seed)) | _U(1)


def byte_class(separators: bytes) -> np.ndarray:
    """Which byte values belong to words, given those that separate them."""
    table = np.ones(256, dtype=bool)
    table[list(separators)] = False
    return table


#: Words are runs of characters other than space, tab and the line breaks 0x0A-0x0D.
SPACED = byte_class(b" \t\n\x0b\x0c\r")
#: Words are runs of lower-case letters and non-ASCII characters.
LETTERS = byte_class(bytes([*range(0x61), *range(0x7B, 0x80)]))
#: Words are runs of digits, lower-case letters and non-ASCII characters.
ALPHANUMERIC = byte_class(bytes([*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)]))

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_KEEP = np.arange(256, dtype=np.uint8)
_BYTE_VALUE = mix(np.arange(1, 257, dtype=_U) * _U(_ODD))
_powers = [np.ones(1, dtype=_U), np.ones(1, dtype=_U)]


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) < n:
        for k, base in enumerate((_ODD, _INVERSE)):
            steps = np.full(max(n, BLOCK_BYTES + 1), base, dtype=_U)
            steps[0] = 1
            _powers[k] = np.cumprod(steps)
    return _powers[0], _powers[1]


@dataclass
class Words:
    """Words of some texts: hashes, byte spans in ``data``, and each text's first word.

    ``firsts`` has one entry more than there are texts; text ``i`` has the words
    ``firsts[i]`` to ``firsts[i + 1] - 1``.
    """

    data: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    firsts: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.firsts)


def lines_of(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """For each word, its text and the number of its line in that text, from 0."""
    breaks = np.flatnonzero(words.data == 10)
    texts = np.repeat(np.arange(len(words.counts)), words.counts)
    return texts, np.searchsorted(breaks, words.starts) - np.searchsorted(breaks, words.offsets)[texts]


def large_strings(texts: pa.Array) -> pa.Array:
    """The texts with nulls as empty strings and 64-bit offsets."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string())
    return texts.fill_null("") if texts.null_count else texts


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts end to end, and each text's offset in them."""
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    buffer = texts.buffers()[2]
    data = np.frombuffer(buffer, dtype=np.uint8) if buffer is not None and buffer.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def span_hasher(data: np.ndarray) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function of starts and ends that hashes byte spans of ``data``; equal bytes give equal hashes anywhere."""
    powers, inverses = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=_U)
    np.cumsum(_BYTE_VALUE[data] * powers[: len(data)], out=sums[1:])
    return lambda starts, ends: mix((sums[ends] - sums[starts]) * inverses[starts])


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte span."""
    return span_hasher(data)(starts, ends)


def split_words(texts: pa.Array, members: np.ndarray, fold: bool = True) -> Words:
    """Cut texts into words of the byte class ``members``; ``fold`` lower-cases A-Z first."""
    data, offsets = text_bytes(texts)
    data = (_FOLD if fold else _KEEP)[data]
    return cut_words(data, offsets, members[data])


def cut_words(data: np.ndarray, offsets: np.ndarray, member: np.ndarray) -> Words:
    """Words of the texts in ``data``: runs of the bytes that ``member`` marks."""
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = member
    opens = inside[1:-1] & ~inside[:-2]
    closes = inside[1:-1] & ~inside[2:]
    full = np.flatnonzero(np.diff(offsets) > 0)
    opens[offsets[full]] = inside[offsets[full] + 1]
    closes[offsets[full + 1] - 1] = inside[offsets[full + 1]]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return Words(data, hash_spans(data, starts, ends), starts, ends, np.searchsorted(starts, offsets), offsets)


def latin_words(texts: pa.Array) -> Words:
    """Runs of A-Z, a-z and the characters U+00C0 to U+00FF, with only A-Z in lower case."""
    data, offsets = text_bytes(texts)
    data = _FOLD[data]
    # In UTF-8 those characters are the byte 0xC3 and one more.
    lead = data == 0xC3
    member = ((data >= 97) & (data <= 122)) | lead
    member[1:] |= lead[:-1]
    return cut_words(data, offsets, member)


def span_strings(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The byte spans of ``data`` as an Arrow string column."""
    sizes = ends - starts
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
    return pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(data[ranges(starts, sizes)])).cast(pa.string())


def char_grams(words: Words, chosen: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the ``size``-character runs of the chosen words, and how many each has.

    Runs at a word's start or end differ from the same characters elsewhere.
    """
    chars = np.append(np.flatnonzero((words.data & 0xC0) != 0x80), len(words.data))
    first, last = np.searchsorted(chars, words.starts[chosen]), np.searchsorted(chars, words.ends[chosen])
    counts = np.maximum(last - first - size + 1, 0)
    at = np.arange(counts.sum()) + np.repeat(first - np.cumsum(counts) + counts, counts)
    grams = hash_spans(words.data, chars[at], chars[at + size])
    grams[at == np.repeat(first, counts)] ^= _U(0x5851F42D4C957F2D)
    grams[at + size == np.repeat(last, counts)] ^= _U(0x14057B7EF767814F)
    return grams, counts


def find(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each key's place in an ascending table, and whether it is there."""
    if not len(table):
        return np.zeros(len(keys), dtype=np.int64), np.zeros(len(keys), dtype=bool)
    at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return at, table[at] == keys


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each start on, ``sizes`` of them, end to end."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def sums_by(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sums of consecutive groups of rows, of which some may be empty."""
    total = np.zeros((len(values) + 1, *values.shape[1:]))
    np.cumsum(values, axis=0, out=total[1:])
    ends = np.cumsum(counts)
    return total[ends] - total[ends - counts]


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, and each text's first run.

    A text of fewer words gives its whole sequence as one run; a text without
    words gives none.
    """
    counts, n = words.counts, len(words.hashes)
    place = np.arange(n)
    first, last = np.repeat(words.firsts[:-1], counts), np.repeat(words.firsts[1:], counts)
    padded = np.concatenate([words.hashes, np.zeros(size, dtype=_U)])
    total = np.zeros(n, dtype=_U)
    for k, factor in enumerate(constants(size, 11)):
        total += np.where(place + k < last, padded[k : k + n], _U(0)) * factor
    keep = (place + size <= last) | ((place == first) & (last - first < size))
    per_text = np.where(counts > 0, np.maximum(counts - size + 1, 1), 0)
    return mix(total[keep]), np.concatenate([[0], np.cumsum(per_text)])


def distinct(values: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct values in ascending order, with the new first places."""
    sets = [np.unique(values[a:b]) for a, b in zip(firsts[:-1], firsts[1:], strict=True)]
    sizes = [len(x) for x in sets]
    return (np.concatenate(sets) if sets else values[:0]), np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)


def blocks(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = BLOCK_BYTES) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Slices of each batch whose texts hold about ``size`` bytes, with those texts."""
    for batch in batches:
        texts = large_strings(batch.column(column))
        if not len(texts):
            continue
        _, offsets = text_bytes(texts)
        at = 0
        while at < len(texts):
            end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, side="right")) - 1)
            yield batch.slice(at, end - at), texts.slice(at, end - at)
            at = end


def long_lists(values: np.ndarray, firsts: np.ndarray) -> pa.Array:
    """An Arrow list column of 64-bit values, one list for each text."""
    return pa.ListArray.from_arrays(pa.array(firsts, pa.int32()), pa.array(values.view(np.int64)))
