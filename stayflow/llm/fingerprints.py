"""Document fingerprints from prefix polynomial hashes.

``PrefixHashes`` keeps, for a text ``c[0..n)`` and a base ``b``, the sums of ``c[j] * b**j``
over every prefix modulo a prime.  The difference of two entries, divided by a power of the
base, is a hash of the span between them that does not depend on where the span stands.
So two spans are compared in constant time and the longest common extension of two positions
is found by binary search.

A fingerprint is a short text made from these arrays:

* the length and four hashes of the whole text: equal texts have equal fingerprints, others
  differ except with a chance of about 2**-120;
* hashes of leading and trailing spans on a ladder of lengths, in which a binary search finds
  how far two texts agree from either end;
* the smallest hashes among all short spans, a sample of the text's content that two texts
  share in proportion to what they have in common, wherever it stands.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from stayflow.llm.batches import each_text

PRIME = (1 << 31) - 1
# Four unrelated bases below the prime.
BASES = (911382323, 972663749, 1543218731, 285310671)
INVERSES = tuple(pow(b, -1, PRIME) for b in BASES)
SPAN = 16
SAMPLE = 32


def _mod(x: np.ndarray) -> np.ndarray:
    return x - x // PRIME * PRIME


_tables: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    """``base**0 .. base**(n-1)``, from a table that grows by doubling."""
    table = _tables.get(base, np.ones(1, np.uint64))
    while len(table) < n:
        table = np.concatenate([table, _mod(table * np.uint64(pow(base, len(table), PRIME)))])
    _tables[base] = table
    return table[:n]


class PrefixHashes:
    """Prefix arrays of one text, in code points."""

    def __init__(self, text: str, n_bases: int = 2):
        self.codes = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64) + np.uint64(1)
        self.sums = []
        for base in BASES[:n_bases]:
            sums = np.zeros(len(self) + 1, np.uint64)
            np.cumsum(self.terms(base), out=sums[1:])
            self.sums.append(_mod(sums))

    def terms(self, base: int) -> np.ndarray:
        """Each code point times its power of the base, small enough to be added up."""
        terms = self.codes * _powers(base, len(self))
        return terms if len(self) <= 1 << 12 else _mod(terms)  # under 2**52 before, 2**31 after

    def __len__(self) -> int:
        return len(self.codes)

    def span(self, start, end, which: int = 0) -> np.ndarray:
        """Hashes of the spans ``[start, end)`` (numbers or arrays) for one of the bases."""
        sums, inverse = self.sums[which], _powers(INVERSES[which], len(self) + 1)
        return _mod((sums[end] + np.uint64(PRIME) - sums[start]) * inverse[start])

    def same(self, start: int, other: PrefixHashes, other_start: int, length: int) -> bool:
        """Whether two spans of equal length hold the same text."""
        return all(
            self.span(start, start + length, k) == other.span(other_start, other_start + length, k)
            for k in range(len(self.sums))
        )

    def common_extension(self, start: int, other: PrefixHashes, other_start: int) -> int:
        """Length of the longest text that both positions are followed by."""
        low, high = 0, min(len(self) - start, len(other) - other_start)
        while low < high:
            middle = (low + high + 1) // 2
            if self.same(start, other, other_start, middle):
                low = middle
            else:
                high = middle - 1
        return low


# Lengths of the leading and trailing spans in a fingerprint: 1 to 8, then four in each doubling.
LADDER = np.array([*range(1, 8), *(m << k for k in range(1, 60) for m in range(4, 8))], np.int64)


def fingerprint_text(text: str) -> str:
    hashes = PrefixHashes(text, 1)
    n = len(hashes)
    whole = [int(hashes.sums[0][n]), *(int(hashes.terms(b).sum()) % PRIME for b in BASES[1:])]
    ladder = LADDER[: np.searchsorted(LADDER, n, "right")]
    head, tail = hashes.sums[0][ladder], hashes.span(n - ladder, n)
    last = max(0, n - SPAN + 1)
    spans = hashes.span(slice(0, last), slice(n - last + 1, n + 1))
    few = np.unique(np.partition(spans, 2 * SAMPLE)[: 2 * SAMPLE] if last > 2 * SAMPLE else spans)
    if len(few) < SAMPLE:  # a few spans repeat so often that they fill the smallest places
        few = np.unique(spans)
    return f"{n:x}.{_hex(whole)}.{_hex(head)}.{_hex(tail)}.{_hex(few[:SAMPLE])}"


def _hex(numbers) -> str:
    return np.asarray(numbers, ">u4").tobytes().hex()


def _agreement(a: str, b: str) -> int:
    """The longest ladder length at which two rows of hashes agree, by binary search."""
    low, high = 0, min(len(a), len(b)) // 8
    while low < high:
        middle = (low + high + 1) // 2
        if a[8 * middle - 8 : 8 * middle] == b[8 * middle - 8 : 8 * middle]:
            low = middle
        else:
            high = middle - 1
    return int(LADDER[low - 1]) if low else 0


def fingerprint_likeness(a: str, b: str) -> float:
    """How much of two texts is the same, from their fingerprints: 1 for equal texts."""
    if a == b:
        return 1.0
    (n, _, head_a, tail_a, few_a), (m, _, head_b, tail_b, few_b) = a.split("."), b.split(".")
    n, m = int(n, 16), int(m, 16)
    if not n or not m:
        return 0.0
    from_ends = min(_agreement(head_a, head_b) + _agreement(tail_a, tail_b), n, m) / max(n, m)
    spans_a, spans_b = ({few[i : i + 8] for i in range(0, len(few), 8)} for few in (few_a, few_b))
    smallest = sorted(spans_a | spans_b)[:SAMPLE]
    overlap = sum(s in spans_a and s in spans_b for s in smallest) / max(1, len(smallest))
    return max(from_ends, 2 * overlap / (1 + overlap))


@F.arrow_udf(StringType())
def _fingerprint(texts: pa.Array) -> pa.Array:
    return pa.array([fingerprint_text(t) for t in each_text(texts)], pa.string())


@F.arrow_udf(DoubleType())
def _likeness(a: pa.Array, b: pa.Array) -> pa.Array:
    pairs = zip(a.to_pylist(), b.to_pylist())
    return pa.array([None if x is None or y is None else fingerprint_likeness(x, y) for x, y in pairs], pa.float64())


def fingerprint(text: Column) -> Column:
    """Fingerprint of a text column; a null text has the fingerprint of an empty one."""
    return _fingerprint(text)


def likeness(a: Column, b: Column) -> Column:
    """Likeness (0 to 1) of two fingerprint columns; null where either is null."""
    return _likeness(a, b)
