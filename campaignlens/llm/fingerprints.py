"""Document fingerprints by one-permutation MinHash.

Every word shingle of a text is hashed once.  The hash's leading bits choose
one of ``BINS`` bins and each bin keeps its smallest hash.  A bin that stays
empty copies a filled one, chosen by hashing the bin's number again and again
(optimal densification), so two texts agree on a bin with a probability equal
to the Jaccard similarity of their shingles.  Only the lowest ``BITS`` bits of
each bin are kept; :func:`likeness` corrects for bins that agree by chance.

Everything is a column expression, evaluated by Spark without Python.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

BINS = 512
BITS = 4
SHINGLE = 5
PROBES = 16

BIN_SHIFT = 63 - (BINS - 1).bit_length()
LOW = (1 << BIN_SHIFT) - 1
PER_WORD = 64 // BITS
WHITE_SPACE = " \t\n\x0b\f\r"


def _with(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), body)[0]


def _longs(values: list[int]) -> Column:
    return F.expr("array(" + ",".join(f"{v}L" for v in values) + ")")


def _ints(values: list[int]) -> Column:
    return F.expr("array(" + ",".join(map(str, values)) + ")")


def _probe(attempt: int) -> list[int]:
    """Where each bin looks for a filled one at the given attempt."""
    return [((b * 0x9E3779B1 + attempt * 0x85EBCA77 + 0x165667B1) ** 3 >> 17) % BINS for b in range(BINS)]


def shingle_hashes(text: Column) -> Column:
    """63-bit hashes of a text's five-word shingles, in lower case.

    A text of fewer words is one shingle; a text without words has none.
    """
    cleaned = F.btrim(F.lower(F.coalesce(text, F.lit(""))), F.lit(WHITE_SPACE))

    def shingles(h: Column) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size(h) - SHINGLE, F.lit(0)))
        return F.transform(starts, lambda i: F.xxhash64(
            *[F.get(h, i + k) for k in range(SHINGLE)]).bitwiseAND(F.lit((1 << 63) - 1)))

    def hashed(words: Column) -> Column:
        return F.when(words[0] == "", F.expr("cast(array() as array<bigint>)")).otherwise(
            _with(F.transform(words, lambda w: F.xxhash64(w)), shingles))

    return _with(F.split(cleaned, "[ \\t-\\r]+"), hashed)


def fingerprint(text: Column) -> Column:
    """Fingerprint of a whole text as an array of packed 64-bit integers.

    Null, empty and blank texts have an empty fingerprint.  Equal texts have
    equal fingerprints.
    """
    nothing = _longs([(b << BIN_SHIFT) | LOW for b in range(BINS)])

    def smallest(ordered: Column) -> Column:
        first = F.filter(ordered, lambda x, i: (i == 0) | (
            F.shiftright(x, BIN_SHIFT) != F.shiftright(F.get(ordered, i - 1), BIN_SHIFT)))
        return F.transform(first, lambda x: F.nullif(x.bitwiseAND(F.lit(LOW)), F.lit(LOW)))

    def densify(bins: Column) -> Column:
        filled = F.filter(F.sequence(F.lit(0), F.lit(BINS - 1)), lambda i: F.get(bins, i).isNotNull())

        def fill(known: Column) -> Column:
            def last_resort(i: Column) -> Column:
                order = F.transform(known, lambda j: F.struct(F.xxhash64(i, j), j.alias("bin")))
                return F.get(bins, F.array_min(order)["bin"])

            return F.transform(bins, lambda x, i: F.coalesce(
                x, *[F.get(bins, F.get(_ints(_probe(t)), i)) for t in range(PROBES)], last_resort(i)))

        return _with(filled, fill)

    def pack(bins: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.lit(BINS), F.lit(PER_WORD)), lambda start: F.aggregate(
            F.slice(bins, start, PER_WORD), F.lit(0).cast("bigint"),
            lambda word, x: F.shiftleft(word, BITS).bitwiseOR(x.bitwiseAND(F.lit((1 << BITS) - 1)))))

    def of_shingles(hashes: Column) -> Column:
        bins = _with(F.sort_array(F.concat(hashes, nothing)), smallest)
        return F.when(F.size(hashes) > 0, _with(_with(bins, densify), pack)).otherwise(hashes)

    return _with(shingle_hashes(text), of_shingles)


def likeness(left: Column, right: Column) -> Column:
    """Estimated Jaccard similarity of two fingerprinted texts, from 0 to 1.

    Two texts without words are alike (1), one without words is unlike any
    text with words (0).
    """
    lowest = sum(1 << (BITS * k) for k in range(PER_WORD))
    lowest = lowest - (1 << 64) if lowest >> 63 else lowest

    def unequal(a: Column, b: Column) -> Column:
        return _with(a.bitwiseXOR(b), lambda d: F.bit_count(
            d.bitwiseOR(F.shiftrightunsigned(d, 1)).bitwiseOR(F.shiftrightunsigned(d, 2))
            .bitwiseOR(F.shiftrightunsigned(d, 3)).bitwiseAND(F.lit(lowest))))

    different = F.aggregate(F.zip_with(left, right, unequal), F.lit(0), lambda total, x: total + x)
    chance = 1 / (1 << BITS)
    estimate = ((1 - different / F.lit(BINS)) - chance) / (1 - chance)
    return (F.when((F.size(left) == 0) & (F.size(right) == 0), F.lit(1.0))
            .when((F.size(left) == 0) | (F.size(right) == 0), F.lit(0.0))
            .otherwise(F.greatest(estimate, F.lit(0.0))))


def as_text(packed: Column) -> Column:
    """A fingerprint as hexadecimal digits, one per bin."""
    return F.array_join(F.transform(packed, lambda x: F.lpad(F.hex(x), 16, "0")), "")
