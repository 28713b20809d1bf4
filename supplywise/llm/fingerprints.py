"""Document fingerprints by one-permutation MinHash, in built-in functions only.

Every 5-word shingle is hashed once.  The top bits of a hash choose a bin,
each bin keeps its smallest hash, and an empty bin borrows from the first
full bin in its own pseudo-random order of all bins, so borrowing ends with
the first shingle there is.  Four low bits of each bin are packed into
integers; the likeness of two fingerprints corrects for bits equal by chance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplywise.llm.common import WORD, let

SHINGLE_WORDS = 5
BINS, BIN_BITS = 128, 7
LOW_BITS = 4
# Fields of LOW_BITS bits at the low end of a hash, where being the smallest of a bin leaves no trace.
FIELDS = 11
PER_LONG = 64 // LOW_BITS


def _shingles(text: Column) -> Column:
    words = F.transform(F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0)), lambda w: F.xxhash64(w))

    def runs(hashes: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(hashes) - SHINGLE_WORDS)
        return F.when(
            F.size(hashes) >= SHINGLE_WORDS,
            F.transform(starts, lambda i: F.xxhash64(*[hashes[i + k] for k in range(SHINGLE_WORDS)])),
        ).otherwise(F.array(F.xxhash64(hashes)))

    return let(words, runs)


def _bin(value: Column) -> Column:
    return F.shiftrightunsigned(value, 64 - BIN_BITS)


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text: packed low bits of all bins, as an array of integers.

    Equal texts have equal fingerprints.  A text of fewer than five words is
    one shingle; null, empty and blank texts share the fingerprint of no words.
    """
    # One end mark per bin: larger than every hash of its bin, it stands first only in empty bins.
    rest = (1 << (64 - BIN_BITS)) - 1
    marks = [(b << (64 - BIN_BITS)) | rest for b in range(BINS)]
    ends = F.array(*[F.lit(m - (1 << 64) if m >> 63 else m).cast("long") for m in marks])
    is_end = lambda v: v.bitwiseAND(F.lit(rest)) == rest
    # Which low bits a bin keeps depends on the bin: a text of one shingle still fills it with many different ones.
    shift = lambda at: F.pmod(at, F.lit(FIELDS)).cast("int") * LOW_BITS
    low = lambda v, at: F.call_function("shiftrightunsigned", v, shift(at)).bitwiseAND(F.lit((1 << LOW_BITS) - 1))

    def smallest(ordered: Column) -> Column:
        return F.filter(ordered, lambda v, i: (i == 0) | (_bin(v) != _bin(ordered[F.greatest(i - 1, F.lit(0))])))

    def borrow(at: Column, full: Column) -> Column:
        # An odd factor makes this an order of all bins, different from bin to bin.
        factor = F.xxhash64(at).bitwiseOR(F.lit(1)).bitwiseAND(F.lit(BINS - 1))
        place = lambda v, f: ((_bin(v) - at) * f).bitwiseAND(F.lit(BINS - 1))
        nearest = let(factor, lambda f: F.array_min(F.transform(full, lambda v: place(v, f) * (1 << LOW_BITS) + low(v, at))))
        return nearest.bitwiseAND(F.lit((1 << LOW_BITS) - 1))

    def fill(bins: Column) -> Column:
        full = F.filter(bins, lambda v: ~is_end(v))
        return let(full, lambda f: F.transform(bins, lambda v: F.when(is_end(v), borrow(_bin(v), f)).otherwise(low(v, _bin(v)))))

    def pack(values: Column) -> Column:
        chunk = lambda k: F.slice(values, k * PER_LONG + 1, PER_LONG)
        return F.array(*[
            F.aggregate(chunk(k), F.lit(0).cast("long"), lambda a, v: F.shiftleft(a, LOW_BITS).bitwiseOR(v))
            for k in range(BINS // PER_LONG)])

    ordered = F.sort_array(F.concat(_shingles(F.coalesce(text, F.lit(""))), ends))
    return let(let(let(ordered, smallest), fill), pack)


def likeness(a: Column, b: Column) -> Column:
    """Estimated similarity (0 to 1) of the shingle sets behind two fingerprints of one length."""
    ones = int("1" * PER_LONG, 16)

    def unequal(x: Column, y: Column) -> Column:
        differ = x.bitwiseXOR(y)
        folded = differ
        for k in range(1, LOW_BITS):
            folded = folded.bitwiseOR(F.shiftrightunsigned(differ, k))
        return F.bit_count(folded.bitwiseAND(F.lit(ones)))

    count = F.aggregate(F.zip_with(a, b, unequal), F.lit(0), lambda s, n: s + n)
    chance = 1.0 / (1 << LOW_BITS)
    return F.greatest(F.lit(0.0), ((1 - count / (F.size(a) * float(PER_LONG))) - chance) / (1 - chance))


def as_text(packed: Column) -> Column:
    """A fingerprint as hexadecimal text, one digit per bin."""
    return F.array_join(F.transform(packed, lambda v: F.lpad(F.hex(v), PER_LONG, "0")), "")


def with_fingerprint(docs: DataFrame, text_col: str, out: str) -> DataFrame:
    """``docs`` with the fingerprint of ``text_col`` added as ``out``."""
    return docs.withColumn(out, fingerprint(F.col(text_col)))
