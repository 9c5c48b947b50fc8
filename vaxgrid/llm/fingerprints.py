"""Document fingerprints that estimate containment.

A fingerprint keeps every shingle hash below a fixed fraction of the hash range. Its size
follows the text's, so a short document can be found inside a long one, and two
fingerprints merge into that of both texts' shingles together. The smallest hash is always
kept, so only a text without words has an empty fingerprint.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vaxgrid.llm.text import bind, word_windows, words

SHINGLE_WORDS = 5
ONE_IN = 2


def sketch(hashes: Column, one_in: int = ONE_IN) -> Column:
    """Of a set of shingle hashes the lowest ``1 / one_in`` of the range, and the smallest of all; sorted."""
    low = -(2 ** 63) + 2 ** 64 // one_in
    kept = F.array_distinct(F.array_append(F.filter(hashes, lambda h: h < low), F.array_min(hashes)))
    return F.when(F.size(hashes) > 0, F.array_sort(kept)).otherwise(F.array().cast("array<bigint>"))


def shingle_hashes(text: Column, width: int = SHINGLE_WORDS) -> Column:
    """Hashes of all runs of ``width`` words; a shorter text is one shingle, a text without words has none."""
    return bind(words(text), lambda w: F.when(F.size(w) >= width, word_windows(w, width))
                .when(F.size(w) > 0, F.array(F.xxhash64(F.concat_ws(" ", w)))).otherwise(F.array().cast("array<bigint>")))


def fingerprint(text: Column, width: int = SHINGLE_WORDS, one_in: int = ONE_IN) -> Column:
    """The sketch of a text's shingles. NULL, empty and blank texts give an empty array, equal texts equal ones."""
    return bind(shingle_hashes(text, width), lambda hashes: sketch(hashes, one_in))


def merge(left: Column, right: Column, one_in: int = ONE_IN) -> Column:
    """The fingerprint of two texts' shingles taken together, from their fingerprints."""
    return bind(F.array_union(left, right), lambda hashes: sketch(hashes, one_in))


def containment(part: Column, whole: Column) -> Column:
    """Estimated share of ``part``'s shingles that ``whole`` holds; two empty fingerprints are alike."""
    return F.when(F.size(part) == 0, (F.size(whole) == 0).cast("double")).otherwise(
        F.size(F.array_intersect(part, whole)) / F.size(part))


def likeness(left: Column, right: Column) -> Column:
    """Containment of the smaller fingerprint in the larger one, from 0 to 1."""
    return F.when(F.size(left) <= F.size(right), containment(left, right)).otherwise(containment(right, left))


def as_text(sketch: Column) -> Column:
    """Fingerprint as a string: 16 hexadecimal digits per hash."""
    return F.array_join(F.transform(sketch, lambda h: F.lpad(F.lower(F.hex(h)), 16, "0")), "")
