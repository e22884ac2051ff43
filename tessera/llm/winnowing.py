"""Document fingerprints by winnowing: a few positioned hashes that any long shared passage has in common.

A rolling hash runs over every GRAM successive words. Of every WINDOW successive
hashes the smallest is kept, the rightmost one of equals, with the position of its
first word. So two texts that share a passage of at least GUARANTEE words share a
mark inside it, wherever it stands in either text. All steps are array expressions
over one row: no text is shuffled, and the work grows with its length.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

GRAM = 5  # words under one hash
WINDOW = 8  # hashes of which one is kept; a power of two
GUARANTEE = GRAM + WINDOW - 1
SHIFT = 7  # bits between the words of a run; the upper half of a hash depends on all of them
BLANKS = r"[ \t-\r]+"
UPPER, LOWER = 0x7FFFFFFF_00000000, 0xFFFFFFFF


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _from(items: Column, start: int) -> Column:
    return F.slice(items, start + 1, F.size(items))


def _rolled(words: Column) -> Column:
    """One hash per run of GRAM words; a text with fewer words is filled up to a single run."""
    def fill(hashes: Column) -> Column:
        missing = F.when(F.size(hashes) > 0, GRAM - F.size(hashes)).otherwise(0)
        return F.concat(hashes, F.array_repeat(F.lit(0).cast("bigint"), missing))

    def roll(hashes: Column) -> Column:
        grams = hashes
        for step in range(1, GRAM):  # move on by a few bits, then take in the next word
            grams = F.zip_with(grams, _from(hashes, step), lambda gram, word: F.shiftleft(gram, SHIFT).bitwiseXOR(word))
        return F.slice(grams, 1, F.greatest(F.size(hashes) - GRAM + 1, F.lit(0)))

    return _let(_let(F.transform(words, lambda w: F.xxhash64(w)), fill), roll)


def _smallest(keys: Column, width: int = WINDOW) -> Column:
    """The least key of each run of ``width`` keys, or of all if there are fewer; runs double in length."""
    if width == 1:
        return keys
    half = width // 2
    return _let(_smallest(keys, half), lambda k: F.zip_with(k, _from(k, half), lambda a, b: F.least(a, b)))


def marks(text: Column) -> Column:
    """The fingerprint of a text: an array of (hash int, position int) in order of position.

    Case and the kind of white space don't matter. Null, empty and blank texts
    have no marks; any other text has at least one.
    """
    words = F.array_remove(F.split(F.lower(text), BLANKS), "")
    # The upper half of the hash decides; less its position, the rightmost of equals is the least.
    keys = F.transform(_rolled(words), lambda gram, at: gram.bitwiseAND(F.lit(UPPER)) - at)
    kept = _let(keys, lambda k: F.slice(_smallest(k), 1, F.greatest(F.size(k) - WINDOW + 1, F.least(F.size(k), F.lit(1)))))
    return F.coalesce(F.transform(F.array_distinct(kept), lambda key: F.struct(
        (-F.shiftright(-key, 32)).cast("int").alias("hash"), (-key).bitwiseAND(F.lit(LOWER)).cast("int").alias("position"))),
        F.array().cast("array<struct<hash:int,position:int>>"))


def as_text(fingerprint: Column) -> Column:
    """A fingerprint as ``hash@position`` items, hashes in hexadecimal; equal texts give equal results."""
    return F.array_join(F.transform(fingerprint, lambda m: F.concat(F.hex(m["hash"]), F.lit("@"), m["position"])), " ")


def likeness(one: Column, other: Column) -> Column:
    """Share of the distinct hashes of two fingerprints that both have, 0 to 1; 1 if both have none."""
    def share(a: Column, b: Column) -> Column:
        total = F.size(a) + F.size(b)
        return F.when(total == 0, 1.0).otherwise(2 * F.size(F.array_intersect(a, b)) / total)

    return _let(F.array_distinct(one["hash"]), lambda a: _let(F.array_distinct(other["hash"]), lambda b: share(a, b)))


def shared_marks(one: Column, other: Column) -> Column:
    """Where two texts match: the marks of ``one`` whose hash ``other`` has too."""
    return _let(other["hash"], lambda known: F.filter(one, lambda m: F.array_contains(known, m["hash"])))
