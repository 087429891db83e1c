"""Document fingerprints from closed syncmers, as column expressions.

A text is a sequence of words.  Of all runs of 12 words, those are chosen
whose smallest inner run (by hash) lies at an edge, about one in six.  The choice looks at the
run alone, not at its neighbours, so a passage yields the same anchors
wherever it stands, and an edit moves only the anchors that it touches.

A text's fingerprint is all its anchors with their positions, so it grows with
the text.  Two texts are compared by pairing equal anchors and looking at how
far each pair has moved: a shared passage moves as one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Lengths of the runs and inner runs, in words and in characters.
WORDS = (12, 1)
CHARACTERS = (24, 4)
#: A text with longer words than this on average is taken as one without blanks.
LONG_WORD = 32

WORD, CHARACTER = r"[^\x20\x09-\x0D]+", r"[^\x20\x09-\x0D]"


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` evaluated a single time, however often ``use`` refers to it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _smallest(hashes: Column, size: int, use: Callable[[Callable[[Column], Column]], Column]) -> Column:
    """``use(f)`` with ``f(i)`` the smallest of the ``size`` hashes from position ``i`` (from 0) on.

    Minima of 2, 4, 8, ... neighbours are each made from two of the step before.
    """

    def widen(least: Column, width: int) -> Column:
        if width * 2 > size:
            return use(lambda i: F.least(F.get(least, i), F.get(least, i + (size - width))))
        return _once(F.transform(least, lambda value, i: F.least(value, F.get(least, i + width))), lambda wider: widen(wider, width * 2))

    return widen(hashes, 1)


def _chosen(units: Column, run: int, inner: int) -> Column:
    """The closed syncmers among the runs of ``units``, an array of hashes."""
    span = run - inner

    def inner_hashes(units: Column) -> Column:
        if inner == 1:
            return units
        return F.transform(F.sequence(F.lit(1), F.size(units) - (inner - 1)), lambda i: F.xxhash64(F.slice(units, i, inner)))

    def choose(units: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(units) - run)

        def at_edge(hashes: Column) -> Column:
            edge = lambda i: F.least(F.get(hashes, i), F.get(hashes, i + span))
            return _smallest(hashes, span + 1, lambda smallest: F.filter(starts, lambda i: edge(i) == smallest(i)))

        return F.transform(_once(inner_hashes(units), at_edge), lambda i: F.struct(
            (i + 1).alias("position"), F.xxhash64(F.slice(units, i + 1, run)).alias("hash")
        ))

    def whole(units: Column) -> Column:
        only = F.array(F.struct(F.lit(1).alias("position"), F.xxhash64(units).alias("hash")))
        return F.when(F.size(units) >= run, choose(units)).otherwise(F.slice(only, 1, F.least(F.size(units), F.lit(1))))

    return _once(F.transform(units, lambda unit: F.xxhash64(unit)), whole)


def anchors(text: Column, words: tuple[int, int] = WORDS, characters: tuple[int, int] = CHARACTERS) -> Column:
    """The closed syncmers of ``text``: an array of (position, hash), positions counted from 1.

    Words are counted, or characters other than blanks in a text that has too
    few words for a run or hardly any blanks.  A text too short for a run of
    characters is one anchor; a null or blank text has none.
    """
    text = F.coalesce(text, F.lit(""))
    found = F.regexp_extract_all(text, F.lit(WORD), F.lit(0))

    def by_kind(found: Column) -> Column:
        unspaced = (F.size(found) < words[0]) | (F.size(found) * LONG_WORD < F.char_length(text))
        single = F.regexp_extract_all(text, F.lit(CHARACTER), F.lit(0))
        return F.when(unspaced, _chosen(single, *characters)).otherwise(_chosen(found, *words))

    return _once(found, by_kind)


def fingerprint(found: Column) -> Column:
    """Anchors as a string of ``position:hash`` in hexadecimal digits, divided by blanks, in the order of the text."""
    return F.lower(F.array_join(F.transform(found, lambda a: F.concat(F.hex(a["position"]), F.lit(":"), F.hex(a["hash"]))), " "))


def matches(left: Column, right: Column) -> Column:
    """Pairs of equal anchors of two texts: an array of (position, moved), by position in the left text.

    The first occurrence of an anchor in one text is paired with the first in
    the other, the second with the second, and so on.  ``moved`` is how many
    words later the anchor stands in the right text.
    """

    def signed(found: Column, sign: int) -> Column:
        return F.transform(found, lambda a: F.struct(a["hash"].alias("hash"), (a["position"] * sign).alias("place")))

    def pair_up(same: Column) -> Column:
        # The left text's places are negative, so they come first, the last occurrence before the first.
        def pairs(lefts: Column) -> Column:
            def pair(k: Column) -> Column:
                position = -F.get(same, lefts - k)["place"]
                return F.struct(position.alias("position"), (F.get(same, lefts + k - 1)["place"] - position).alias("moved"))

            count = F.least(lefts, F.size(same) - lefts)
            return F.when(count > 0, F.transform(F.sequence(F.lit(1), count), pair))

        return _once(F.size(F.filter(same, lambda a: a["place"] < 0)), pairs)

    def by_hash(both: Column) -> Column:
        def groups(starts: Column) -> Column:
            def group(start: Column, end: Column) -> Column:
                # Not a slice: that copies the whole array for each group.
                same = F.transform(F.sequence(start, end), lambda i: F.get(both, i - 1))
                return F.when(end > start, _once(same, pair_up))

            return F.transform(starts, lambda start, k: _once(
                F.coalesce(F.get(starts, k + 1) - 1, F.size(both)), lambda end: group(start, end)
            ))

        first = F.filter(
            F.sequence(F.lit(1), F.size(both)),
            lambda i: ~F.get(both, i - 1)["hash"].eqNullSafe(F.get(both, i - 2)["hash"]),
        )
        return F.sort_array(F.flatten(F.filter(_once(first, groups), lambda pairs: pairs.isNotNull())))

    shared = F.arrays_overlap(left["hash"], right["hash"])
    return F.when(shared, _once(F.sort_array(F.concat(signed(left, -1), signed(right, 1))), by_hash))


def likeness(left: Column, right: Column) -> Column:
    """Share of the anchors of two texts that match in place: 0 to 1.

    A match counts if it has not moved, or if the match before or after it has
    moved equally far; a lone run of words that both texts happen to use does not.
    Two texts without words are alike (1); one without words is unlike any other (0).
    """

    def in_place(found: Column) -> Column:
        def stays(match: Column, i: Column) -> Column:
            beside = [F.get(found, i + step)["moved"].eqNullSafe(match["moved"]) for step in (-1, 1)]
            return (match["moved"] == 0) | beside[0] | beside[1]

        return F.size(F.filter(found, stays))

    total = F.size(left) + F.size(right)
    kept = _once(matches(left, right), lambda found: F.when(found.isNull(), 0).otherwise(in_place(found)))
    return F.when(total == 0, 1.0).otherwise(_once(kept, lambda n: n / (total - n)))
