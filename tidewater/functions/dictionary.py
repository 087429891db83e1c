"""Compiling a phrase dictionary into one regular expression for left-to-right, longest-first matching.

The phrases are merged into a character trie and written out as nested
alternations, so the engine tests each text position against the trie
rather than against every phrase in turn.  At each node the longer
continuations come first and the end of a phrase is an optional tail, so
the first successful match at a position is the longest phrase that also
satisfies the boundary checks; a failed boundary backtracks to the next
shorter phrase.  A blank inside a phrase matches any run of white space,
no-break space included.

A dictionary too large for one expression is cut down for each text: see
:func:`anchor` and :func:`phrases_pattern`.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches a run of white space, including no-break and other Unicode space separators.
BLANK_RUN = r"[\s\p{Z}]+"
# Phrase boundaries: neither a letter nor a digit may touch a match.
BEFORE = r"(?<![\p{L}\p{N}])"
AFTER = r"(?![\p{L}\p{N}])"
END = ""
# A word: nothing but letters and digits, and none of them beside it.
WORD = r"[\p{L}\p{N}]+"


def _escape(ch: str) -> str:
    """A blank becomes a white-space run, letters and digits stay, anything else is a code-point escape."""
    if ch == " ":
        return BLANK_RUN
    if ch.isalnum():
        return ch
    return "\\x{%X}" % ord(ch)


def _insert(trie: dict, phrase: str) -> None:
    node = trie
    for ch in phrase:
        node = node.setdefault(ch, {})
    node[END] = {}


def _emit(node: dict) -> str:
    branches = [(_escape(ch) + _emit(child)) for ch, child in sorted(node.items()) if ch != END]
    if not branches:
        return ""
    body = branches[0] if len(branches) == 1 else "(?:" + "|".join(branches) + ")"
    if END in node:
        return "(?:" + body + ")?"
    return body


def phrase_pattern(phrases: list[str]) -> str:
    """A Java regular expression matching any of ``phrases`` (lower case, single blanks), case-insensitively."""
    trie: dict = {}
    for p in sorted(set(phrases)):
        if p:
            _insert(trie, p)
    if not trie:
        return "(?!)"
    return "(?iu)" + BEFORE + "(?:" + _emit(trie) + ")" + AFTER


def words(text: Column) -> Column:
    """The distinct words of a text, and an empty one for phrases that have none."""
    return F.array_union(F.array(F.lit("")), F.regexp_extract_all(text, F.lit(WORD), 0))


def anchor(phrase: Column) -> Column:
    """The longest word of a phrase.  A text without this word cannot hold the phrase."""
    return F.array_max(F.transform(words(phrase), lambda w: F.struct(F.length(w).alias("n"), w.alias("word"))))["word"]


def phrases_pattern(phrases: Column) -> Column:
    """What :func:`phrase_pattern` compiles, for the array of phrases of each row; matches are the same."""

    def escaped(phrase: Column) -> Column:
        signs = F.regexp_replace(phrase, r"([^\p{L}\p{N} ])", r"\\$1")
        return F.replace(signs, F.lit(" "), F.lit(BLANK_RUN))

    longest_first = F.sort_array(F.transform(phrases, lambda p: F.struct(F.length(p).alias("n"), p.alias("phrase"))), asc=False)
    return F.concat(
        F.lit("(?iu)" + BEFORE + "(?:"), F.array_join(F.transform(longest_first, lambda p: escaped(p["phrase"])), "|"), F.lit(")" + AFTER)
    )
