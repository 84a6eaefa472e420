"""Dictionary-driven word segmentation of unspaced Chinese titles.

Rules, applied left to right over a title:

1. the longest lexicon word starting here (exact, case-sensitive), tagged
   with its lexicon tag;
2. else the longest run of ASCII letters, tagged ``en``;
3. else the longest run of ASCII digits, tagged ``m``;
4. else one non-whitespace character, tagged with the text ``null``;

and whitespace between tokens is skipped.

The lexicon is compiled into one regular expression shaped like a trie, so
that ``regexp_extract_all`` finds every token in a single JVM-side pass: at
each trie node the alternatives start with distinct characters, so at most
one can continue, and a greedy optional group at every word end backs off to
the deepest complete word.  That is exactly "longest lexicon word first".
Many alternatives are split into halves, each behind a test of the next
character's range, so finding the one that fits takes a number of tests that
grows with the logarithm of the lexicon.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Tags for tokens that are not lexicon words.
LETTERS_TAG = "en"
DIGITS_TAG = "m"
OTHER_TAG = "null"

#: More alternatives than this are reached through range tests.
_PLAIN_ALTERNATIVES = 8

_FALLBACK = "[A-Za-z]+|[0-9]+|[^ \\t\\n\\x0B\\f\\r]"


def _escape(ch: str) -> str:
    if ch.isascii() and not ch.isalnum():
        return "\\" + ch if ch not in "\t\n\r\f\x0b" else "\\x%02x" % ord(ch)
    return ch


def _alternatives(node: dict, chars: list[str]) -> str:
    """Alternatives that begin with ``chars``, which are in order."""
    if len(chars) <= _PLAIN_ALTERNATIVES:
        return "|".join(_escape(ch) + _node_pattern(node[ch]) for ch in chars)
    half = len(chars) // 2
    return "|".join(
        f"(?=[\\x{{{ord(part[0]):x}}}-\\x{{{ord(part[-1]):x}}}])(?:{_alternatives(node, part)})" for part in (chars[:half], chars[half:])
    )


def _node_pattern(node: dict) -> str:
    children = sorted(k for k in node if k)
    if not children:
        return ""
    group = "(?:" + _alternatives(node, children) + ")"
    return group + "?" if "" in node else group


def lexicon_pattern(words: Iterable[str]) -> str:
    """Regex whose leftmost match at a position is the longest token there."""
    trie: dict = {}
    for word in words:
        if not word:
            continue
        node = trie
        for ch in word:
            node = node.setdefault(ch, {})
        node[""] = True
    body = _node_pattern(trie)
    return body + "|" + _FALLBACK if body else _FALLBACK


def token_array(title: Column, pattern: str) -> Column:
    """All tokens of a title, in order, as ``array<string>``."""
    return F.regexp_extract_all(title, F.lit(pattern), 0)


def fallback_tag(token: Column) -> Column:
    """Tag of a token that is not a lexicon word."""
    return (
        F.when(token.rlike("^[A-Za-z]+\\z"), F.lit(LETTERS_TAG))
        .when(token.rlike("^[0-9]+\\z"), F.lit(DIGITS_TAG))
        .otherwise(F.lit(OTHER_TAG))
    )


def is_noun(tag: Column) -> Column:
    """Noun test of the hot-word jobs: the tag contains ``n`` and is not ``null``.

    It is a substring test, so ``vn``, ``an`` and ``en`` count as nouns.
    """
    return tag.contains("n") & (tag != F.lit(OTHER_TAG))
