"""Licence statements in texts: identifier tags with their expressions, and phrases of licence notices."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import ahocorasick
from pyspark.sql import DataFrame

from cdrflow.llm.batches import map_rows

# Phrases of licence notices, as words in lower case, and the licence that each names.
PHRASES = {
    "under the mit license": "mit",
    "permission is hereby granted free of charge": "mit",
    "apache license version 2": "apache-2",
    "redistribution and use in source and binary forms": "bsd",
    "mozilla public license version 2": "mpl-2",
    "gnu general public license version 2": "gpl-2",
    "gnu general public license version 3": "gpl-3",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "dedicated to the public domain": "public-domain",
    "cc by": "cc-by",
    "cc by sa": "cc-by-sa",
    "cc by nd": "cc-by-nd",
    "cc by nc": "cc-by-nc",
    "all rights reserved": "proprietary",
}
# What stands before a licence expression.
TAGS = ("spdx-license-identifier:", "license-expression:", "license:")
# Licence families and how much they restrict the use of a text, from 0 (not at all) to 1 (not to be used).
RESTRICTIONS = {
    "0bsd": 0.0,
    "cc0": 0.0,
    "public-domain": 0.0,
    "unlicense": 0.0,
    "apache": 0.1,
    "bsd": 0.1,
    "isc": 0.1,
    "mit": 0.1,
    "zlib": 0.1,
    "cc-by": 0.2,
    "epl": 0.4,
    "lgpl": 0.4,
    "mpl": 0.4,
    "cc-by-sa": 0.5,
    "gpl": 0.5,
    "agpl": 0.6,
    "cc-by-nd": 0.8,
    "cc-by-nc": 0.9,
    "proprietary": 1.0,
}
# An exception lifts this part of a licence's restrictions.
EXCEPTION = 0.5
PRECEDENCE = {"or": 1, "and": 2, "with": 3}

# A word is a run of ASCII letters and digits and of all characters outside ASCII.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))
_TOKEN = re.compile(r"[ \t]*([()]|[a-z0-9.+-]+)")

Licence = tuple[frozenset, float]


@cache
def _automaton(patterns: tuple[str, ...]) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for pattern in patterns:
        found.add_word(pattern, pattern)
    found.make_automaton()
    return found


def licence(identifier: str) -> Licence | None:
    """The licence that an identifier in lower case names, without "only" and ".0", and its restriction."""
    name = re.sub(r"(-only|-or-later|\+)$", "", identifier)
    name = re.sub(r"(\.0)+$", "", name)
    families = [family for family in RESTRICTIONS if name == family or name.startswith(f"{family}-")]
    if not families:
        return None
    family = max(families, key=len)
    return frozenset([family if family.startswith("cc") else name]), RESTRICTIONS[family]


def _apply(operator: str, values: list) -> None:
    """Replace the last two values by their combination."""
    right, left = values.pop(), values.pop()
    if operator == "with":
        values.append((left[0], left[1] * EXCEPTION))
    else:
        # A choice is as free as its freest part, a combination as strict as its strictest.
        values.append((left[0] | right[0], (min if operator == "or" else max)(left[1], right[1])))


def evaluate(tokens: list[str]) -> Licence | None:
    """All licences of an expression and its restriction, by the shunting-yard algorithm; None if it is malformed."""
    values, operators, operand_due = [], [], True
    for token in tokens:
        if operand_due != (token == "(" or token not in (*PRECEDENCE, ")")):
            return None
        if token == "(":
            operators.append(token)
        elif token == ")":
            while operators and operators[-1] != "(":
                _apply(operators.pop(), values)
            if not operators:
                return None
            operators.pop()
        elif token in PRECEDENCE:
            while operators and PRECEDENCE.get(operators[-1], 0) >= PRECEDENCE[token]:
                _apply(operators.pop(), values)
            operators.append(token)
            operand_due = True
        else:
            exception = bool(operators) and operators[-1] == "with"
            value = (frozenset(), 0.0) if exception else licence(token)
            if value is None:
                return None
            values.append(value)
            operand_due = False
    while operators:
        if operand_due or operators[-1] == "(":
            return None
        _apply(operators.pop(), values)
    return values[0] if values else None


def expression_at(text: str, start: int) -> list[str]:
    """The tokens of the longest licence expression that begins there, in lower-case text; none if there is none."""
    tokens, depth, operand_due, complete = [], 0, True, 0
    while found := _TOKEN.match(text, start):
        token, start = found[1], found.end()
        if token == "(":
            fits, depth = operand_due, depth + 1
        elif token == ")":
            fits, depth = not operand_due and depth > 0, depth - 1
        elif token in PRECEDENCE:
            fits, operand_due = not operand_due, True
        else:
            fits = operand_due and (tokens[-1:] == ["with"] or licence(token.rstrip(".")) is not None)
            token, operand_due = token.rstrip("."), False
        if not fits:
            break
        tokens.append(token)
        if not depth and not operand_due:
            complete = len(tokens)
    return tokens[:complete]


def notices(text: str) -> tuple[int, list[tuple[str, int]]]:
    """The number of words of a text, and each phrase of a licence notice with the word it starts at, from 0.

    Of phrases that start at the same word only the longest counts.
    """
    words = text.encode("utf-8", "surrogatepass").translate(_WORD_BYTES).split()
    joined = f" {b' '.join(words).decode('utf-8', 'surrogatepass')} "
    ends = _automaton(tuple(f" {phrase} " for phrase in PHRASES)).iter(joined)
    found, word, place = [], 0, 0
    for start, phrase in sorted((end + 1 - len(phrase), phrase) for end, phrase in ends):
        word += joined.count(" ", place, start)
        if found and start == place:
            found.pop()  # "cc by" where "cc by nc" stands
        place = start
        found.append((phrase.strip(), word))
    return len(words), found


def expressions(text: str) -> list[list[str]]:
    """The licence expressions that follow a tag."""
    lower = text.lower()
    found = (expression_at(lower, end + 1) for end, _ in _automaton(TAGS).iter(lower))
    return [tokens for tokens in found if tokens]


def find_licences(docs: DataFrame) -> DataFrame:
    """The licence statements of every document: ``doc_id, n_words, notices, expressions, licences, restriction``.

    ``notices`` holds each place of a phrase with the number of its first word,
    ``expressions`` those that follow an identifier tag, in lower case.
    ``restriction`` is that of the strictest statement, 0 without any.  A null
    text counts as empty.  Texts are read whole; repeated rows and rows
    without ``doc_id`` each give a row.  Other columns are ignored.
    """

    def run(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text in rows:
            n_words, places = notices(text or "")
            tagged = expressions(text or "")
            stated = [licence(PHRASES[phrase]) for phrase, _ in places] + [evaluate(tokens) for tokens in tagged]
            names = sorted(set().union(*(names for names, _ in stated)))
            yield doc_id, n_words, places, [" ".join(t) for t in tagged], names, max((r for _, r in stated), default=0.0)

    return map_rows(
        docs.select("doc_id", "text"),
        run,
        "doc_id long, n_words long, notices array<struct<phrase string, word long>>, expressions array<string>, "
        "licences array<string>, restriction double",
    )
