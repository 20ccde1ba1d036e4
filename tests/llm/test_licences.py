"""Licence statements; all texts are made up for the test."""

import random
import re

from cdrflow.llm import licences


def restriction(expression):
    """An expression's restriction by Python's own parser, with | for a choice and & for a combination."""

    class Value(float):
        def __or__(self, other):
            return Value(min(self, other))

        def __and__(self, other):
            return Value(max(self, other))

    values = {"mit": 0.1, "gpl-3.0-only": 0.5, "cc-by-nc-4.0": 0.9, "cc0-1.0": 0.0}
    text = re.sub(r"gpl-3.0-only with [^ )]+", "Value(0.25)", expression)
    for name, value in values.items():
        text = text.replace(name, f"Value({value})")
    return float(eval(text.replace(" or ", " | ").replace(" and ", " & "), {"Value": Value}))


def test_expressions_match_a_plain_evaluation():
    chance = random.Random(1)
    names = ["mit", "gpl-3.0-only", "gpl-3.0-only with classpath-exception-2.0", "cc-by-nc-4.0", "cc0-1.0"]

    def made(depth):
        if not depth or chance.random() < 0.3:
            return chance.choice(names)
        inner = f" {chance.choice(['and', 'or'])} ".join(made(depth - 1) for _ in range(chance.randrange(1, 4)))
        return f"({inner})" if chance.random() < 0.6 else inner

    for _ in range(300):
        text = made(3)
        tokens = licences.expression_at(text, 0)
        assert " ".join(tokens).replace("( ", "(").replace(" )", ")") == text
        assert licences.evaluate(tokens)[1] == restriction(text), text


def test_malformed_expressions():
    for text in ("", "and mit", "see the file", "()", "(mit"):
        assert licences.expression_at(text, 0) == []
    assert licences.expression_at("mit and the rest", 0) == ["mit"]
    assert licences.expression_at("mit) or gpl-3.0", 0) == ["mit"]
    assert licences.expression_at("mit\nor gpl-3.0", 0) == ["mit"]
    for tokens in (["(", "mit"], ["mit", "or"], ["mit", "mit"], [")"], ["mit", ")"], ["what"], []):
        assert licences.evaluate(tokens) is None


def plain_notices(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    found = []
    for i in range(len(words)):
        here = [phrase for phrase in licences.PHRASES if words[i : i + len(phrase.split())] == phrase.split()]
        if here:
            found.append((max(here, key=len), i))
    return len(words), found


def test_notices_match_a_search_word_by_word():
    chance = random.Random(2)
    parts = ["Under the", "MIT License", "Apache License, Version 2.0", "CC BY-NC", "CC-BY", "sa", "é", "\x7f{", "—", "under_the mit"]
    for n in range(300):
        text = chance.choice(" ,-\n").join(chance.choice(parts) for _ in range(n % 40))
        assert licences.notices(text) == plain_notices(text)


def test_statements_of_documents(spark):
    rows = [
        (1, "# SPDX-License-Identifier: (MIT OR GPL-3.0-only) AND BSD-3-Clause\nReleased under the MIT License."),
        (2, "word " * 300_000 + "Licensed under CC BY-NC 4.0."),
        (3, None),
        (3, ""),
        (None, "License: what you like"),
    ]
    docs = spark.createDataFrame([(*row, 5) for row in rows], "doc_id long, text string, notices int")
    found = sorted((tuple(row) for row in licences.find_licences(docs).collect()), key=str)
    assert found == sorted(
        [
            (1, 18, [("under the mit license", 14)], ["( mit or gpl-3.0-only ) and bsd-3-clause"], ["bsd-3-clause", "gpl-3", "mit"], 0.1),
            (2, 300_007, [("cc by nc", 300_002)], [], ["cc-by-nc"], 0.9),
            (3, 0, [], [], [], 0.0),
            (3, 0, [], [], [], 0.0),
            (None, 4, [], [], [], 0.0),
        ],
        key=str,
    )
    assert licences.find_licences(docs.where("doc_id > 5")).collect() == []
