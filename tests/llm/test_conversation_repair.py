"""Repairing conversations, compared with a search over all edits; the conversations are made up for the test."""

import hashlib
import random
from functools import cache

from cdrflow.llm import conversation_repair as repair

SCHEMA = "conv_id long, turn long, role string, text string"


def plain_repair(symbols):
    """Least (cost, edits) by trying every edit at every message."""

    @cache
    def best(i, before, adding):
        after = {"": "u", "s": "u", "u": "a", "a": "u"}[before]
        found = []
        if adding < 3:
            cost, edits = best(i, after, adding + 1)
            found.append((cost + 2, "I" + edits))
        if i == len(symbols):
            return min([*found, (0, "")]) if before in ("", "a") else min(found, default=(99, ""))
        cost, edits = best(i + 1, before, 0)
        found.append((cost + 3, "D" + edits))
        if symbols[i] != "x":
            cut = symbols[i].isupper()
            cost, edits = best(i + 1, after, 0)
            found.append((cost + 2 + cut, "R" + edits))
            role = symbols[i].lower()
            if role == after or (role, before) == ("s", ""):
                cost, edits = best(i + 1, role, 0)
                found.append((cost + cut, "K" + edits))
        return min(found)

    return best(0, "", 0)[1]


def test_edits_are_the_cheapest_and_least():
    chance = random.Random(1)
    for length in range(13):
        for _ in range(150):
            symbols = "".join(chance.choice(repair.SYMBOLS) for _ in range(length))
            assert "".join(repair.cheapest_edits(symbols)) == plain_repair(symbols), symbols


def plain_report(messages):
    """One conversation's report, from its messages in order."""
    seen, symbols, kept, faults = set(), "", [], [0, 0, 0]
    for role, text in messages:
        role, text = " " if role is None else role, " " if text is None else text
        end = text.strip(repair.WHITE)[-1:]
        fault = 0 if not end else 1 if (role, text) in seen else 2 if end not in ".!?" else None
        seen.add((role, text))
        if fault is not None:
            faults[fault] += 1
        initial = role[:1] if role[:1] in tuple("sua") else "o"
        symbols += "x" if fault in (0, 1) else initial.upper() if fault == 2 else initial
        kept.append((role, text))
    audit, place, result, before = plain_repair(symbols), 0, [], ""
    for edit in audit:
        due = "assistant" if before == "user" else "user"
        if edit == "I":
            result.append((due, ""))
        elif edit != "D":
            result.append((kept[place][0] if edit == "K" else due, kept[place][1]))
        place += edit != "I"
        before = {"s": "system", "u": "user", "a": "assistant"}[result[-1][0][0]] if result else ""
    digest = hashlib.sha256("\n".join(f"{role}:{text}" for role, text in result).encode()).hexdigest()
    return (*faults, audit, digest)


def test_reports_match_a_plain_repair_for_any_size_of_piece(spark, monkeypatch):
    chance = random.Random(2)
    texts = ["One.", "Two?", "Three", "", " \t", None, "Ünï!\n", "x" * 300 + "."]
    roles = ["user", "assistant", "user", "assistant", "system", "tool", None, ""]
    conversations = {
        n: [(chance.choice(roles), chance.choice([*texts, f"{n} {i}.", f"{n} {i}."])) for i in range(chance.randrange(1, 12))]
        for n in range(60)
    }
    conversations[60] = [(chance.choice(roles), f"Message {i}{chance.choice('.?!,')}") for i in range(100)]
    rows = [(n, i, *message) for n, messages in conversations.items() for i, message in enumerate(messages)]
    chance.shuffle(rows)
    table = spark.createDataFrame(rows, SCHEMA).repartition(3)
    expected = {n: plain_report(messages) for n, messages in conversations.items()}
    for size in (repair.PIECE_MESSAGES, 7):
        monkeypatch.setattr(repair, "PIECE_MESSAGES", size)
        found = repair.repair_report(table).collect()
        assert len(found) == len(expected)
        for row in found:
            assert (row.blank, row.duplicate, row.truncated, row.audit, row.repaired_sha256) == expected[row.conv_id]


def test_odd_turns_and_tables(spark):
    rows = [
        (1, None, "system", "Be kind."),
        (1, 5, "user", "Hello?"),
        (1, 2, "user", "Who?"),
        (1, 2, "user", "Who?"),
        (2, None, "user", None),
        (None, 1, "user", "Lost."),
    ]
    table = spark.createDataFrame([(*row, "x") for row in rows], f"{SCHEMA}, edges string")
    first, second = sorted(repair.repair_report(table).collect())
    assert tuple(first)[:8] == (1, 2, 0, 1, 0, 2, 5, "KKDR")
    assert tuple(second)[:8] == (2, 0, 1, 0, 0, 0, 3, "D")
    assert repair.repair_report(table.where("conv_id > 5")).collect() == []
    pieces = repair.repair(table).where("conv_id = 1").orderBy("part", "piece").collect()
    assert [text for piece in pieces for text in piece.texts] == ["Be kind.", "Who?", "Hello?"]
