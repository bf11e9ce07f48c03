"""Repair of conversations against exhaustive search over all edits. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from fathom.llm import conversations
from fathom.llm.conversations import digest_turns, repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string, place int"
SOUND = re.compile("(s?(ua)+)?")
SPACE = " \t\n\x0b\x0c\r"


def _faults(rows):
    seen, found = set(), []
    for role, text in rows:
        bare = text.strip(SPACE)
        found.append("blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else None)
        seen.add((role, text))
    return found


def _cheapest(rows):
    """The best (cost, audit, lines) over every sequence of edits that costs no more than deleting all."""
    faults, best = _faults(rows), []

    def go(at, cost, audit, roles, lines):
        if cost > 3 * len(rows):
            return
        if at == len(rows) and SOUND.fullmatch(roles):
            best.append((cost, audit, lines))
        for role in ("user", "assistant"):
            go(at, cost + 2, audit + "I", roles + role[0], [*lines, f"{role}:"])
        if at < len(rows):
            role, text = rows[at]
            go(at + 1, cost + 3, audit + "D", roles, lines)
            if faults[at] in (None, "truncated"):
                late = int(faults[at] == "truncated")
                go(at + 1, cost + late, audit + "K", roles + role[:1], [*lines, f"{role}:{text}"])
                for other in ("user", "assistant"):
                    go(at + 1, cost + 2 + late, audit + "R", roles + other[0], [*lines, f"{other}:{text}"])

    go(0, 0, "", "", [])
    return min(best)


@pytest.mark.parametrize("piece_rows", [4096, 3])
def test_repairs_equal_exhaustive_search(spark, monkeypatch, piece_rows):
    monkeypatch.setattr(conversations, "PIECE_ROWS", piece_rows)
    rng = random.Random(piece_rows)
    talks = {}
    for conv in range(60):
        rows = []
        for turn in sorted(rng.choices([*range(8), None], k=rng.randint(1, 4)), key=lambda t: (t is not None, t or 0)):
            rows.append((turn, rng.choice(["user", "assistant", "user", "assistant", "system", "tool", None]), rng.choice(["Yes.", "No!", "Why", " \t", "", None, "Ü. \n"])))
        talks[conv if conv else None] = rows
    table = spark.createDataFrame([(conv, *row, 1) for conv, rows in talks.items() for row in rows], SCHEMA)
    audits, turns = repair_conversations(table.repartition(3))
    hashes = {r.conv_id: r.sha256 for r in digest_turns(turns).collect()}
    found = {r.conv_id: r for r in audits.collect()}
    assert found.keys() == talks.keys()
    for conv, rows in talks.items():
        filled = [(t, " " if r is None else r, " " if x is None else x) for t, r, x in rows]
        filled.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2].encode()))
        faults, r = _faults([row[1:] for row in filled]), found[conv]
        assert (r.blank, r.duplicate, r.truncated) == tuple(faults.count(f) for f in ("blank", "duplicate", "truncated"))
        known = {t for t, *_ in filled if t is not None}
        assert r.gaps == (max(known) - min(known) + 1 - len(known) if known else 0)
        pairs = zip(filled, filled[1:])
        assert r.illegal == sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in pairs)
        cost, audit, lines = _cheapest([row[1:] for row in filled])
        assert (r.cost, r.audit) == (cost, audit), filled
        assert hashes.get(conv) == (hashlib.sha256("\n".join(lines).encode()).hexdigest() if lines else None)


def test_one_conversation_over_many_pieces(spark, monkeypatch):
    monkeypatch.setattr(conversations, "PIECE_ROWS", 100)
    rows = [(7, turn, ("user", "assistant")[turn % 2], f"Turn {turn}.", 0) for turn in range(5000) if turn != 2001]
    audits, turns = repair_conversations(spark.createDataFrame(rows + [(7, 10, "user", "Turn 10.", 0)] * 300, SCHEMA))
    found = audits.collect()[0]
    assert (found.gaps, found.duplicate, found.illegal, found.cost) == (1, 300, 301, 902)
    assert found.audit == "K" * 11 + "D" * 300 + "K" * 1990 + "I" + "K" * 2998 and turns.count() == 5000


def test_empty_table(spark):
    audits, turns = repair_conversations(spark.createDataFrame([], SCHEMA))
    assert audits.collect() == turns.collect() == digest_turns(turns).collect() == []
