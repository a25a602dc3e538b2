"""Repairs of made-up broken conversations against a search over all edits."""

from __future__ import annotations

import random
import re
from functools import lru_cache
from itertools import product

from farebox.llm import repair


def _cheapest(rows):
    """Every choice of edits, with up to two inserted turns in each gap."""
    best = None
    options = [[(3, "D", "")] + ([] if fault in ("blank", "duplicate") else
               [((fault == "truncated") + cost, letter, initial) for cost, letter, initial in ((0, "K", role), (2, "R", "u"), (2, "R", "a"))])
               for role, fault in rows]
    inserts = [(2 * len(x), "I" * len(x), x) for x in ("", "u", "a", "ua", "au")]
    for edits in product(*[part for option in options for part in (inserts, option)], inserts):
        if re.fullmatch("(s?(ua)+)?", "".join(edit[2] for edit in edits)):
            found = sum(edit[0] for edit in edits), "".join(edit[1] for edit in edits)
            best = min(best or found, found)
    return best


def test_cheapest_audits_match_a_full_search():
    rng, search = random.Random(2), lru_cache(None)(_cheapest)
    for _ in range(400):
        rows = tuple((rng.choice("suax"), rng.choice([None, None, "truncated", "blank"])) for _ in range(rng.randint(0, 3)))
        assert repair.cheapest_audit(list(rows)) == search(rows), rows


def test_audits_sort_like_their_letters(monkeypatch):
    rng = random.Random(3)
    for prime in (repair.PRIME, 7):  # with so small a prime, most hashes collide
        monkeypatch.setattr(repair, "PRIME", prime)
        nodes = [repair.Edit()]
        for _ in range(300):
            nodes.append(repair.Edit(rng.choice("DIK"), rng.choice(nodes[-9:])))
        for _ in range(3000):
            a, b = rng.choice(nodes), rng.choice(nodes)
            assert repair.sorts_before(a, b) == (a.letters() < b.letters())


def test_conversations_are_repaired(spark):
    turns = [  # made up for the test
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 4, "user", "Hi!"), (1, 5, "assistant", "Hello"),
        (2, None, "assistant", "Yes."), (2, None, None, None), (3, 7, "user", " "), (4, 0, "user", "a."), (4, 1, "assistant", "b.")]
    df = spark.createDataFrame([(*turn, "x") for turn in turns], "conv_id long, turn int, role string, text string, cost string")
    rows = {r["conv_id"]: r for r in repair.repair_conversations(df.repartition(3)).collect()}
    assert tuple(rows[1])[:8] == (1, 2, 0, 1, 1, 1, 4, "KKDK")
    assert rows[1]["repaired"] == [("system", "Be kind."), ("user", "Hi!"), ("assistant", "Hello")]
    assert tuple(rows[2])[1:8] == (0, 1, 0, 0, 1, 5, "DIK") and rows[2]["repaired"] == [("user", ""), ("assistant", "Yes.")]
    assert tuple(rows[3])[1:8] == (0, 1, 0, 0, 0, 3, "D") and rows[3]["repaired"] == []
    assert rows[4]["cost"] == 0 and repair.repair_conversations(df.limit(0)).isEmpty()


def test_a_very_long_conversation():
    cost, audit = repair.cheapest_audit([("u", None), ("a", None), ("u", "truncated")] * 10_000)
    assert len(audit) >= 30_000 and cost > 0
