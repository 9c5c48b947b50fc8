"""Conversation repair against a search over all edits, on conversations made up for the test."""

from __future__ import annotations

import itertools
import random

from vaxgrid.llm import repair

ROLES = {"s": "system", "u": "user", "a": "assistant", "x": "tool"}


def all_edits(turns: str) -> tuple[int, str]:
    """The cheapest audit, by trying every sequence of edits with up to two inserts at a place."""
    found = {("", ""): 0}

    def follow(last: str, new: str) -> bool:
        return new == "s" and not last or new == "u" and last != "u" or new == "a" and last == "u"

    def inserted(ways: dict) -> dict:
        more = dict(ways)
        for _ in range(2):
            for (last, audit), cost in list(more.items()):
                key = ("a" if last == "u" else "u", audit + "I")
                more[key] = min(more.get(key, 10 ** 9), cost + 5)
        return more

    for turn in turns:
        after: dict = {}
        for (last, audit), cost in inserted(found).items():
            after[last, audit + "D"] = min(after.get((last, audit + "D"), 10 ** 9), cost + 2)
            if turn in repair.REMOVED:
                continue
            cost += 5 * turn.isupper()
            for edit, new, more in [("K", turn.lower(), 0), ("R", "u", 1), ("R", "a", 1)]:
                if follow(last, new):
                    after[new, audit + edit] = min(after.get((new, audit + edit), 10 ** 9), cost + more)
        # Ways that cost far more than the best can't win any more.
        best = min(after.values())
        found = {k: c for k, c in after.items() if c <= best + 12}
    return min((cost, audit) for (last, audit), cost in inserted(found).items() if last in ("", "a"))


def test_audit_is_the_cheapest_and_first_in_order():
    letters = repair.WHOLE + repair.TRUNCATED + "0"
    short = ("".join(t) for n in range(1, 4) for t in itertools.product(letters, repeat=n))
    rng = random.Random(2)
    for turns in [*short, *("".join(rng.choices(letters, k=rng.randint(4, 7))) for _ in range(200))]:
        cost, edits = repair.cheapest_edits(turns)
        assert (cost, "".join(edits)) == all_edits(turns), turns


def run(spark, rows):
    report, repaired = repair.repair_conversations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, audit int"))
    turns: dict = {}
    for r in sorted(repaired.collect(), key=lambda r: r.place):
        turns.setdefault(r.conv_id, []).append((r.edit, r.role, r.text))
    return {r.conv_id: r for r in report.collect()}, turns


def test_faults_and_repaired_turns(spark):
    rows = [(1, 0, "system", "Be brief."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello."),
            (2, None, "user", "One?"), (2, 1, "user", "One?"), (2, 4, "assistant", " \n"), (2, 5, None, "Yes."), (2, 5, None, "Yes."),
            (3, 0, "assistant", "cut off in the mid"), (3, 9, "user", None),
            (None, 3, "user", "No id."), (None, 4, "assistant", "Fine. \t")]
    report, turns = run(spark, [(*r, 7) for r in rows])
    facts = {c: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit) for c, r in report.items()}
    assert facts == {1: (0, 0, 0, 0, 0, 0, "KKK"), 2: (2, 1, 2, 0, 3, 7, "KDDRD"), 3: (8, 1, 0, 1, 0, 4, "DD"), None: (0, 0, 0, 0, 0, 0, "KK")}
    assert turns == {1: [("K", "system", "Be brief."), ("K", "user", "Hi!"), ("K", "assistant", "Hello.")],
                     2: [("K", "user", "One?"), ("R", "assistant", "Yes.")], None: [("K", "user", "No id."), ("K", "assistant", "Fine. \t")]}


def test_long_conversation_is_put_together_from_blocks(spark, monkeypatch):
    monkeypatch.setattr(repair, "TURNS_PER_BLOCK", 16)
    rng = random.Random(4)
    roles = [rng.choice("uuaasx") for _ in range(500)]
    rows = [(5, i, ROLES[r], f"{i}{rng.choice(['.', '.', ''])}", 0) for i, r in enumerate(roles)]
    report, turns = run(spark, rows)
    letters = "".join(r if row[3].endswith(".") else r.upper() for r, row in zip(roles, rows))
    cost, edits = repair.cheapest_edits(letters)
    assert (report[5].cost, report[5].audit) == (cost, "".join(edits))
    written = [r for _, r, _ in turns[5]]
    written = written[written[0] == "system":]
    assert len(written) % 2 == 0 and written == ["user", "assistant"] * (len(written) // 2)
    kept = [row[3] for row, e in zip(rows, edits) if not e.endswith("D")]
    assert [t for e, _, t in turns[5] if e != "I"] == kept and all(not t for e, _, t in turns[5] if e == "I")


def test_no_turns(spark):
    assert run(spark, []) == ({}, {})
