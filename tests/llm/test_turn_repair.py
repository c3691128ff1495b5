"""Turn repair against a plain search; all chat turns are made up for the tests."""

import hashlib
import itertools
import random
import re

from tagmart.llm import turn_repair


def repairs(rows, limit):
    """All repairs of ``rows`` (role, text, fault) up to a cost, as (cost, audit, turns)."""
    def go(at, cost, audit, turns):
        if cost > limit or not re.fullmatch("(s?(ua)*u?)?", "".join(role[:1] for role, _ in turns)):
            return
        if at == len(rows) and re.fullmatch("(s?(ua)+)?", "".join(role[:1] for role, _ in turns)):
            yield cost, audit, turns
        for role in ("user", "assistant"):
            yield from go(at, cost + 3, audit + "I", [*turns, (role, "")])
        if at < len(rows):
            role, text, fault = rows[at]
            yield from go(at + 1, cost + 4, audit + "D", turns)
            if fault not in ("blank", "duplicate"):
                cut = 3 * (fault == "truncated")
                yield from go(at + 1, cost + cut, audit + "K", [*turns, (role, text)])
                for other in ("user", "assistant"):
                    yield from go(at + 1, cost + 3 + cut, audit + "R", [*turns, (other, text)])
    return go(0, 0, "", [])


def plain(turns):
    turns = sorted(((t, r or " ", x or " ") for t, r, x in turns), key=lambda row: (row[0] is not None, row[0] or 0))
    seen, rows, count = set(), [], dict.fromkeys(("blank", "duplicate", "truncated"), 0)
    for _, role, text in turns:
        last = text.rstrip(" \t\n\v\f\r")[-1:]
        fault = "blank" if not last else "duplicate" if (role, text) in seen else "truncated" if last not in ".!?" else None
        seen.add((role, text))
        rows.append((role, text, fault))
        if fault:
            count[fault] += 1
    numbers = {t for t, _, _ in turns if t is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in itertools.pairwise(rows))
    limit = 0
    while not (found := list(repairs(rows, limit))):
        limit += 1
    cost, audit, result = min(found)
    text = "\n".join(f"{role}:{text}" for role, text in result)
    return gaps, *count.values(), illegal, cost, audit, hashlib.sha256(text.encode()).hexdigest()


def test_cheapest_repairs(spark):
    draw = random.Random(2)
    texts = ["Fine.", "Really?", "Yes!  \n", "cut off", "", " \t", None, "Änderung.", "a ", "x. y"]
    roles = ["user", "assistant"] * 4 + ["system", "tool", "", None]
    rows = [(c, draw.choice([None, *range(6)]) if c % 3 == 0 else t, draw.choice(roles), draw.choice(texts[:4] if c % 2 else texts))
            for c in range(150) for t in range(draw.randrange(1, 6))]
    rows += [(None, t, r, x) for t, r, x in [(0, "system", "Hello."), (2, "user", "One."), (None, "assistant", "Two.")]]
    # Turns of one number are taken by role and text, so leave out those that a plain sort could order otherwise.
    rows = list({(c, t): (c, t, r, x) for c, t, r, x in rows}.values())
    df = spark.createDataFrame([(*r, 1, "y") for r in rows], "conv_id long, turn long, role string, text string, at int, letter string")
    audits, repaired = turn_repair.repair_turns(df.repartition(3))
    sums = {r.conv_id: r.sha256 for r in turn_repair.digests(repaired).collect()}
    got = {r.conv_id: (*r[1:], sums.get(r.conv_id, hashlib.sha256(b"").hexdigest())) for r in audits.collect()}
    assert got == {c: plain([r[1:] for r in rows if r[0] == c]) for c in {r[0] for r in rows}}


def test_long_repeated_and_missing_turns(spark):
    rows = [(1, t, ("user", "assistant")[t % 2], f"Turn {t}.") for t in range(3000)]
    rows += [(2, 0, "user", "word " * 200_000 + "."), (2, 1, "assistant", "Good."), (2, 1, "assistant", "Good.")]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    audits, repaired = turn_repair.repair_turns(df)
    assert {r.conv_id: (r.cost, r.audit) for r in audits.collect()} == {1: (0, "K" * 3000), 2: (4, "KKD")}
    assert repaired.count() == 3002
    audits, repaired = turn_repair.repair_turns(df.limit(0))
    assert audits.count() == repaired.count() == turn_repair.digests(repaired).count() == 0
