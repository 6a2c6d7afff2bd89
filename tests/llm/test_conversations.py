"""Repair of conversations against a search over all edits; all turns are made up for the tests."""

import hashlib
import heapq
import itertools
import random
import re

import pytest

from taskpulse.llm import conversations as C

SPACE = r"[\x20\x09-\x0D]"


def best_repair(initials, faults):
    """Uniform-cost search over whole edit strings: the cheapest, then the first by its letters."""
    heap, done = [(0, "", 0, "")], set()
    while heap:
        cost, edits, row, roles = heapq.heappop(heap)
        if row == len(initials) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, edits
        state = (row, "" if not roles else roles if len(roles) == 1 else "xx" + roles[-1])
        if state in done:
            continue
        done.add(state)
        steps = [(2, "I", row, roles + r) for r in "ua"]
        if row < len(initials):
            extra = faults[row] == C.TRUNCATED
            steps.append((3, "D", row + 1, roles))
            if faults[row] not in (C.BLANK, C.DUPLICATE):
                steps += [(extra, "K", row + 1, roles + initials[row])] + [(2 + extra, "R", row + 1, roles + r) for r in "ua"]
        for price, letter, at, now in steps:
            if re.fullmatch("s?(ua)*u?", now):
                heapq.heappush(heap, (cost + price, edits + letter, at, now))


def test_edits_are_the_cheapest_and_first():
    cases = [(x, bytes(f)) for n in range(4) for x in itertools.product("suat", repeat=n) for f in itertools.product(range(4), repeat=n)]
    rng = random.Random(3)
    cases += [(rng.choices("suuuaaa ", k=n), bytes(rng.choices(range(4), [9, 1, 1, 2], k=n))) for n in rng.choices(range(4, 30), k=150)]
    for initials, faults in cases:
        assert C.cheapest_edits("".join(initials), faults) == best_repair("".join(initials), faults), (initials, faults)


def test_blocks_change_nothing(monkeypatch):
    rng = random.Random(5)
    for n in (65, 129, 200):
        initials, faults = "".join(rng.choices("suuaa", k=n)), bytes(rng.choices(range(4), [9, 1, 1, 2], k=n))
        monkeypatch.setattr(C, "BLOCK_ROWS", 10 ** 6)
        whole = C.cheapest_edits(initials, faults)
        monkeypatch.setattr(C, "BLOCK_ROWS", 8)
        assert C.cheapest_edits(initials, faults) == whole == best_repair(initials, faults)


def test_a_very_long_conversation_ends_soon():
    rng = random.Random(7)
    initials = "".join(rng.choices("uuaa", k=5_000))
    cost, edits = C.cheapest_edits(initials, bytes(len(initials)))
    assert len(edits) - edits.count("I") == len(initials) and cost > 0


def turns():
    rng = random.Random(9)
    rows = []
    for conv in range(60):
        for turn in range(rng.randint(1, 12)):
            role = rng.choice(["user", "assistant"]) if rng.random() < 0.3 else ("user", "assistant")[turn % 2]
            text = rng.choice([None, "", " \n", "Well.", "What?", "and then", "Yes! ", "No", f"Line {turn}.", "日本。", "Hm..\t"])
            rows += [(conv, None if rng.random() < 0.05 else turn * rng.choice([1, 1, 2]), None if rng.random() < 0.05 else role, text, "other")] * rng.choice([1, 1, 1, 2])
    return rows + [(None, 0, "user", "Lost?", "x"), (None, 1, "assistant", "Yes.", "x"), (77, 0, "", "No role.", "x"), (78, 0, "system", "Only this.", "x")]


def expected(rows):
    """Plain Python, one conversation at a time."""
    out = {}
    for conv in {r[0] for r in rows}:
        own = sorted(((r[1] is not None, r[1] or 0, " " if r[2] is None else r[2], " " if r[3] is None else r[3]) for r in rows if r[0] == conv))
        seen, faults = set(), []
        for _, _, role, text in own:
            solid = re.sub(f"{SPACE}+$", "", text)
            faults.append(C.BLANK if not solid else C.DUPLICATE if (role, text) in seen else C.TRUNCATED if solid[-1] not in ".!?" else C.FINE)
            seen.add((role, text))
        numbers = {x[1] for x in own if x[0]}
        initials = "".join(x[2][:1] or "\0" for x in own)
        cost, audit = best_repair(initials, faults)
        lines, left, last = [], iter(own), ""
        for edit in audit:
            row = next(left) if edit != "I" else (0, 0, None, "")
            if edit != "D":
                role = row[2] if edit == "K" else "assistant" if last == "u" else "user"
                lines.append((role, row[3]))
                last = role[0]
        illegal = sum(initials[k:k + 2] not in ("su", "ua", "au") for k in range(len(own) - 1))
        gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
        out[conv] = (gaps, *[faults.count(x) for x in (C.BLANK, C.DUPLICATE, C.TRUNCATED)], illegal, cost, audit), lines
    return out


def test_repair_of_a_table(spark):
    rows = turns()
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, audit string").repartition(5)
    found = C.diagnose(table)
    want = expected(rows)
    assert {r.conv_id: tuple(r)[1:] for r in found.collect()} == {k: x for k, (x, _) in want.items()}
    repaired = C.repair(table, found)
    lines = {}
    for r in sorted(repaired.collect(), key=lambda r: (str(r.conv_id), r.position)):
        assert r.position == len(lines.setdefault(r.conv_id, []))
        lines[r.conv_id].append((r.role, r.text))
    assert lines == {k: x for k, (_, x) in want.items() if x}
    digests = {r.conv_id: r.sha256 for r in C.fingerprints(repaired).collect()}
    assert digests == {k: hashlib.sha256("\n".join(f"{a}:{b}" for a, b in x).encode()).hexdigest() for k, x in lines.items()}


@pytest.mark.parametrize("kind", ["long", "string"])
def test_empty_table(spark, kind):
    table = spark.createDataFrame([], f"conv_id {kind}, turn long, role string, text string")
    found = C.diagnose(table)
    assert found.count() == 0 and C.fingerprints(C.repair(table, found)).count() == 0
