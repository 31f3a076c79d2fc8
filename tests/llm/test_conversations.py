"""Conversation repair against plain Dijkstra and hand-worked cases.  All turns are made
up for the tests."""

import collections
import hashlib
import heapq
import random
import re

import pytest

from pitwall.llm import conversations

KIND = "conv_id long, turn long, role string, text string, digits string, segment string"


def plain_search(rows):
    """rows: (role, fault).  Cheapest cost, least letters and roles, over whole strings."""
    sound = re.compile("(s?(ua)+)?")
    queue, seen = [(0, "", 0, "")], set()
    while queue:
        cost, letters, at, roles = heapq.heappop(queue)
        if at == len(rows) and sound.fullmatch(roles):
            return cost, letters
        state = (at, roles[-1:] if roles else "")
        if state in seen:
            continue
        seen.add(state)
        last = roles[-1:]
        fits = {"": "su", "s": "u", "u": "a", "a": "u"}[last]
        for x in fits.replace("s", ""):
            heapq.heappush(queue, (cost + 5, letters + "I", at, roles + x))
        if at < len(rows):
            role, fault = rows[at]
            heapq.heappush(queue, (cost + 2, letters + "D", at + 1, roles))
            if fault in ("", "truncated"):
                extra = 5 if fault else 0
                if role[:1] and role[0] in fits:
                    heapq.heappush(queue, (cost + extra, letters + "K", at + 1, roles + role[0]))
                for x in fits.replace("s", ""):
                    heapq.heappush(queue, (cost + 1 + extra, letters + "R", at + 1, roles + x))


def expected(rows):
    """rows of one conversation as (turn, role, text)."""
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "", r[2] or ""))
    rows = [(t, r or "", x or "") for t, r, x in rows]
    seen, marked = set(), []
    for _, role, text in rows:
        stripped = text.strip(" \t\n\x0b\x0c\r")
        fault = "blank" if not stripped else "duplicate" if (role, text) in seen else "" if stripped[-1] in ".!?" else "truncated"
        seen.add((role, text))
        marked.append((role, fault))
    cost, letters = plain_search(marked)
    out, roles, rest = [], "", iter(rows)
    for letter in letters:
        role, text = ("", "") if letter == "I" else next(rest)[1:]
        if letter == "D":
            continue
        if letter in "IR":
            role = "assistant" if roles[-1:] == "u" else "user"
        out.append(f"{role}:{text}")
        roles += role[0]
    turns = {t for t, *_ in rows if t is not None}
    faults = collections.Counter(f for _, f in marked)
    pairs = [(a[:1] or "?") + (b[:1] or "?") for (a, _), (b, _) in zip(marked, marked[1:])]
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    return (gaps, faults["blank"], faults["duplicate"], faults["truncated"], sum(p not in ("su", "ua", "au") for p in pairs), cost, letters, hashlib.sha256("\n".join(out).encode()).hexdigest())


def make_rows(draw, n):
    texts = ["Yes.", "No!", "Why? ", "and then", "", " \n", None, "Fine.\t", "ok\x1c", "A. b", "Good.", "Well.", "So.", "日本."]
    roles = ["user", "assistant"] * 5 + ["system", None, "tool", "", "user"]
    rows, i = [], 0
    while len(rows) < n:
        i += draw.choice([1, 1, 1, 2])
        text = draw.choice(texts)
        row = (draw.choice([i] * 9 + [None]), draw.choice(["user", "assistant"][i % 2 :][:1] * 3 + roles), f"{i} {text}" if text and draw.random() < 0.8 else text)
        rows += [row] * draw.choice([1] * 9 + [2])
    return rows


@pytest.mark.parametrize("bits", [9, 2])
def test_repairs_equal_a_plain_search(spark, monkeypatch, bits):
    monkeypatch.setattr(conversations, "SEGMENT_BITS", bits)  # 2: most conversations span segments
    draw = random.Random(bits)
    talks = {c: make_rows(draw, draw.randint(1, 12)) for c in range(150)} | {200: make_rows(draw, 60)}
    rows = [(c, *r, "own", "own") for c, talk in talks.items() for r in talk]
    draw.shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "user", "Lost.", None, None)], KIND).repartition(5)
    found = conversations.repair_report(turns, spark.createDataFrame([(c,) for c in [*talks, 999, 999]], "conv_id long"))
    found = {r[0]: tuple(r[1:]) for r in found.collect()}
    assert found.pop(999) == (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    assert found == {c: expected(talk) for c, talk in talks.items()}


def test_worked_case_and_empty_table(spark):
    talk = [(0, "system", "Be kind."), (1, "user", "Hello there."), (1, "user", "Hello there."), (3, "user", "And"), (4, "assistant", "Hi.")]
    turns = spark.createDataFrame([(7, *r, None, None) for r in talk], KIND)
    summary, repaired = conversations.repair_conversations(turns)
    assert [tuple(r) for r in summary.collect()] == [(7, 1, 0, 1, 1, 2, 4, "KKDDK")]
    assert [(r.role, r.text) for r in repaired.orderBy("segment", "at").collect()] == [("system", "Be kind."), ("user", "Hello there."), ("assistant", "Hi.")]
    empty = turns.limit(0)
    assert conversations.repair_report(empty, empty).count() == 0


def test_search_from_both_ends_finds_the_least_letters():
    draw = random.Random(4)
    names = {"s": "system", "u": "user", "a": "assistant", "?": ""}
    faults = ["", "truncated", "blank", "duplicate"]
    for _ in range(400):
        turns = "".join(draw.choice("0456489CDE7") for _ in range(draw.randint(0, 9)))
        rows = [(names[conversations.INITIALS[int(x, 16) // 4]], faults[int(x, 16) % 4]) for x in turns]
        assert conversations.cheapest(turns, conversations.START, conversations.SOUND_ENDS) == plain_search(rows)
