"""Conversation repair against a plain search over all edits."""

import hashlib
import heapq

import numpy as np
import pytest

from tillroll.llm import dialogues

NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}
ROLES = {"u": "user", "a": "assistant"}


def cheapest(turns):
    """Faults, cost, edits and repaired lines of turns (role, text), by uniform-cost search in alphabetical order."""
    seen, faults = set(), []
    for turn in turns:
        end = turn[1].rstrip(dialogues.SPACES)[-1:]
        faults.append("blank" if not end else "duplicate" if turn in seen else "" if end in ".!?" else "truncated")
        seen.add(turn)
    heap, done = [(0, "", 0, "", ())], set()
    while heap:
        cost, edits, i, state, lines = heapq.heappop(heap)
        if i == len(turns) and state in ("", "a"):
            return faults, cost, edits, "\n".join(lines)
        if (i, state) in done:
            continue
        done.add((i, state))
        added = [(n, r) for n, r in ROLES.items() if n in NEXT[state]]
        for n, r in added:
            heapq.heappush(heap, (cost + 3, edits + "I", i, n, (*lines, f"{r}:")))
        if i < len(turns):
            (role, text), cut = turns[i], 3 * (faults[i] == "truncated")
            heapq.heappush(heap, (cost + 4, edits + "D", i + 1, state, lines))
            if faults[i] not in ("blank", "duplicate"):
                if role[:1] and role[:1] in NEXT[state]:
                    heapq.heappush(heap, (cost + cut, edits + "K", i + 1, role[:1], (*lines, f"{role}:{text}")))
                for n, r in added:
                    heapq.heappush(heap, (cost + cut + 3, edits + "R", i + 1, n, (*lines, f"{r}:{text}")))


@pytest.fixture(scope="module")
def conversations():
    # Made-up turns, many with faults.
    rng = np.random.default_rng(4)
    roles = ["system", "user", "user", "assistant", "assistant", "tool", "", None]
    texts = ["Yes.", "No!", "Why?", "And", "ok. ", " \n", "", None, "a: b", "ü."]
    found = {}
    for k in range(300):
        n = 60 if k < 3 else rng.integers(1, 9)
        found[k if k else None] = [(None if rng.random() < 0.1 else int(rng.integers(0, 12)), rng.choice(roles), rng.choice(texts)) for _ in range(n)]
    return found


@pytest.mark.parametrize("piece_bits", [1, dialogues.PIECE_BITS])
def test_repairs_equal_a_plain_search(spark, conversations, monkeypatch, piece_bits):
    monkeypatch.setattr(dialogues, "PIECE_BITS", piece_bits)
    rows = [(k, *turn, "x", 0) for k, turns in conversations.items() for turn in turns]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, at string, piece int").repartition(7)
    found = {r.conv_id: r for r in dialogues.conversation_repairs(turns).collect()}
    assert found.keys() == conversations.keys()
    for k, turns in conversations.items():
        turns = sorted(((t is not None, t or 0, " " if r is None else str(r), " " if x is None else str(x)) for t, r, x in turns))
        faults, cost, edits, text = cheapest([t[2:] for t in turns])
        numbers = [t[1] for t in turns if t[0]]
        pairs = [a[2][:1] + b[2][:1] for a, b in zip(turns, turns[1:])]
        r = found[k]
        assert (r.cost, r.audit, r.repaired_sha256) == (cost, edits, hashlib.sha256(text.encode()).hexdigest())
        assert (r.blank, r.duplicate, r.truncated) == tuple(faults.count(f) for f in ("blank", "duplicate", "truncated"))
        assert r.illegal == sum(p not in ("su", "ua", "au") for p in pairs)
        assert r.gaps == (max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0)


def test_long_conversations_are_repaired_piece_by_piece(monkeypatch):
    codes = [np.random.default_rng(5).integers(0, 16, 3000)]
    whole = dialogues.repairs(codes)
    monkeypatch.setattr(dialogues, "PIECE_BITS", 3)
    assert dialogues.repairs(codes) == whole


def test_no_turns_no_conversations(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert dialogues.conversation_repairs(turns).collect() == []
