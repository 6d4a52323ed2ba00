import hashlib
import heapq
import random

import pytest

from stockroom.llm import conversation_repair as cr

SPACE = " \t\n\x0b\x0c\r"
NEXT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
NAMES = {"u": "user", "a": "assistant"}


def faults(rows):
    seen, out = set(), ""
    for _, role, text in rows:
        bare = text.strip(SPACE)
        out += "b" if not bare else "d" if (role, text) in seen else "t" if bare[-1] not in ".!?" else "-"
        seen.add((role, text))
    return out


def cheapest(rows):
    """The least (cost, audit) and the repaired turns, by search over whole texts."""
    fault, heap, done = faults(rows), [(0, "", 0, 0, ())], set()
    while True:
        cost, audit, i, state, out = heapq.heappop(heap)
        if i == len(rows) and state in (0, 3):
            return cost, audit, out
        if (i, state) in done:
            continue
        done.add((i, state))
        for r, name in NAMES.items():
            if (state, r) in NEXT:
                heapq.heappush(heap, (cost + 2, audit + "I", i, NEXT[state, r], (*out, (name, ""))))
        if i < len(rows):
            _, role, text = rows[i]
            heapq.heappush(heap, (cost + 3, audit + "D", i + 1, state, out))
            if fault[i] in "t-":
                cost += fault[i] == "t"
                if (state, role[:1]) in NEXT:
                    heapq.heappush(heap, (cost, audit + "K", i + 1, NEXT[state, role[:1]], (*out, (role, text))))
                for r, name in NAMES.items():
                    if (state, r) in NEXT:
                        heapq.heappush(heap, (cost + 2, audit + "R", i + 1, NEXT[state, r], (*out, (name, text))))


def repaired(spark, rows):
    df = spark.createDataFrame([(c, t, r, x, 1) for c, t, r, x in rows], "conv_id long, turn long, role string, text string, cost int")
    repair = cr.repair_conversations(df)
    turns = {}
    for r in sorted(repair.turns.collect(), key=lambda r: (r.piece, r.step)):
        turns.setdefault(r.conv_id, []).append((r.role, r.text))
    return {r.conv_id: r for r in repair.summary.collect()}, turns, {r.conv_id: r.sha256 for r in cr.conversation_digests(repair.turns).collect()}


def test_made_up_conversations_are_repaired_at_least_cost(spark):
    rnd, rows = random.Random(7), []
    for c in range(120):
        for t in range(rnd.randint(1, 9)):
            rows.append((c, t if rnd.random() < 0.9 else None, rnd.choice(["user", "assistant", "user", "assistant", "system", "tool", None]), rnd.choice(["Hi.", f"So {t}", f"Yes {t}!", " \n", "", None, f"End {t}? "])))
    rows += [(None, 1, "user", "Who?"), (None, 2, "user", "Who?")]
    rows += [(900, 5, "user", "Again.")] * 3000  # one turn many times
    rows += [(901, t, ["user", "assistant"][t % 2 if t < 2500 else (t + 1) % 2], f"Turn {t}.") for t in range(5000)]
    rows += [(902, 1, "user", "word " * 200_000)]
    summary, turns, digests = repaired(spark, rows)
    groups = {}
    for c, t, r, x in rows:
        groups.setdefault(c, []).append((t, " " if r is None else r, " " if x is None else x))
    assert set(summary) == set(groups)
    for c, group in groups.items():
        group.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
        got, fault = summary[c], faults(group)
        assert [got.blank, got.duplicate, got.truncated] == [fault.count(f) for f in "bdt"]
        assert got.illegal == sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(group, group[1:]))
        numbers = {t for t, *_ in group} - {None}
        assert got.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        if c != 901:  # too long for the search below
            cost, audit, out = cheapest(group)
            assert (got.cost, got.audit, turns.get(c, [])) == (cost, audit, list(out))
        if c in turns:
            assert digests[c] == hashlib.sha256("\n".join(f"{r}:{x}" for r, x in turns[c]).encode()).hexdigest()
    # Two assistant turns meet in the middle, and the last user turn lacks an answer.
    assert summary[901].audit == ("K" * 2500 + "I") * 2 and summary[901].cost == 4


def test_no_rows_give_none(spark):
    assert repaired(spark, []) == ({}, {}, {})


@pytest.mark.parametrize("size", [1, 2, 5])
def test_pieces_join_to_the_same_edits(size):
    rnd = random.Random(size)
    for _ in range(300):
        signs = ["".join([rnd.choice("sua-"), rnd.choice("---tbd")]) for _ in range(rnd.randint(1, 12))]
        whole = cr.join_pieces([{0: cr.weigh("".join(signs), 0)}])
        parts = ["".join(signs[k : k + size]) for k in range(0, len(signs), size)]
        cost, pieces = cr.join_pieces([{e: cr.weigh(p, e) for e in cr.STACKS} for p in parts])
        assert (cost, "".join(a for _, a in pieces)) == (whole[0], whole[1][0][1])
