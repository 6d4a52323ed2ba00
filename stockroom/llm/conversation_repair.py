"""Conversations brought back to an order of speakers that a chat may have, at the least cost."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from stockroom.staging import saved

# The automaton of the grammar, by the initials of system, user and assistant:
#   chat -> nothing | turns | s turns
#   turns -> u a | turns u a
SHIFT = {(0, "s"): 2, (0, "u"): 3, (1, "u"): 5, (2, "u"): 3, (3, "a"): 6, (4, "u"): 5, (5, "a"): 7}
#: States that end a right side for `turns`, with its length, and where `turns` lead from the state below.
REDUCE, TURNS = {6: 2, 7: 3}, {0: 1, 2: 4}
ACCEPT = (0, 1, 4)
#: A stack for each state that can be on top between two turns. What may follow depends on the top alone.
STACKS = {0: (0,), 1: (0, 1), 2: (0, 2), 3: (0, 3), 4: (0, 2, 4), 5: (0, 1, 5)}

COSTS = {"K": 0, "R": 2, "I": 2, "D": 3}
ROLES = {"u": "user", "a": "assistant"}
LEGAL = {"su", "ua", "au"}
SPACE = " \t\n\x0b\x0c\r"
#: Turns that are weighed in one piece; longer conversations are put together from several.
PIECE = 1024

Tops = dict[int, tuple[int, str, tuple[int, ...]]]

_KEY = [("conv_id", pa.int64()), ("piece", pa.int64())]
_WEIGHED = pa.schema([*_KEY, ("signs", pa.string()), ("tops", pa.list_(pa.struct([("entry", pa.int64()), ("state", pa.int64()), ("cost", pa.int64()), ("audit", pa.string())])))])
_CHOSEN = pa.schema([*_KEY, ("entry", pa.int64()), ("audit", pa.string()), *[(c, pa.int64()) for c in ("cost", "illegal", "blank", "duplicate", "truncated")]])
_EDITS = pa.schema([*_KEY, ("step", pa.int64()), ("row", pa.int64()), ("edit", pa.string()), ("new_role", pa.string())])


@cache
def shift(stack: tuple[int, ...], role: str) -> tuple[int, ...] | None:
    """The stack after one more turn, reduced as far as it goes, or None if the grammar forbids the role here."""
    if (stack[-1], role) not in SHIFT:
        return None
    stack += (SHIFT[stack[-1], role],)
    while stack[-1] in REDUCE:
        stack = stack[: -REDUCE[stack[-1]]]
        stack += (TURNS[stack[-1]],)
    return stack


def _offer(tops: Tops, stack: tuple[int, ...] | None, cost: int, audit: str) -> bool:
    """Merge a stack into those of the same top; the least (cost, audit) stays."""
    if stack is None or stack[-1] in tops and tops[stack[-1]][:2] <= (cost, audit):
        return False
    tops[stack[-1]] = cost, audit, stack
    return True


def _inserted(tops: Tops) -> Tops:
    waiting = list(tops.values())
    while waiting:
        cost, audit, stack = waiting.pop()
        for new in (shift(stack, role) for role in ROLES):
            if _offer(tops, new, cost + COSTS["I"], audit + "I"):
                waiting.append(tops[new[-1]])
    return tops


def weigh(signs: str, entry: int) -> Tops:
    """The best edits of some turns for each state they can end in, from the state `entry`.

    `signs` has two characters a turn: the role's initial and the fault (b, d, t or -). Inserts stand before
    the turn that they make room for.
    """
    tops: Tops = {entry: (0, "", STACKS[entry])}
    for role, fault in zip(signs[::2], signs[1::2]):
        new: Tops = {}
        for cost, audit, stack in _inserted(tops).values():
            _offer(new, stack, cost + COSTS["D"], audit + "D")
            if fault not in "bd":
                cost += fault == "t"
                _offer(new, shift(stack, role), cost, audit + "K")
                for other in ROLES:
                    _offer(new, shift(stack, other), cost + COSTS["R"], audit + "R")
        tops = new
    return tops


def join_pieces(tables: Iterable[dict[int, Tops]]) -> tuple[int, list[tuple[int, str]]]:
    """The least cost over a conversation's pieces, and each piece's entry state and edits."""
    # Audits are tuples of pieces. Each ends with a turn, so that none starts another and they compare as joined texts do.
    best: dict[int, tuple[int, tuple[str, ...], tuple[int, ...]]] = {0: (0, (), ())}
    for table in tables:
        new: dict = {}
        for entry, (cost, audits, entries) in best.items():
            for state, (more, audit, _) in table[entry].items():
                found = cost + more, (*audits, audit), (*entries, entry)
                new[state] = min(new.get(state, found), found)
        best = new
    ends = []
    for state, (cost, audits, entries) in best.items():
        tops = _inserted({state: (cost, "", STACKS[state])})
        ends += [(tops[s][0], (*audits, tops[s][1]), entries) for s in ACCEPT if s in tops]
    cost, audits, entries = min(ends)
    return cost, [*zip(entries, (*audits[:-2], "".join(audits[-2:])))]


def _weigh_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in batches:
        tables = []
        for signs, head in zip(b["signs"].to_pylist(), b["head"].to_pylist()):
            tables.append([{"entry": e, "state": s, "cost": c, "audit": a} for e in ([0] if head else STACKS) for s, (c, a, _) in weigh(signs, e).items()])
        yield pa.RecordBatch.from_arrays([b["conv_id"], b["piece"], b["signs"], pa.array(tables, _WEIGHED.field("tops").type)], schema=_WEIGHED)


def _choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reads pieces sorted by conversation and place; holds the edits of one conversation."""

    def tables(pieces: list[dict]) -> Iterator[dict[int, Tops]]:
        for p in pieces:
            table: dict[int, Tops] = {}
            for t in p["tops"]:
                table.setdefault(t["entry"], {})[t["state"]] = t["cost"], t["audit"], ()
            yield table

    for conv, rows in groupby((r for b in batches for r in b.to_pylist()), lambda r: r["conv_id"]):
        pieces = list(rows)
        cost, chosen = join_pieces(tables(pieces))
        out, last = [], ""
        for p, (entry, audit) in zip(pieces, chosen):
            roles, faults = last + p["signs"][::2], p["signs"][1::2]
            illegal = sum(a + b not in LEGAL for a, b in zip(roles, roles[1:]))
            out.append({"conv_id": conv, "piece": p["piece"], "entry": entry, "audit": audit, "cost": cost, "illegal": illegal, **{n: faults.count(n[0]) for n in ("blank", "duplicate", "truncated")}})
            cost, last = 0, roles[-1]
        yield pa.RecordBatch.from_pylist(out, _CHOSEN)


def _spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per turn that stays or is new, with its new role if it has one."""
    for b in batches:
        for p in b.to_pylist():
            stack, turns, out = STACKS[p["entry"]], iter(zip(p["rows"], p["signs"][::2])), []
            for step, edit in enumerate(p["audit"]):
                row, role = (None, None) if edit == "I" else next(turns)
                if edit in "RI":
                    role = next(r for r in ROLES if shift(stack, r))
                if edit != "D":
                    stack = shift(stack, role)
                    out.append({"conv_id": p["conv_id"], "piece": p["piece"], "step": step, "row": row, "edit": edit, "new_role": ROLES[role] if edit in "RI" else None})
            yield pa.RecordBatch.from_pylist(out, _EDITS)


class Repair(NamedTuple):
    turns: DataFrame
    summary: DataFrame


def repair_conversations(conversations: DataFrame) -> Repair:
    """Repair every conversation of `conversations` (conv_id, turn, role, text).

    A repaired one is empty, or has an optional system turn and then user and assistant in turns. The repair
    keeps turns (K, free), gives them another role (R, costs 2), deletes them (D, 3) or inserts empty ones
    (I, 2). Blank turns, and those whose role and text stood earlier in the conversation, must go; one that
    stays though it doesn't end with . ! or ? costs 1. The cheapest edits win, among equals the first by letters.

    `summary` has a row per conversation: how many turns are blank, duplicate or truncated (the first of these
    counts), how many neighbours are illegal, the missing turn numbers (gaps), the cost, and the edits as the
    text audit. `turns` has the repaired turns, in order of piece and step, with the edit of each.

    Null roles and texts count as one space. Turns go by number, nulls first, then by role and by the text's
    start. Rows of a null conv_id form one conversation; other columns are ignored; no rows give none.
    """
    text, role = F.coalesce("text", F.lit(" ")), F.coalesce("role", F.lit(" "))
    turns = saved(conversations.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"), F.monotonically_increasing_id().alias("row")))
    last = F.right(F.rtrim("text", F.lit(SPACE)), F.lit(1))
    end = F.when(last == "", "b").when(~last.isin(*".!?"), "t").otherwise("-")
    initial = F.left("role", F.lit(1))
    order = ["conv_id", "turn", "role", "start", "content", "row"]
    marks = turns.select(*order[:3], F.left("text", F.lit(64)).alias("start"), F.sha2("text", 256).alias("content"), "row", end.alias("end"), F.when(initial.isin("s", "u", "a"), initial).otherwise("-").alias("initial"))
    # Ranges of the whole order, so that a conversation of any length is spread over tasks.
    placed = saved(marks.repartitionByRange(*order).sortWithinPartitions(*order).drop("start").withColumn("place", F.monotonically_increasing_id()))
    firsts = placed.groupBy("conv_id", "role", "content").agg(F.min("place").alias("place")).select("place", F.lit(True).alias("first"))
    fault = F.when((F.col("end") != "b") & F.col("first").isNull(), "d").otherwise(F.col("end"))
    signs = placed.select("conv_id", "place", "row", "initial", "end").join(firsts, "place", "left").select("conv_id", F.floor(F.col("place") / PIECE).alias("piece"), F.struct("place", "row", F.concat("initial", fault).alias("sign")).alias("s"))
    pieces = signs.groupBy("conv_id", "piece").agg(F.sort_array(F.collect_list("s")).alias("s"))
    head = F.row_number().over(Window.partitionBy("conv_id").orderBy("piece")) == 1
    pieces = saved(pieces.select("conv_id", "piece", F.array_join("s.sign", "").alias("signs"), F.col("s.row").alias("rows")).withColumn("head", head))

    tops = pieces.select("conv_id", "piece", "signs", "head").mapInArrow(_weigh_pieces, from_arrow_schema(_WEIGHED))
    chosen = saved(tops.repartition("conv_id").sortWithinPartitions("conv_id", "piece").mapInArrow(_choose, from_arrow_schema(_CHOSEN)))
    same = (F.col("c.piece") == F.col("p.piece")) & F.col("c.conv_id").eqNullSafe(F.col("p.conv_id"))
    edits = chosen.alias("c").join(pieces.alias("p"), same).select("c.conv_id", "c.piece", "c.entry", "c.audit", "p.signs", "p.rows").mapInArrow(_spell, from_arrow_schema(_EDITS))
    repaired = edits.join(turns.select("row", "turn", "role", "text"), "row", "left").select("conv_id", "piece", "step", "edit", "turn", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))

    numbers = turns.groupBy("conv_id").agg(F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"))
    sums = chosen.groupBy("conv_id").agg(*[F.sum(c).alias(c) for c in ("blank", "duplicate", "truncated", "illegal", "cost")], F.array_join(F.sort_array(F.collect_list(F.struct("piece", "audit"))).getField("audit"), "").alias("audit"))
    summary = numbers.alias("n").join(sums.alias("s"), F.col("n.conv_id").eqNullSafe(F.col("s.conv_id"))).select("n.*", "blank", "duplicate", "truncated", "illegal", "cost", "audit")
    return Repair(repaired, summary)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """(conv_id, sha256) of each conversation's `role:text`, joined by line feeds, in order of piece and step.

    A digest is made turn by turn, so one task reads a conversation, but never holds it.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (r for b in batches for r in zip(b["conv_id"].to_pylist(), b["line"].cast(pa.binary())))
        for conv, lines in groupby(rows, lambda r: r[0]):
            digest, gap = hashlib.sha256(), b""
            for _, line in lines:
                digest.update(gap + line.as_py())
                gap = b"\n"
            yield pa.RecordBatch.from_arrays([pa.array([conv], pa.int64()), pa.array([digest.hexdigest()])], ["conv_id", "sha256"])

    named = turns.select("conv_id", "piece", "step", F.concat("role", F.lit(":"), "text").alias("line"))
    return named.repartition("conv_id").sortWithinPartitions("conv_id", "piece", "step").mapInArrow(run, "conv_id long, sha256 string")
