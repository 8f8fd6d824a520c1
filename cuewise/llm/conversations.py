"""Repair the structure of conversations with as few edits as possible.

A good conversation has the role initials ``(s?(ua)+)?``: maybe a system turn, then user and assistant in
turn. Its turns are neither blank nor repeated and end with a full stop, question or exclamation mark.
The edits and their costs are

* ``D`` delete a turn: 4; blank and repeated turns must go
* ``I`` insert an empty turn of a user or an assistant: 3
* ``K`` keep a turn: 0, or 3 if it is cut short
* ``R`` give a turn to the user or the assistant: 3, or 6 if it is cut short

The cheapest edits are found by iterative-deepening A*: a depth-first search that tries edits in ASCII order
and gives up where the cost so far and a lower bound of the rest exceed a limit. The limit grows to the
least excess until a path ends well. So the first path found is the cheapest, and of equally cheap ones the
least as a string. A table keeps what is known to be missing after a failed state.

Long conversations are searched in pieces, once for each role that a piece can follow and end with. Sums
over the pieces then say which of these searches belong together.

Texts are shuffled once, to write the repaired conversations. Everything else needs one small code per turn.
"""

from __future__ import annotations

import functools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DELETE, INSERT, REROLE, CUT_SHORT = 4, 3, 3, 3
#: Turns that are searched at once.
PIECE = 16
#: What the last turn was: none, system, user, assistant. A conversation may end after none or an assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
STATES = (START, SYSTEM, USER, ASSISTANT)
ENDS = frozenset((START, ASSISTANT))
FOLLOWING = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
LEGAL = ("su", "ua", "au")
#: How a turn is written for the search: its initial or o, in upper case if it is cut short; x must be deleted.
CODES = "suaoSUAOxxxxxxxx"
SPACE = r"\x20\x09-\x0D"


def _next_reply(state: int) -> int:
    """A user follows anything but a user."""
    return ASSISTANT if state == USER else USER


@functools.lru_cache(maxsize=1 << 16)
def cheapest_edits(turns: str, start: int = START, ends: frozenset[int] = ENDS, last: bool = True) -> tuple[int, str] | None:
    """Cost and initials of the cheapest edits that lead from ``start`` to one of ``ends``; None if nothing does.

    Turns are written as in ``CODES``. Only the ``last`` piece of a conversation may end with an insertion,
    so that edits between two pieces belong to one of them.
    """
    n = len(turns)
    bound = [0] * (n + 1)
    for i in range(n - 1, -1, -1):
        bound[i] = bound[i + 1] + (DELETE if turns[i] == "x" else CUT_SHORT if turns[i].isupper() else 0)
    most = (REROLE + CUT_SHORT) * n + 4 * INSERT  # beyond it, there is no way to the ends
    missing: dict[tuple[int, int], int] = {}
    path: list[str] = []

    def edits(i: int, state: int) -> Iterator[tuple[str, int, int, int]]:
        if i < n:
            yield "D", DELETE, i + 1, state
        if i < n or last:
            yield "I", INSERT, i, _next_reply(state)
        if i < n and turns[i] != "x":
            extra = CUT_SHORT if turns[i].isupper() else 0
            kept = FOLLOWING.get((state, turns[i].lower()))
            if kept is not None:
                yield "K", extra, i + 1, kept
            yield "R", REROLE + extra, i + 1, _next_reply(state)

    def search(i: int, state: int, left: int) -> int:
        """0 if the rest can be done for ``left``, else a higher cost that it takes at least."""
        if i == n and state in ends:
            return 0
        least = missing.get((i, state), bound[i])
        if least > left:
            return least
        least = most + 1
        for edit, cost, further, then in edits(i, state):
            if cost + bound[further] > left:
                least = min(least, cost + bound[further])
                continue
            path.append(edit)
            rest = search(further, then, left - cost)
            if not rest:
                return 0
            path.pop()
            least = min(least, cost + rest)
        missing[i, state] = least
        return least

    limit = bound[0]
    while limit <= most:
        rest = search(0, start, limit)
        if not rest:
            return limit, "".join(path)
        limit = rest
    return None


def repair_edits(turns: str) -> tuple[int, str]:
    """Cost and initials of the cheapest edits for a whole conversation of any length."""
    if len(turns) <= PIECE:
        return cheapest_edits(turns)
    pieces = [turns[i : i + PIECE] for i in range(0, len(turns), PIECE)]
    final = {start: cheapest_edits(pieces[-1], start) for start in STATES}
    rest = [{start: found[0] for start, found in final.items() if found}]
    for piece in reversed(pieces[:-1]):
        costs = {}
        for start in STATES:
            sums = [found[0] + cost for end, cost in rest[-1].items()
                    if (found := cheapest_edits(piece, start, frozenset((end,)), False))]
            if sums:
                costs[start] = min(sums)
        rest.append(costs)
    rest.reverse()
    state, done = START, []
    for i, piece in enumerate(pieces[:-1]):
        # Strings for different ends differ before either ends, so the least piece gives the least whole.
        _, edits, state = min((found[0] + cost, found[1], end) for end, cost in rest[i + 1].items()
                              if (found := cheapest_edits(piece, state, frozenset((end,)), False)))
        done.append(edits)
    return rest[0][START], "".join(done) + final[state][1]


def _filled(turns: DataFrame) -> DataFrame:
    """conv_id, turn, role, text, and two hashes that tell turns apart and order those with equal numbers."""
    rows = turns.select("conv_id", F.col("turn").cast("long"), *[F.coalesce(name, F.lit(" ")).alias(name) for name in ("role", "text")])
    return rows.withColumns({"h1": F.xxhash64("role", "text"), "h2": F.xxhash64("text", F.lit(1), "role")})


def _code() -> Column:
    """The place in ``CODES`` of a turn, as far as it can be told without the other turns."""
    initial = F.substring("role", 1, 1)
    letter = F.when(initial == "s", 0).when(initial == "u", 1).when(initial == "a", 2).otherwise(3)
    return letter + (F.when(~F.col("text").rlike(f"[^{SPACE}]"), 8)
                     .when(~F.col("text").rlike(rf"[.!?][{SPACE}]*\z"), 4).otherwise(0))


def conversation_report(turns: DataFrame) -> DataFrame:
    """Faults and repair of every conversation: conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit.

    Takes conv_id, turn, role and text and ignores other columns. A null role or text counts as one space.
    Turns are ordered by number, with null first; equal numbers in an order that depends on role and text
    alone. Each turn counts for its first fault: ``blank`` has only white space, ``duplicate`` repeats role
    and text of an earlier turn, ``truncated`` has no end mark. ``gaps`` counts missing numbers between the
    first and the last, and ``illegal`` neighbours that must not follow each other. ``audit`` has the
    initials of the cheapest edits and ``cost`` is what they cost together. An empty table gives an empty result.
    """
    same = Window.partitionBy("conv_id", "h1", "h2").orderBy(F.col("turn").asc_nulls_first())
    coded = _filled(turns).withColumn("code", _code()).select("conv_id", "turn", "h1", "h2", "code").repartition("conv_id")
    repeated = (F.row_number().over(same) > 1) & (F.col("code") < 8)
    coded = (coded.withColumn("code", F.when(repeated, F.col("code") % 4 + 12).otherwise(F.col("code")).cast("byte"))
             .sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "h1", "h2").select("conv_id", "turn", "code"))
    schema = pa.schema([("conv_id", pa.int64()), *[(name, pa.int64()) for name in (
        "gaps", "blank", "duplicate", "truncated", "illegal", "cost")], ("audit", pa.string())])

    def describe(conv_id: int, parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple:
        numbers, codes = (np.concatenate(column) for column in zip(*parts, strict=True))
        gaps = int(numbers[-1] - numbers[0]) - int(np.count_nonzero(np.diff(numbers))) if len(numbers) else 0
        faults = np.bincount(codes >> 2, minlength=4).tolist()
        initials = codes & 3
        follows = 4 * initials[:-1] + initials[1:]
        legal = sum(int(np.count_nonzero(follows == 4 * "sua".index(one) + "sua".index(other))) for one, other in LEGAL)
        return (conv_id, gaps, faults[2], faults[3], faults[1], len(codes) - 1 - legal,
                *repair_edits(np.frombuffer(CODES.encode(), np.uint8)[codes].tobytes().decode()))

    def report(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, parts = None, []
        for batch in batches:
            rows, ids, codes = [], batch["conv_id"].to_numpy(), batch["code"].to_numpy()
            known = batch["turn"].is_valid().to_numpy(zero_copy_only=False)
            numbers = batch["turn"].fill_null(0).to_numpy()
            edges = [0, *(np.flatnonzero(ids[1:] != ids[:-1]) + 1), len(ids)]
            for low, high in zip(edges, edges[1:], strict=False):
                if low == high:
                    continue
                if parts and ids[low] != current:
                    rows.append(describe(current, parts))
                    parts = []
                current = int(ids[low])
                parts.append((numbers[low:high][known[low:high]], codes[low:high]))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(
                    zip(*rows, strict=True), schema.types, strict=True)], schema=schema)
        if parts:
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, describe(current, parts), strict=True))], schema)

    return coded.mapInArrow(report, "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, "
                                    "cost long, audit string")


def repaired_turns(turns: DataFrame, report: DataFrame) -> DataFrame:
    """conv_id, place (from 0), role and text of all turns after the edits in the ``report`` on the same turns.

    The turns of a conversation follow each other in one partition. A conversation without any is missing.
    """
    edits = report.select("conv_id", F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"), F.col("audit").alias("text"),
                          *[F.lit(0).cast("long").alias(name) for name in ("h1", "h2")], F.lit(0).alias("kind"))
    rows = (_filled(turns).withColumn("kind", F.lit(1)).unionByName(edits).repartition("conv_id")
            .sortWithinPartitions("conv_id", "kind", F.col("turn").asc_nulls_first(), "h1", "h2").select("conv_id", "kind", "role", "text"))

    def repair(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        audit, at, state, place = "", 0, START, 0
        for batch in batches:
            done = []

            def write(conv_id: int, role: str, text: str) -> None:
                nonlocal state, place
                done.append((conv_id, place, role, text))
                state, place = FOLLOWING[state, role[0]], place + 1

            def insert(conv_id: int) -> None:
                nonlocal at
                while at < len(audit) and audit[at] == "I":
                    write(conv_id, "assistant" if state == USER else "user", "")
                    at += 1

            for conv_id, kind, role, text in zip(*[column.to_pylist() for column in batch.columns], strict=True):
                if kind == 0:
                    audit, at, state, place = text, 0, START, 0
                else:
                    edit, at = audit[at], at + 1
                    if edit != "D":
                        write(conv_id, role if edit == "K" else "assistant" if state == USER else "user", text)
                insert(conv_id)
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*done, strict=True)],
                                                 ["conv_id", "place", "role", "text"])

    return rows.mapInArrow(repair, "conv_id long, place long, role string, text string")
