"""Repair the structure of conversations: who speaks when, and whether each turn is whole.

A conversation should be empty, or an optional system turn and then user and
assistant in turn, the assistant last. Blank and repeated turns must go;
truncated ones cost extra to keep. The cheapest edits are found by aligning the
turns to every feasible length of that pattern with the Wagner-Fischer table.
The best cost so far bounds how far an alignment can stray from the diagonal
(Ukkonen's band), so most lengths are dropped unseen, and of equally cheap
repairs the one whose audit (its edits' initials) comes first wins.

A long conversation is aligned in pieces, from its end to its start: for each
point of the pattern at which a piece may begin, its best repair includes what
the pieces after it will cost. That gives the same repair as one large table.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from math import inf

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from starmart.llm.linking import saved
from starmart.llm.ordering import ranked

DELETE, INSERT, RENAME, TRUNCATED = 2, 5, 1, 5
#: Turns that are aligned at once.
PIECE = 16
#: White space, as it parts words.
BLANKS = " \t\n\x0b\f\r"

#: Where the pattern stands: before anything, or after a turn of the system, the user or the assistant.
POINTS = ["", "s", "u", "a"]
#: What the pattern's end costs at each of these points.
END = (0, inf, inf, 0)

TURN = "struct<edit:string,place:long,role:string>"


def patterns(point: str, length: int) -> list[str]:
    """The speakers that can follow a point, for a number of turns."""
    if not length:
        return [""]
    turns = ("au" if point == "u" else "ua") * (length // 2 + 1)
    return [turns[:length]] + ([] if point else ["s" + turns[:length - 1]])


def align(turns: str, pattern: str, limit: float, at_end: bool) -> tuple[float, str] | None:
    """The cheapest edits that make ``turns`` follow the pattern, as (cost, audit); None beyond ``limit``.

    A turn is two characters: its speaker's initial, and ``.`` if it is whole,
    ``t`` if truncated, another letter if it must go. Of equal costs, the audit
    that comes first in ASCII order is taken. Turns are added behind the last one
    ``at_end`` of the conversation only.
    """
    n, m = len(turns) // 2, len(pattern)
    spare = limit - (DELETE * (n - m) if n > m else INSERT * (m - n))
    if spare < 0:
        return None
    # Each insertion beyond those that the lengths ask for needs another deletion.
    extra = n + m if spare == inf else int(spare // (DELETE + INSERT))
    left, right = max(0, n - m) + extra, max(0, m - n) + extra
    table = [[inf] * (m + 2) for _ in range(n + 2)]
    table[n][m] = 0
    moves: dict[tuple[int, int], tuple[str, int, int]] = {}
    for i in range(n, -1, -1):
        row, below = table[i], table[i + 1]
        speaker, fault = turns[2 * i:2 * i + 2] or "  "
        for j in range(min(m, i + right), max(0, i - left) - 1, -1):
            if i == n and j == m:
                continue
            best, move = inf, None
            wanted = pattern[j] if j < m else ""
            if i < n:  # candidates in ASCII order of their initials, so that the first of the cheapest stays
                best, move = below[j] + DELETE, ("D", i + 1, j)
            if wanted in ("u", "a") and (i < n or at_end) and row[j + 1] + INSERT < best:
                best, move = row[j + 1] + INSERT, ("I", i, j + 1)
            if i < n and wanted and fault in ".t":
                rest = below[j + 1] + (TRUNCATED if fault == "t" else 0)
                if speaker == wanted and rest < best:
                    best, move = rest, ("K", i + 1, j + 1)
                if wanted != "s" and rest + RENAME < best:
                    best, move = rest + RENAME, ("R", i + 1, j + 1)
            row[j] = best
            if move:
                moves[i, j] = move
    if table[0][0] > limit or table[0][0] == inf:
        return None
    audit, i, j = [], 0, 0
    while (i, j) != (n, m):
        edit, i, j = moves[i, j]
        audit.append(edit)
    return table[0][0], "".join(audit)


@lru_cache(maxsize=100_000)
def repair_piece(turns: str, point: int, after: tuple[float, ...], at_end: bool) -> tuple[float, str, int]:
    """(cost with what follows, audit, point reached) of the best repair of a piece that begins at a point.

    ``after`` is the cost of everything behind the piece, by the point that it reaches.
    """
    n, best, least = len(turns) // 2, (inf, "", 0), min(after)
    apart = 0
    while apart <= n or INSERT * apart + least <= best[0]:
        for length in {n - apart, n + apart}:
            for pattern in patterns(POINTS[point], length) if length >= 0 else ():
                reached = POINTS.index(pattern[-1]) if pattern else point
                found = align(turns, pattern, best[0] - after[reached], at_end) if after[reached] < inf else None
                if found:
                    best = min(best, (found[0] + after[reached], found[1], reached))
        apart += 1
        if DELETE * apart + least > best[0]:
            break
    return best


def repair(turns: str) -> tuple[int, str]:
    """(cost, audit) of the best repair of a whole conversation."""
    if not turns:
        return 0, ""
    pieces = [turns[k:k + 2 * PIECE] for k in range(0, len(turns), 2 * PIECE)]
    after, base, plans = END, 0, []
    for k, piece in reversed(list(enumerate(pieces))):
        plan = [repair_piece(piece, point, after, k == len(pieces) - 1) for point in range(4 if k else 1)]
        plans.append(plan)
        least = min(cost for cost, _, _ in plan)
        base += least
        after = tuple(cost - least for cost, _, _ in plan)  # so that equal pieces are aligned once
    audit, point = [], 0
    for plan in reversed(plans):
        _, edits, point = plan[point]
        audit.append(edits)
    return int(base), "".join(audit)


def _steps(turns: str, audit: str) -> list[dict]:
    """Each edit with the place of the turn it is about (null for a new one) and that turn's new role (null if it keeps its own)."""
    steps, place, last = [], 0, ""
    for edit in audit:
        if edit != "D":
            last = turns[2 * place] if edit == "K" else "a" if last == "u" else "u"
        role = {"u": "user", "a": "assistant"}[last] if edit in "IR" else None
        steps.append({"edit": edit, "place": None if edit == "I" else place, "role": role})
        place += edit != "I"
    return steps


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    steps = pa.list_(pa.struct({"edit": pa.string(), "place": pa.int64(), "role": pa.string()}))
    for batch in batches:
        rows = []
        for turns in batch.column(1).to_pylist():
            speakers = turns[::2]
            illegal = sum(speakers[k:k + 2] not in ("su", "ua", "au") for k in range(len(speakers) - 1))
            cost, audit = repair(turns)
            rows.append((illegal, cost, audit, _steps(turns, audit)))
        columns = list(zip(*rows, strict=True)) or [[]] * 4
        yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, columns, (pa.int64(), pa.int64(), pa.string(), steps))],
                                         ["conversation", "illegal", "cost", "audit", "steps"])


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Find each conversation's faults and repair it: (report, repaired turns).

    Takes conv_id, turn (a number), role and text, whatever else there is. Turns
    are read in ascending order, those without a number first, and equal numbers
    by role and text. A null role or text counts as one space. Rows without a
    conv_id are one conversation.

    The report has one row per conversation: conv_id; gaps (numbers missing
    between the least and the greatest); blank, duplicate (role and text stood in
    an earlier turn) and truncated (no ``.``, ``!`` or ``?`` at the end), each turn
    counted by the first of these that fits; illegal (neighbours that may not
    follow each other); cost; and audit, the initials of the edits Keep, Rename
    (to user or assistant), Delete and Insert. The repaired turns have conv_id,
    turn (from 0), role and text; new turns have an empty text.

    Each conversation is aligned in one task, as two characters a turn; its texts
    are never gathered.
    """
    spaced = turns.select("conv_id", F.col("turn").cast("long").alias("turn"),
                          *(F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")))
    rows = ranked(spaced, F.col("conv_id"), [F.col("turn").asc_nulls_first(), F.col("role"), F.col("text")], "turns")
    rows = saved(rows.withColumn("conversation", F.struct("conv_id")).withColumn("said", F.sha2("text", 256)), "placed-turns")
    earlier = (rows.groupBy("conversation", "role", "said").agg(F.min("place").alias("first"), F.count("*").alias("n"))
               .where("n > 1").drop("n"))
    text = F.rtrim("text", F.lit(BLANKS))
    fault = (F.when(text == "", "b").when(F.col("place") > F.col("first"), "d")
             .when(F.substring(text, -1, 1).isin(".", "!", "?"), ".").otherwise("t"))
    speaker = F.rpad(F.substring("role", 1, 1), 1, " ")
    judged = rows.join(earlier, ["conversation", "role", "said"], "left").select(
        "conversation", "turn", "place", fault.alias("fault"), F.concat(speaker, fault).alias("code"))

    # First runs of turns are joined, then a conversation's runs: no task holds more of one than two characters a turn.
    faults = {name: F.count(F.when(F.col("fault") == name[0], 1)) for name in ("blank", "duplicate", "truncated")}
    runs = judged.groupBy("conversation", F.expr("place div 1000").alias("run")).agg(
        F.array_join(F.sort_array(F.collect_list(F.struct("place", "code")))["code"], "").alias("codes"),
        *(n.alias(name) for name, n in faults.items()))
    whole = runs.groupBy("conversation").agg(
        F.array_join(F.sort_array(F.collect_list(F.struct("run", "codes")))["codes"], "").alias("codes"),
        *(F.sum(name).alias(name) for name in faults))
    numbers = judged.groupBy("conversation").agg(F.coalesce(
        F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"))
    edits = whole.select("conversation", "codes").mapInArrow(
        _repair, f"conversation struct<conv_id:{dict(turns.dtypes)['conv_id']}>, illegal long, cost long, audit string, steps array<{TURN}>")
    report = saved(whole.drop("codes").join(numbers, "conversation").join(edits, "conversation"), "repairs")

    steps = (report.select("conversation", F.posexplode("steps").alias("turn", "step")).where("step.edit <> 'D'")
             .select("conversation", "turn", "step.*"))
    kept = steps.where("place is not null").withColumnRenamed("role", "new_role").join(
        rows.select("conversation", "place", "role", "text"), ["conversation", "place"])
    repaired = kept.select("conversation", "turn", F.coalesce("new_role", "role").alias("role"), "text").union(
        steps.where("place is null").select("conversation", "turn", "role", F.lit("")))
    return (report.select("conversation.conv_id", "gaps", *faults, "illegal", "cost", "audit"),
            repaired.select("conversation.conv_id", F.col("turn").cast("long").alias("turn"), "role", "text"))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["conv_id", "sha256"]
    current, state, kind = None, None, None
    for batch in batches:
        kind, done = batch.schema.field(0).type, []
        for conv_id, role, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            line = f"{role}:{text}".encode()
            if state is not None and conv_id == current:
                state.update(b"\n" + line)
                continue
            if state is not None:
                done.append((current, state.hexdigest()))
            current, state = conv_id, sha256(line)
        if done:
            yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*done, strict=True), (kind, pa.string()))), names)
    if state is not None:
        yield pa.RecordBatch.from_arrays([pa.array([current], kind), pa.array([state.hexdigest()])], names)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's lines ``role:text`` in order of turn: conv_id, sha256.

    A task reads a conversation as a stream and holds only the digest's state.
    """
    ordered = turns.select("conv_id", "turn", "role", "text").repartition("conv_id").sortWithinPartitions("conv_id", "turn")
    return ordered.drop("turn").mapInArrow(_digests, f"conv_id {dict(turns.dtypes)['conv_id']}, sha256 string")
