"""Repair of the turn structure of conversations.

A sound conversation is an optional system turn followed by pairs of a user's and an
assistant's turn.  Damaged ones are mended by the cheapest edits: a turn is kept,
gets another role or is deleted, and empty turns are inserted.  The edits form a
lattice of turns read and roles seen so far.  A bidirectional Dijkstra search walks it
from both ends; once the two searches meet, it finishes everything of equal cost that
crosses between them, and of all cheapest edits takes those whose letters (K, R, D, I)
come first in the alphabet.

Messages are compared by digest, so only the last steps read texts again.  Turns are
sorted over all conversations and cut into segments.  For a conversation that spans
several, each segment is searched between every two states, by itself, and the results
are joined; so a huge conversation is searched by many tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, DataType, IntegerType, LongType, StringType, StructField, StructType

from pitwall.llm.components import stored

#: Turns of a segment, as a power of two.
SEGMENT_BITS = 9

#: A turn is one hex digit: the place of its role's initial here, times four, plus its fault.
INITIALS = "sua?"
FINE, TRUNCATED, BLANK, DUPLICATE = range(4)
DELETE, REROLE, INSERT, CUT_OFF = 2, 1, 5, 5

#: What may follow: nothing yet, a system turn, a user's turn, an assistant's turn.
START, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = ({"s": SYSTEM, "u": USER}, {"u": USER}, {"a": ASSISTANT}, {"u": USER})
ROLES = {USER: "user", ASSISTANT: "assistant"}
SOUND_ENDS = (START, ASSISTANT)

Way = tuple[int, str]


def _moves(state: int, turn: int) -> list[tuple[int, str, int]]:
    """Cost, letter and next state of each edit of a turn."""
    initial, fault = INITIALS[turn // 4], turn % 4
    found = [(DELETE, "D", state)]
    if fault in (FINE, TRUNCATED):
        extra = CUT_OFF if fault == TRUNCATED else 0
        found += [(extra, "K", FOLLOWS[state][initial])] if initial in FOLLOWS[state] else []
        found += [(REROLE + extra, "R", after) for after in FOLLOWS[state].values() if after in ROLES]
    return found


INSERTS = [[(INSERT, "I", after) for after in FOLLOWS[state].values() if after in ROLES] for state in range(4)]
FORTH = [[_moves(state, turn) for state in range(4)] for turn in range(16)]


def _reversed(moves: list[list[tuple[int, str, int]]]) -> list[list[tuple[int, str, int]]]:
    return [[(cost, letter, state) for state in range(4) for cost, letter, to in moves[state] if to == after] for after in range(4)]


INSERTS_BACK, BACK = _reversed(INSERTS), [_reversed(x) for x in FORTH]


@lru_cache(1 << 14)
def cheapest(turns: str, entry: int, exits: tuple[int, ...]) -> Way | None:
    """Cost and letters of the cheapest edits of ``turns`` that lead from the state
    ``entry`` to one of ``exits``; of equal ones, the letters that sort first."""
    codes, n = [int(x, 16) for x in turns], len(turns)
    # Both searches settle nodes by cost, then by turns read.  An edit without cost reads
    # a turn, so all that a node's letters depend on is settled before it.
    best: tuple[dict, dict] = {(0, entry): (0, "")}, {(n, x): (0, "") for x in exits}
    settled: tuple[dict, dict] = dict(best[0]), dict(best[1])
    queues = [(0, 0, entry)], [(0, 0, x) for x in exits]
    least = min((0 for node in best[0] if node in best[1]), default=float("inf"))

    def edges(side: int, at: int, state: int) -> list[tuple[int, str, tuple[int, int]]]:
        found = [(cost, letter, (at, to)) for cost, letter, to in (INSERTS_BACK if side else INSERTS)[state]]
        if side and at:
            found += [(cost, letter, (at - 1, to)) for cost, letter, to in BACK[codes[at - 1]][state]]
        elif not side and at < n:
            found += [(cost, letter, (at + 1, to)) for cost, letter, to in FORTH[codes[at]][state]]
        return found

    while all(queues) and queues[0][0][0] + queues[1][0][0] <= least:
        side = int(queues[1][0] < queues[0][0])
        cost, read, state = heappop(queues[side])
        node = (n - read if side else read, state)
        if cost > best[side][node][0]:
            continue
        _, letters = settled[side][node] = best[side][node]
        for more, letter, to in edges(side, *node):
            way = (cost + more, letter + letters if side else letters + letter)
            if to not in best[side] or way < best[side][to]:
                if to not in best[side] or way[0] < best[side][to][0]:
                    heappush(queues[side], (way[0], n - to[0] if side else to[0], to[1]))
                best[side][to] = way
            if to in best[1 - side]:
                least = min(least, way[0] + best[1 - side][to][0])

    meets = []
    for node, (cost, letters) in settled[0].items():
        if node in settled[1]:
            meets.append((cost + settled[1][node][0], letters + settled[1][node][1]))
        for more, letter, to in edges(0, *node):
            if to in settled[1]:
                meets.append((cost + more + settled[1][to][0], letters + letter + settled[1][to][1]))
    return min(meets, default=None)


def joined(ways: list[list[Way | None]]) -> Way:
    """The cheapest edits over adjoining segments, each with its ways from each state
    to each state, row by row."""
    while len(ways) > 1:  # halves the list, so letters are copied a few times only
        pairs = []
        for one, two in zip(ways[::2], ways[1::2], strict=False):
            found = [[(one[a * 4 + m], two[m * 4 + b]) for m in range(4)] for a in range(4) for b in range(4)]
            pairs.append([min(((x[0] + y[0], x[1] + y[1]) for x, y in options if x and y), default=None) for options in found])
        ways = pairs + ways[len(ways) // 2 * 2 :]
    return min(ways[0][x] for x in SOUND_ENDS if ways[0][x])


def _after(state: int, letter: str, turn: int) -> int:
    moves = INSERTS[state] if letter == "I" else FORTH[turn][state]
    return next(to for _, x, to in moves if x == letter)


def parts(segments: list[str], letters: str) -> list[tuple[int, str]]:
    """The state that each segment starts in, and its share of the letters."""
    found, state, at = [], START, 0
    for number, turns in enumerate(segments, 1):
        first, begins, read = at, state, 0
        while at < len(letters) and (read < len(turns) or number == len(segments)):
            state = _after(state, letters[at], int(turns[read], 16) if letters[at] != "I" else 0)
            read += letters[at] != "I"
            at += 1
        found.append((begins, letters[first:at]))
    return found


def edited(turns: str, state: int, letters: str) -> list[tuple[int | None, str | None]]:
    """The turns of a repaired segment: which turn it was, None if inserted, and its
    new role, None if kept."""
    found, read = [], 0
    for letter in letters:
        state = _after(state, letter, int(turns[read], 16) if letter != "I" else 0)
        if letter != "D":
            found.append((None if letter == "I" else read, None if letter == "K" else ROLES[state]))
        read += letter != "I"
    return found


def _segments(turns: DataFrame) -> DataFrame:
    """The distinct turns of each conversation in order, up to 512 of them a row, and
    the digits of all its turns end to end."""
    texts = turns.where("conv_id is not null").select("conv_id", "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    told = texts.select(
        "conv_id",
        "turn",
        "role",
        F.left("text", F.lit(32)).alias("begins"),
        F.md5("text").alias("digest"),
        (~F.col("text").rlike(r"[^\x20\x09-\x0D]")).alias("blank"),
        (~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z")).alias("truncated"),
    )
    rows = told.groupBy(told.columns).agg(F.count("*").alias("copies"))
    first = rows.groupBy("conv_id", "role", "digest").agg(F.min(F.struct("turn")).alias("first"))
    seen = ~F.col("turn").eqNullSafe(F.col("first.turn"))
    initial = 4 * F.when(F.col("role").startswith("s"), 0).when(F.col("role").startswith("u"), 1).when(F.col("role").startswith("a"), 2).otherwise(3)
    fault = F.when(F.col("blank"), BLANK).when(seen, DUPLICATE).when(F.col("truncated"), TRUNCATED).otherwise(FINE)
    copy = F.hex(initial + F.when(F.col("blank"), BLANK).otherwise(DUPLICATE))
    digits = F.concat(F.hex(initial + fault), F.repeat(copy, (F.col("copies") - 1).cast("int")))

    order = ["conv_id", "turn", "role", "begins", "digest"]
    in_order = rows.join(first, ["conv_id", "role", "digest"]).select(*order, digits.alias("digits")).repartitionByRange(*order).sortWithinPartitions(*order)
    placed = in_order.withColumn("place", F.monotonically_increasing_id()).groupBy("conv_id", F.shiftright("place", SEGMENT_BITS).alias("segment"))
    found = placed.agg(F.array_sort(F.collect_list(F.struct("place", "digits", "role", "digest"))).alias("rows"))
    return found.withColumn("digits", F.array_join("rows.digits", ""))


def _rows_of(**columns: DataType) -> ArrayType:
    return ArrayType(StructType([StructField(*x) for x in columns.items()]))


WAYS = _rows_of(cost=LongType(), letters=StringType())
SHARES = _rows_of(segment=LongType(), state=IntegerType(), letters=StringType())
REPAIR = StructType([*(StructField(x, LongType()) for x in ("blank", "duplicate", "truncated", "illegal", "cost")), StructField("audit", StringType()), StructField("parts", SHARES)])
EDITED = _rows_of(row=IntegerType(), role=StringType())


@F.arrow_udf(WAYS)
def _ways(digits: pa.Array, alone: pa.Array) -> pa.Array:
    """Between all states, for segments that are not a whole conversation."""
    found = []
    for turns, whole in zip(digits.to_pylist(), alone.to_pylist(), strict=True):
        ways = [] if whole else [cheapest(turns, a, (b,)) for a in range(4) for b in range(4)]
        found.append([x and {"cost": x[0], "letters": x[1]} for x in ways])
    return pa.array(found, to_arrow_type(WAYS))


@F.arrow_udf(REPAIR)
def _repair(conversations: pa.Array) -> pa.Array:
    """Faults, and the cheapest edits with the share of each segment."""
    found = []
    for pieces in conversations.to_pylist():
        segments = [x["digits"] for x in pieces]
        turns = "".join(segments)
        initials = turns.translate({ord(f"{i:X}"): INITIALS[i // 4] for i in range(16)})
        legal = sum(sum(map(initials.startswith, [pair] * len(initials), range(len(initials)))) for pair in ("su", "ua", "au"))
        if len(segments) == 1:
            cost, letters = cheapest(turns, START, SOUND_ENDS)
        else:
            cost, letters = joined([[x and (x["cost"], x["letters"]) for x in piece["ways"]] for piece in pieces])
        faults = {name: sum(turns.count(f"{4 * i + fault:X}") for i in range(4)) for name, fault in (("blank", BLANK), ("duplicate", DUPLICATE), ("truncated", TRUNCATED))}
        shares = [{"segment": x["segment"], "state": a, "letters": b} for x, (a, b) in zip(pieces, parts(segments, letters), strict=True)]
        found.append(faults | {"illegal": len(turns) - 1 - legal, "cost": cost, "audit": letters, "parts": shares})
    return pa.array(found, to_arrow_type(REPAIR))


@F.arrow_udf(EDITED)
def _edited(rows: pa.Array, states: pa.Array, letters: pa.Array) -> pa.Array:
    """The turns that a segment has after its repair; rows count from 1, 0 is inserted."""
    found = []
    for digits, state, edits in zip(rows.to_pylist(), states.to_pylist(), letters.to_pylist(), strict=True):
        of = [i for i, x in enumerate(digits, 1) for _ in x]
        found.append([{"row": 0 if at is None else of[at], "role": role} for at, role in edited("".join(digits), state, edits)])
    return pa.array(found, to_arrow_type(EDITED))


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What was wrong with each conversation and how it was mended, and its turns since.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are not
    read.  Turns are taken by ``turn``, nulls first, then by role and text.  Null roles
    and texts count as empty.  Rows without a ``conv_id`` belong to no conversation and
    are left out.  Repeated rows are turns of their own.

    A turn's first fault counts: ``blank`` (no visible character), ``duplicate`` (role and
    text seen before) or ``truncated`` (no closing ``.``, ``!`` or ``?``).  Keeping a turn
    costs 0, another role 1, deletion 2 and an inserted turn 5; blank and duplicate turns
    must go, and a truncated one that stays costs 5 more.  A role counts by its initial.

    The first table has a row per conversation: ``conv_id``, ``gaps`` (turn numbers that
    are missing between the first and the last), a count of each fault, ``illegal`` (pairs
    of adjoining roles that should not follow each other), ``cost`` and ``audit`` (the
    initials of all edits).  The second has the repaired turns: ``conv_id``, ``segment``
    and ``at``, which order them, ``role`` and ``text``.
    """
    segments = stored(_segments(turns), "conversation-segments")
    alone = segments.groupBy("conv_id").agg((F.count("*") == 1).alias("alone"))
    searched = segments.select("conv_id", "segment", "digits").join(alone, "conv_id").withColumn("ways", _ways("digits", "alone"))
    pieces = searched.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("segment", "digits", "ways"))).alias("pieces"))
    repaired = stored(pieces.select("conv_id", _repair("pieces").alias("repair")).select("conv_id", "repair.*"), "conversation-repairs")

    numbers = turns.where("conv_id is not null").groupBy("conv_id").agg(F.expr("coalesce(max(turn) - min(turn) + 1 - count(distinct turn), 0)").cast("long").alias("gaps"))
    summary = numbers.join(repaired, "conv_id").select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")

    shares = repaired.select("conv_id", F.inline("parts")).join(segments.select("conv_id", "segment", "rows"), ["conv_id", "segment"])
    edits = shares.select("conv_id", "segment", "rows", F.posexplode(_edited("rows.digits", "state", "letters")).alias("at", "edit"))
    edits = edits.select("conv_id", "segment", "at", F.col("edit.role").alias("new_role"), F.when(F.col("edit.row") > 0, F.element_at("rows", F.greatest("edit.row", F.lit(1)))).alias("row"))
    inserted = edits.where("row is null").select("conv_id", "segment", "at", F.col("new_role").alias("role"), F.lit("").alias("text"))
    # Of equal messages only the first can stay, so one text for each will do.
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    texts = turns.select("conv_id", role.alias("role"), F.md5(text).alias("digest"), text.alias("text")).dropDuplicates(["conv_id", "role", "digest"])
    kept = edits.where("row is not null").select("conv_id", "segment", "at", "new_role", "row.role", "row.digest").join(texts, ["conv_id", "role", "digest"])
    kept = kept.select("conv_id", "segment", "at", F.coalesce("new_role", "role").alias("role"), "text")
    return summary, kept.union(inserted)


def conversation_hashes(turns: DataFrame) -> DataFrame:
    """``conv_id`` and the SHA-256 of its ``role:text`` lines, for turns as
    ``repair_conversations`` returns them.

    The hash reads a conversation from start to end, so one task streams it; it holds
    one batch of turns at a time.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, state = None, None
        for batch in batches:
            done = []
            for conv, line in zip(batch.column(0).to_pylist(), batch.column(3).to_pylist(), strict=True):
                if state is None or conv != name:
                    done += [(name, state.hexdigest())] if state else []
                    name, state = conv, hashlib.sha256(line.encode())
                else:
                    state.update(b"\n" + line.encode())
            yield pa.RecordBatch.from_arrays([pa.array([x[0] for x in done], batch.column(0).type), pa.array([x[1] for x in done], pa.string())], ["conv_id", "sha256"])
        if state:
            yield pa.RecordBatch.from_arrays([pa.array([name], batch.column(0).type), pa.array([state.hexdigest()])], ["conv_id", "sha256"])

    lines = turns.select("conv_id", "segment", "at", F.concat("role", F.lit(":"), "text").alias("line"))
    kind = turns.schema["conv_id"].dataType.simpleString()
    return lines.repartition("conv_id").sortWithinPartitions("conv_id", "segment", "at").mapInArrow(digest, f"conv_id {kind}, sha256 string")


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The summary of ``repair_conversations`` and ``repaired_sha256`` for each distinct
    ``conv_id`` of ``conversations``; one without turns has no faults and no edits."""
    summary, repaired = repair_conversations(turns)
    found = conversations.select("conv_id").distinct().join(summary, "conv_id", "left").join(conversation_hashes(repaired), "conv_id", "left")
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    return found.select("conv_id", *counts, F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
