"""Repairs conversations so that their roles alternate, with the fewest and cheapest edits.

A sound conversation is empty, or an optional system turn and then user and assistant
turns in pairs. Blank and repeated turns have to go, and keeping a turn that breaks off
costs extra. The cheapest edits are a shortest path through a lattice of (turns read, last
role), searched from both ends at once.

A long conversation is searched in blocks of turns: each block is solved for every pair
of roles it may start and end with, and the blocks' answers are then put together. Only
codes (one character per turn) are held for that. Texts are read one after the other.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REROLE, DELETE, INSERT, BREAKS_OFF = 3, 4, 3, 3

# Turn numbers that are searched as one block.
BLOCK_TURNS = 256
# Blocks of fewer turns are searched where the conversation is put together.
SHORT_TURNS = 64

BATCH_CHARS = 1 << 22

_BLANKS = " \t\n\v\f\r"

# The last role of a repaired conversation: none yet, system, user or assistant; by each, what may follow.
_STATES = "-sua"
_NEXT = {"-": "su", "s": "u", "u": "a", "a": "u"}
_MADE = {"-": "u", "s": "u", "u": "a", "a": "u"}  # the role of a turn that is inserted or rewritten
_SOUND_ENDS = "-a"
_NAMES = {"u": "user", "a": "assistant"}

Path = tuple[int, str]


# --- the search within a block --------------------------------------------------
#
# A block is a string with one code per turn: the initial of its role (x: another one) in
# lower case, in upper case if the turn breaks off, or a digit if the turn has to go.

_MUST_GO = "0123"
_ROLES = "suax"


def _steps(code: str | None, state: str) -> Iterator[tuple[str, str, int]]:
    """Edits possible in a state before the next turn (None: no turn left), as letter, next state and cost.

    An insertion does not read the turn.
    """
    yield "I", _MADE[state], INSERT
    if code is None:
        return
    yield "D", state, DELETE
    if code not in _MUST_GO:
        extra = BREAKS_OFF if code.isupper() else 0
        yield "R", _MADE[state], REROLE + extra
        if code.lower() in _NEXT[state]:
            yield "K", code.lower(), extra


class _Front:
    """One of the two searches: paths to the nodes reached, and those that are final.

    Nodes of equal cost become final by their distance in turns, since keeping a turn is free.
    """

    def __init__(self, turn: int, states: str):
        self.start, self.final = turn, set()
        self.paths = {(turn, state): (0, "") for state in states}
        self.heap = sorted((0, 0, node) for node in self.paths)

    def cost(self) -> float:
        """Cost of the next node to become final."""
        while self.heap and (self.heap[0][2] in self.final or self.paths[self.heap[0][2]][0] < self.heap[0][0]):
            heapq.heappop(self.heap)
        return self.heap[0][0] if self.heap else float("inf")

    def pop(self) -> tuple[int, str]:
        node = heapq.heappop(self.heap)[2]
        self.final.add(node)
        return node

    def reach(self, node: tuple[int, str], path: Path) -> None:
        if node not in self.paths or path < self.paths[node]:
            self.paths[node] = path
            heapq.heappush(self.heap, (path[0], abs(node[0] - self.start), node))


@lru_cache(maxsize=100_000)
def cheapest_edits(codes: str, start: str = "-", ends: str = _SOUND_ENDS) -> Path | None:
    """Cost and letters of the cheapest edits that lead from state ``start`` to one of ``ends`` over all turns.

    Of equally cheap ones the letters that sort first. None if nothing leads there.
    Both searches go on until their next costs together exceed the best path found, so every
    path of that cost has an edge, or its last node, between their final nodes.
    """
    size = len(codes)
    ahead, back = _Front(0, start), _Front(size, ends)
    best: Path | None = None

    def crossing(node, letter, cost, other) -> None:
        nonlocal best
        if node in ahead.final and other in back.final:
            (a, before), (b, after) = ahead.paths[node], back.paths[other]
            path = (a + cost + b, before + letter + after)
            best = path if best is None or path < best else best

    while True:
        a, b = ahead.cost(), back.cost()
        if a + b == float("inf") or best is not None and a + b > best[0]:
            return best
        if a <= b:
            node = ahead.pop()
            crossing(node, "", 0, node)
            at, state = node
            cost, letters = ahead.paths[node]
            for letter, to, price in _steps(codes[at] if at < size else None, state):
                other = (at + (letter != "I"), to)
                ahead.reach(other, (cost + price, letters + letter))
                crossing(node, letter, price, other)
        else:
            node = back.pop()
            crossing(node, "", 0, node)
            at, state = node
            cost, letters = back.paths[node]
            for came, place in ((c, p) for p in (at - 1, at) if p >= 0 for c in _STATES):
                for letter, to, price in _steps(codes[place] if place < size else None, came):
                    if to == state and place + (letter != "I") == at:
                        other = (place, came)
                        back.reach(other, (cost + price, letter + letters))
                        crossing(other, letter, price, node)


def _block_answers(codes: str) -> list[dict]:
    """The cheapest edits of a block for every pair of states before and after it."""
    found = ((a, b, cheapest_edits(codes, a, b)) for a in _STATES for b in _STATES)
    return [{"before": a, "after": b, "cost": path[0], "edits": path[1]} for a, b, path in found if path]


def _joined_answer(blocks: list) -> Path:
    """The cheapest edits of a whole conversation from its blocks in order, each with ``codes`` and perhaps ``answers``."""
    if len(blocks) == 1:
        return cheapest_edits(blocks[0]["codes"])
    reached: dict[str, Path] = {"-": (0, "")}
    for block in blocks:
        further: dict[str, Path] = {}
        for way in block["answers"] or _block_answers(block["codes"]):
            if way["before"] in reached:
                cost, edits = reached[way["before"]]
                path = (cost + way["cost"], edits + way["edits"])
                further[way["after"]] = min(path, further.get(way["after"], path))
        reached = further
    return min(reached[state] for state in _SOUND_ENDS if state in reached)


# --- all conversations -------------------------------------------------------------

def _in_order(turns: DataFrame) -> DataFrame:
    """The columns used, with empty text for nulls, and ``order``, by which a conversation's turns are read."""
    turns = turns.where("conv_id is not null").select(
        "conv_id", F.col("turn").cast("long").alias("turn"), *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    return turns.withColumn("order", F.struct("turn", "role", F.substring("text", 1, 32).alias("opening"),
                                              F.unhex(F.sha2("text", 256)).alias("digest")))


def _coded_turns(turns: DataFrame) -> DataFrame:
    """Different turns, each with the ``codes`` and the number of faults of all its copies.

    Further copies of a turn, and turns whose role and text an earlier one has, are duplicates.
    """
    end = F.right(F.rtrim("text", F.lit(_BLANKS)), F.lit(1))
    different = _in_order(turns).groupBy("conv_id", "order", end.alias("end")).agg(F.count(F.lit(1)).alias("copies"))
    different = different.select("*", "order.role", "order.digest")
    earliest = different.groupBy("conv_id", "role", "digest").agg(F.min("order").alias("earliest"))

    initial = F.when(F.substring("role", 1, 1).isin("s", "u", "a"), F.substring("role", 1, 1)).otherwise("x")
    gone = F.translate(initial, _ROLES, _MUST_GO)
    blank, repeated = F.col("end") == "", F.col("order") != F.col("earliest")
    broken = ~blank & ~repeated & ~F.col("end").isin(".", "!", "?")
    first = F.when(blank | repeated, gone).when(broken, F.upper(initial)).otherwise(initial)
    return different.join(earliest, ["conv_id", "role", "digest"]).select(
        "conv_id", "order", F.concat(first, F.repeat(gone, F.col("copies").cast("int") - 1)).alias("codes"),
        F.when(blank, F.col("copies")).otherwise(0).alias("blank"),
        F.when(blank, 0).otherwise(F.col("copies") - 1 + repeated.cast("int")).alias("duplicate"),
        broken.cast("long").alias("truncated"))


def _illegal_pairs(codes: Column) -> Column:
    """Neighbouring turns whose roles may not follow each other."""
    roles = F.translate(codes, "SUAX" + _MUST_GO, _ROLES * 2)
    return F.greatest(F.length(codes) - 1, F.lit(0)) - F.regexp_count(roles, F.lit("s(?=u)|u(?=a)|a(?=u)"))


def plan_repairs(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns`` (conv_id, turn, role, text) with its faults and cheapest edits.

    ``gaps`` (turn numbers missing between the first and the last), ``blank``, ``duplicate``
    and ``truncated`` turns (each counted by its first fault), ``illegal`` neighbours, ``cost``,
    and ``edits``: K (keep), R (rewrite the role), D (delete) for every turn in order, and I
    (insert an empty turn) between them.

    Turns are read by number, those without one first, and then by role and text (its first
    32 characters, then its hash). Null roles and texts are empty; turns without conv_id are
    left out. Further columns are ignored. Without turns there are no rows.
    """
    faults = ("blank", "duplicate", "truncated")
    in_order = lambda column: F.array_sort(F.collect_list(column))
    joined_codes = lambda parts: F.array_join(F.transform(parts, lambda part: part["codes"]), "")
    blocks = _coded_turns(turns).groupBy("conv_id", F.floor(F.col("order.turn") / BLOCK_TURNS).alias("block")).agg(
        joined_codes(in_order(F.struct("order", "codes"))).alias("codes"), F.min("order.turn").alias("first"),
        F.max("order.turn").alias("last"), F.count_distinct("order.turn").alias("numbers"), *[F.sum(f).alias(f) for f in faults])
    answers = F.udf(lambda codes: codes and _block_answers(codes),
                    "array<struct<before:string,after:string,cost:long,edits:string>>")
    joined = F.udf(lambda blocks: _joined_answer(blocks), "struct<cost:long,edits:string>")
    long_codes = F.when(F.length("codes") >= SHORT_TURNS, F.col("codes"))
    whole = blocks.withColumn("answers", answers(long_codes)).groupBy("conv_id").agg(
        in_order(F.struct("block", "codes", "answers")).alias("blocks"),
        F.coalesce(F.max("last") - F.min("first") + 1 - F.sum("numbers"), F.lit(0)).alias("gaps"),
        *[F.sum(f).alias(f) for f in faults])
    return whole.withColumn("best", joined("blocks")).select(
        "conv_id", "gaps", *faults, _illegal_pairs(joined_codes("blocks")).cast("long").alias("illegal"), "best.cost", "best.edits")


def _repaired(turns: Iterator[tuple[str, str]], edits: str) -> Iterator[tuple[str, str]]:
    """Roles and texts that ``edits`` leave of ``turns``."""
    state = "-"
    for edit in edits:
        role, text = next(turns) if edit != "I" else ("", "")
        if edit == "D":
            continue
        state = role[0] if edit == "K" else _MADE[state]
        yield role if edit == "K" else _NAMES[state], text


def repair_conversations(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The repaired turns, numbered from 0: ``conv_id, turn, role, text``.

    ``plans`` comes from ``plan_repairs`` of the same turns. The rows of a conversation follow
    each other in one partition.
    """
    given = _in_order(turns).select("conv_id", F.lit(1).alias("kind"), "order", "role", "text")
    edits = plans.select("conv_id", F.lit(0).alias("kind"), F.col("edits").alias("text"))
    ordered = (given.unionByName(edits, allowMissingColumns=True).repartition("conv_id")
               .sortWithinPartitions("conv_id", "kind", "order").select("conv_id", "role", "text"))

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for conv_id, rows in groupby(_rows(batches), lambda row: row[0]):
            _, _, edits = next(rows)
            for number, (role, text) in enumerate(_repaired((row[1:] for row in rows), edits)):
                held.append((conv_id, number, role, text))
                size += len(text)
                if size > BATCH_CHARS or len(held) > 10_000:
                    yield _batch(held, ["conv_id", "turn", "role", "text"])
                    held, size = [], 0
        if held:
            yield _batch(held, ["conv_id", "turn", "role", "text"])

    return ordered.mapInArrow(repair, "conv_id long, turn long, role string, text string")


def _rows(batches: Iterator[pa.RecordBatch], rows: int = 256) -> Iterator[tuple]:
    """The rows of all batches, of which few are held as Python objects at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield from zip(*[column.to_pylist() for column in batch.slice(start, rows).columns])


def _batch(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*rows)], names)


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of every conversation's turns, written ``role:text`` and joined by newlines: ``conv_id, sha256``.

    ``repaired`` comes from ``repair_conversations``. Conversations without turns have no row.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done = []
        for conv_id, turns in groupby(_rows(batches), lambda row: row[0]):
            sha = hashlib.sha256()
            for _, number, role, text in turns:
                sha.update(f"{chr(10) if number else ''}{role}:{text}".encode())
            done.append((conv_id, sha.hexdigest()))
            if len(done) == 10_000:
                yield _batch(done, ["conv_id", "sha256"])
                done = []
        if done:
            yield _batch(done, ["conv_id", "sha256"])

    return repaired.mapInArrow(digest, "conv_id long, sha256 string")


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults, cheapest edits and a digest of the repaired turns of every id in ``conversations`` (conv_id).

    An id without turns needs no edits; its digest is that of an empty text.
    """
    plans = plan_repairs(turns)
    digests = conversation_digests(repair_conversations(turns, plans))
    known = conversations.where("conv_id is not null").select("conv_id").distinct()
    found = (known.join(plans, "conv_id", "left").join(digests, "conv_id", "left")
             .fillna(0, ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]))
    return found.select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost",
                        F.coalesce("edits", F.lit("")).alias("audit"),
                        F.coalesce("sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("repaired_sha256"))
