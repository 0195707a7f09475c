"""Find faults in chat conversations and mend their structure at the least cost.

A mended conversation is empty, or it has an optional system turn followed by
pairs of a user and an assistant turn. Turns can be kept, given another role or
deleted, and empty turns can be inserted, each at a price. The cheapest way
follows from a table of costs over turns and states, filled from the end.

The table is filled in blocks (the Four-Russians technique): a cost vector
matters only up to a constant, so few different ones exist, and the step over
every block of turns is looked up by the vector behind it and the block's kinds
of turns. The edits are then read off from the front, block by block; each block
is expanded backward once per vector and state. Where several ways cost the same, the
one with the smallest letters wins.

Turns are exchanged as one byte each to decide on the edits. Texts are exchanged
once and stream past the edits, so no task holds the texts of a conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyrow.llm.tables import written

FAULTS = ("blank", "duplicate", "truncated")
COUNTS = ("gaps", *FAULTS, "illegal", "cost")

VISIBLE = r"[^\x20\x09-\x0D]"

#: Price of every edit, and of leaving a turn that breaks off.
REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3

#: States by the last turn given out: none, system, user, assistant.
NONE, SYSTEM, USER, ASSISTANT = range(4)
AFTER = {NONE: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}

#: Kinds of turns: no turn, one to delete, then role (system, user, assistant, other) by whether it breaks off.
NO_TURN, GONE, FIRST_ROLE = 0, 1, 2
KINDS = 10
BLOCK = 4

Costs = tuple[int, int, int, int]


def _ways(kind: int, state: int) -> list[tuple[str, int, int]]:
    """Edits of a turn in a state, by letter: their cost and the state that follows."""
    ways = [("D", DELETE, state)]
    if kind >= FIRST_ROLE:
        role, broken = divmod(kind - FIRST_ROLE, 2)
        wanted = AFTER[state]
        if (role == 0 and state == NONE) or role == wanted - 1:
            ways.append(("K", TRUNCATED * broken, role + 1))
        ways.append(("R", REROLE + TRUNCATED * broken, wanted))
    return ways


def _before(kind: int, costs: Costs) -> Costs:
    """Least cost to the end from every state before a turn, given those behind it."""
    if kind == NO_TURN:
        return costs
    found = [min(cost + costs[then] for _, cost, then in _ways(kind, state)) for state in range(4)]
    for _ in range(2):  # turns can be inserted before it
        found = [min(found[state], INSERT + found[AFTER[state]]) for state in range(4)]
    return tuple(found)


def _end() -> Costs:
    return (0, 2 * INSERT, INSERT, 0)


@lru_cache(maxsize=1)
def block_table() -> tuple[list[Costs], np.ndarray, np.ndarray]:
    """All cost vectors (less their smallest value) and, by vector and block, the one before it and what it adds."""
    vectors = [_end()]
    number = {vectors[0]: 0}
    steps = []
    for costs in vectors:  # grows until no new vector appears
        row = []
        for kind in range(KINDS):
            before = _before(kind, costs)
            least = min(before)
            before = tuple(c - least for c in before)
            if before not in number:
                number[before] = len(vectors)
                vectors.append(before)
            row.append((number[before], least))
        steps.append(row)
    then, added = np.moveaxis(np.array(steps), 2, 0)
    to, total = then, added
    for _ in range(BLOCK - 1):  # one more turn in front of every block
        total = (added[to] + total[:, :, None]).swapaxes(1, 2).reshape(len(vectors), -1)
        to = then[to].swapaxes(1, 2).reshape(len(vectors), -1)
    return vectors, to, total


@lru_cache(maxsize=1 << 16)
def _edits(block: bytes, behind: Costs, state: int) -> tuple[str, int]:
    """The cheapest edits of a block from ``state`` on, smallest letters first, and the state after it."""
    costs = [behind]
    for kind in reversed(block):
        costs.append(_before(kind, costs[-1]))
    letters = ""
    for kind in block:
        here, then = costs.pop(), costs[-1]
        while kind != NO_TURN:
            ways = [(letter, after, False) for letter, cost, after in _ways(kind, state) if cost + then[after] == here[state]]
            if INSERT + here[AFTER[state]] == here[state]:
                ways.append(("I", AFTER[state], True))
            letter, state, again = min(ways)
            letters += letter
            if not again:
                break
    return letters, state


def cheapest_edits(kinds: bytes) -> tuple[int, str]:
    """Cost and letters of the edits that mend a conversation with these kinds of turns."""
    vectors, to, added = block_table()
    kinds = bytes(-len(kinds) % BLOCK) + kinds
    codes = np.frombuffer(kinds, np.uint8).reshape(-1, BLOCK) @ (KINDS ** np.arange(BLOCK)[::-1])
    behind = np.zeros(len(codes) + 1, np.int64)
    cost = 0
    for i in range(len(codes) - 1, -1, -1):
        behind[i] = to[behind[i + 1], codes[i]]
        cost += int(added[behind[i + 1], codes[i]])
    cost += vectors[behind[0]][NONE]
    letters, state = [], NONE
    for i in range(len(codes)):
        some, state = _edits(kinds[i * BLOCK : (i + 1) * BLOCK], vectors[behind[i + 1]], state)
        letters.append(some)
    letters.append("I" * (_end()[state] // INSERT))
    return cost, "".join(letters)


def _judged(turns: DataFrame) -> DataFrame:
    """Every turn with its ``fault`` and ``kind``; the hash of its text stands for the text."""
    text = F.coalesce(F.col("text"), F.lit(" "))
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"), F.xxhash64(text).alias("h1"), F.xxhash64(F.lit(1), text).alias("h2"),
                        (~text.rlike(VISIBLE)).alias("blank"), (~text.rlike(r"[.!?][\x20\x09-\x0D]*\z")).alias("truncated"))
    seen = F.row_number().over(Window.partitionBy("conv_id", "role", "h1", "h2").orderBy("turn")) > 1
    fault = F.when(F.col("blank"), "blank").when(F.col("seen"), "duplicate").when(F.col("truncated"), "truncated")
    role = F.when(F.col("role").startswith("s"), 0).when(F.col("role").startswith("u"), 1).when(F.col("role").startswith("a"), 2).otherwise(3)
    kind = F.when(F.col("blank") | F.col("seen"), F.lit(GONE)).otherwise(FIRST_ROLE + 2 * role + F.col("truncated").cast("int"))
    return rows.withColumn("seen", seen).select("conv_id", "turn", "role", "h1", "h2", fault.alias("fault"), kind.cast("int").alias("kind"), role.alias("initial"))


def _conversations(turns: DataFrame) -> DataFrame:
    """Per conversation, its counts of faults and the kinds of its turns in order."""

    def one(key: int | None, parts: list[tuple[np.ndarray, ...]]) -> tuple:
        number, known, fault, kind, initial = (np.concatenate(c) for c in zip(*parts, strict=True))
        places = number[known]
        gaps = int(places[-1] - places[0] + 1 - len(np.unique(places))) if len(places) else 0
        pair = initial[:-1] * 4 + initial[1:]
        return (key, gaps, *(int((fault == i).sum()) for i in range(3)), int((~np.isin(pair, (1, 6, 9))).sum()), kind.astype(np.uint8).tobytes())

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, parts, out = None, [], []
        for batch in batches:
            keys = batch.column("conv_id").to_pylist()
            heads = [i for i in range(len(keys)) if i == 0 or keys[i] != keys[i - 1]]
            columns = (batch.column("turn").fill_null(0).to_numpy(), batch.column("turn").is_valid().to_numpy(zero_copy_only=False), *(batch.column(c).to_numpy().astype(np.int8) for c in ("fault", "kind", "initial")))
            for x, y in zip(heads, [*heads[1:], len(keys)], strict=True):
                if parts and keys[x] != key:
                    out.append(one(key, parts))
                    parts = []
                key = keys[x]
                parts.append(tuple(c[x:y] for c in columns))
            if out:
                yield packed(out)
                out = []
        if parts:
            yield packed([one(key, parts)])

    def packed(rows: list[tuple]) -> pa.RecordBatch:
        key, gaps, blank, duplicate, truncated, illegal, kinds = zip(*rows, strict=True)
        edits = [cheapest_edits(k) for k in kinds]
        longs = [pa.array(c, pa.int64()) for c in (key, gaps, blank, duplicate, truncated, illegal, [cost for cost, _ in edits])]
        return pa.RecordBatch.from_arrays([*longs, pa.array([letters for _, letters in edits], pa.string())], names)

    names = ["conv_id", *COUNTS, "audit"]
    number = F.coalesce(F.array_position(F.array(*map(F.lit, FAULTS)), F.col("fault")), F.lit(0)).cast("int") - 1
    ordered = turns.withColumn("fault", number).repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "h1", "h2")
    return ordered.select("conv_id", "turn", "fault", "kind", "initial").mapInArrow(gather, ", ".join(f"{c} long" for c in names[:-1]) + ", audit string")


class _Mended:
    """Digest of a mended conversation, fed with its turns in order."""

    def __init__(self, letters: str) -> None:
        self.letters, self.at, self.state, self.digest = letters, 0, NONE, hashlib.sha256()

    def _give(self, role: str, text: str) -> None:
        self.digest.update(("\n" if self.state != NONE else "").encode() + f"{role}:{text}".encode())

    def _insert(self) -> None:
        while self.letters[self.at : self.at + 1] == "I":
            self._give(("user", "assistant")[AFTER[self.state] - USER], "")
            self.state, self.at = AFTER[self.state], self.at + 1

    def turn(self, role: str, text: str) -> None:
        self._insert()
        letter, self.at = self.letters[self.at], self.at + 1
        if letter == "D":
            return
        wanted = SYSTEM if letter == "K" and role.startswith("s") else AFTER[self.state]
        self._give(role if letter == "K" else ("user", "assistant")[wanted - USER], text)
        self.state = wanted

    def end(self) -> str:
        self._insert()
        return self.digest.hexdigest()


def _digests(turns: DataFrame, edits: DataFrame) -> DataFrame:
    """``conv_id`` and ``repaired_sha256``, from the turns and the edits of every conversation."""

    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, mended = None, None
        for batch in batches:
            done = []
            for conv, audit, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "audit", "role", "text")), strict=True):
                if audit is None:
                    mended.turn(role, text)
                    continue
                if mended:
                    done.append((key, mended.end()))
                key, mended = conv, _Mended(audit)
            if done:
                yield packed(done)
        if mended:
            yield packed([(key, mended.end())])

    def packed(rows: list[tuple]) -> pa.RecordBatch:
        keys, digests = zip(*rows, strict=True)
        return pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(digests, pa.string())], ["conv_id", "repaired_sha256"])

    text = F.coalesce(F.col("text"), F.lit(" "))
    rows = turns.select("conv_id", F.lit(1).alias("part"), "turn", F.coalesce("role", F.lit(" ")).alias("role"), F.xxhash64(text).alias("h1"), F.xxhash64(F.lit(1), text).alias("h2"), F.lit(None).cast("string").alias("audit"), text.alias("text"))
    heads = edits.select("conv_id", F.lit(0).alias("part"), "audit")
    both = rows.unionByName(heads, allowMissingColumns=True).repartition("conv_id").sortWithinPartitions("conv_id", "part", "turn", "role", "h1", "h2")
    return both.select("conv_id", "audit", "role", "text").mapInArrow(stream, "conv_id long, repaired_sha256 string")


def repair(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults, cheapest edits and digest of the mended text of every conversation in ``conversations``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; null roles and
    texts count as one space, turns without a number come first. A turn's first
    fault counts: ``blank``, ``duplicate`` (role and text seen earlier) or
    ``truncated`` (no full stop at the end). ``gaps`` are missing numbers,
    ``illegal`` neighbours that no mended conversation has. ``audit`` has a letter per edit:
    Keep, Rerole, Delete, Insert. Turns with one number are ordered by role and
    a hash of their text. Conversations without turns get zeros and empty texts.
    Other columns are left out.
    """
    turns = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), "role", "text")
    edits = written(_conversations(_judged(turns)), "conversation-edits")
    digests = _digests(turns, edits).withColumnRenamed("conv_id", "_id")
    mended = edits.join(digests, edits["conv_id"].eqNullSafe(digests["_id"])).drop("_id")
    ids = conversations.select(F.col("conv_id").cast("long").alias("_id")).distinct()
    rows = ids.join(mended, ids["_id"].eqNullSafe(mended["conv_id"]), "left").drop("conv_id")
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in COUNTS]
    return rows.select(F.col("_id").alias("conv_id"), *counts, F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
