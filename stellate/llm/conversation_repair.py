"""Conversations whose turns do not alternate are put right with the cheapest edits.

A sound conversation is empty, or one optional system turn followed by pairs of user and assistant turns. Rows can be kept,
given another role or deleted, and turns without text can be inserted. A Viterbi search goes through the rows in order and
holds one survivor, the cheapest way so far, for each state that a conversation can be in. The edits of the survivors form a
tree; a branch that no survivor ends in is cut off, and what all survivors share is final and leaves memory at once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

#: States by the role that came last, and where each role's initial leads.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
ROLES = {"u": "user", "a": "assistant"}
KEEP, REROLE, DELETE, INSERT = "KRDI"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 3, 4, 3, 3
#: A survivor dearer than another by more than this can't win: two insertions and a deletion reach its state from any other.
HOPELESS = INSERT_COST + DELETE_COST

BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
WHITE = " \t\n\x0b\f\r"
BATCH_BYTES = 8 << 20


@dataclass(frozen=True, order=True)
class Survivor:
    """The cheapest way into a state. ``rank`` and ``tail`` order the edit letters of the survivors.

    ``rank`` compares the letters up to the last row's own edit, of which none can begin another; ``tail`` is what follows.
    """

    cost: int
    rank: int
    tail: str
    state: int


@lru_cache(maxsize=1 << 16)
def advance(survivors: tuple[Survivor, ...], initial: str, fault: str | None) -> tuple[int, tuple]:
    """The survivors after one more row: the least cost, and (survivor, its predecessor's index, edits, cost of them) each.

    An edit is a letter and the new role's initial. Costs are relative to the least one, so few different steps exist.
    Without ``initial`` there is no row, only insertions.
    """
    best: dict[int, tuple] = {}

    def offer(state: int, cost: int, rank: int, tail: str, at: int, edits: tuple, row_tail: int) -> None:
        if state not in best or (cost, rank, tail) < best[state][:3]:
            best[state] = cost, rank, tail, at, edits, row_tail

    for at, s in enumerate(survivors):
        if initial is None:
            offer(s.state, s.cost, s.rank, s.tail, at, (), 0)
            continue
        length = len(s.tail) + 1
        offer(s.state, s.cost + DELETE_COST, s.rank, s.tail + DELETE, at, ((DELETE, ""),), length)
        if fault in (BLANK, DUPLICATE):
            continue
        flaw = TRUNCATED_COST if fault == TRUNCATED else 0
        if (s.state, initial) in NEXT:
            offer(NEXT[s.state, initial], s.cost + flaw, s.rank, s.tail + KEEP, at, ((KEEP, initial),), length)
        for role in ROLES:
            if (s.state, role) in NEXT:
                offer(NEXT[s.state, role], s.cost + flaw + REROLE_COST, s.rank, s.tail + REROLE, at, ((REROLE, role),), length)
    for _ in range(2):  # from any state two insertions reach both a user's and an assistant's turn
        for state, (cost, rank, tail, at, edits, row_tail) in list(best.items()):
            for role in ROLES:
                if (state, role) in NEXT:
                    offer(NEXT[state, role], cost + INSERT_COST, rank, tail + INSERT, at, (*edits, (INSERT, role)), row_tail)
    least = min(cost for cost, *_ in best.values())
    live = {state: b for state, b in best.items() if b[0] - least <= HOPELESS}
    ranks = {key: rank for rank, key in enumerate(sorted({(b[1], b[2][:b[5]]) for b in live.values()}))}
    return least, tuple((Survivor(cost - least, ranks[rank, tail[:cut]], tail[cut:], state), at, edits)
                        for state, (cost, rank, tail, at, edits, cut) in live.items())


@dataclass(eq=False, slots=True)
class Node:
    """The edits at one row on the way of some survivors. The number of children is the count of references to it."""

    parent: Node | None
    row: tuple | None
    edits: tuple
    children: list = field(default_factory=list)


class Repair:
    """The search through one conversation. ``add`` and ``finish`` yield (row, edits) as soon as they are final."""

    def __init__(self):
        self.root = Node(None, None, ())
        _, first = advance((Survivor(0, 0, "", START),), None, None)
        self.survivors = tuple(s for s, _, _ in first)
        self.heads = [self._grow(self.root, None, edits) for _, _, edits in first]

    @staticmethod
    def _grow(parent: Node, row: tuple | None, edits: tuple) -> Node:
        node = Node(parent, row, edits)
        parent.children.append(node)
        return node

    @staticmethod
    def _release(node: Node) -> None:
        while not node.children and node.parent is not None:
            node.parent.children.remove(node)
            node.parent, node = None, node.parent

    def _settled(self) -> Iterator[tuple]:
        while len(self.root.children) == 1:
            self.root = self.root.children[0]
            self.root.parent = None
            yield self.root.row, self.root.edits

    def add(self, row: tuple, initial: str, fault: str | None) -> Iterator[tuple]:
        _, steps = advance(self.survivors, initial, fault)
        before = self.heads
        self.heads = [self._grow(before[at], row, edits) for _, at, edits in steps]
        self.survivors = tuple(s for s, _, _ in steps)
        for node in before:
            self._release(node)
        return self._settled()

    def finish(self) -> Iterator[tuple]:
        """Ends where a conversation may end: with an assistant's turn, or empty."""
        _, at = min((s, at) for at, s in enumerate(self.survivors) if s.state in (START, ASSISTANT))
        for other, node in enumerate(self.heads):
            if other != at:
                self._release(node)
        return self._settled()


def find_faults(turns: DataFrame) -> DataFrame:
    """The rows with ``fault``: blank, duplicate (role and text stand earlier), truncated (no end mark), or NULL.

    The rows of a conversation share a partition.
    """
    text = F.rtrim("text", F.lit(WHITE))
    same = Window.partitionBy("conv_id", "role", "text").orderBy(F.asc_nulls_first("turn"))
    return (turns.repartition("conv_id").withColumn("copy", F.row_number().over(same))
            .withColumn("fault", F.when(text == "", BLANK).when(F.col("copy") > 1, DUPLICATE)
                        .when(~F.right(text, F.lit(1)).isin(".", "!", "?"), TRUNCATED)).drop("copy"))


def repair_conversations(conversations: DataFrame) -> DataFrame:
    """A row for each edit of the cheapest repair, of equally cheap ones that whose letters come first.

    Takes conv_id, turn, role and text; other columns are left out. NULL roles and texts count as one space. Rows are taken
    by turn, NULL first, then by role and text. Returned are conv_id, ``edit`` (K, R, D or I), ``fault`` (see ``find_faults``),
    ``turn``, ``old_role`` (both NULL if inserted), ``role`` (NULL if deleted), ``text`` and ``cost``. The edits of a
    conversation lie together and in order within a partition. One task works through a conversation, however long; it
    holds only the rows whose edits are still open.
    """
    blank = F.lit(" ")
    turns = find_faults(conversations.select("conv_id", F.col("turn").cast("long"), F.coalesce("role", blank).alias("role"),
                                             F.coalesce("text", blank).alias("text")))
    # copies of a turn come in any order from the window, but exactly one of them is the first
    ordered = turns.sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text",
                                         F.col("fault").eqNullSafe(DUPLICATE))
    kind = dict(ordered.dtypes)["conv_id"]

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = out = None
        size, current, search = 0, object(), None

        def collect(settled: Iterator[tuple], conv: object) -> int:
            added = 0
            for row, edits in settled:
                for letter, initial in edits:
                    turn, role, text, fault = (None, None, "", None) if letter == INSERT else row
                    new = None if letter == DELETE else role if letter == KEEP else ROLES[initial]
                    cost = {KEEP: 0, REROLE: REROLE_COST, DELETE: DELETE_COST, INSERT: INSERT_COST}[letter]
                    cost += TRUNCATED_COST * (fault == TRUNCATED and letter != DELETE)
                    out.append((conv, letter, fault, turn, role, new, text, cost))
                    added += len(text) + 50
            return added

        def flush() -> pa.RecordBatch:
            columns = zip(*out) if out else [()] * len(types)
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types.values())], list(types))

        for batch in batches:
            if types is None:
                types = {"conv_id": batch.schema.field("conv_id").type, "edit": pa.string(), "fault": pa.string(),
                         "turn": pa.int64(), "old_role": pa.string(), "role": pa.string(), "text": pa.string(),
                         "cost": pa.int32()}
                out = []
            for conv, *row in zip(*(batch[c].to_pylist() for c in ("conv_id", "turn", "role", "text", "fault"))):
                if search is None or conv != current:
                    size += collect(search.finish(), current) if search else 0
                    current, search = conv, Repair()
                size += collect(search.add(tuple(row), row[1][:1], row[3]), conv)
                if size > BATCH_BYTES:
                    yield flush()
                    out.clear()
                    size = 0
        if search:
            collect(search.finish(), current)
            yield flush()

    return ordered.mapInArrow(repair, f"conv_id {kind}, edit string, fault string, turn long, old_role string, role string, "
                                      "text string, cost int")


def summarise_repairs(repairs: DataFrame) -> DataFrame:
    """A row for each conversation of ``repair_conversations``: its faults, what the repair cost, and the result's hash.

    ``gaps`` counts missing turn numbers and ``illegal`` neighbouring roles that may not follow each other, both before the
    repair. ``audit`` has the edits' letters.
    """
    kind = dict(repairs.dtypes)["conv_id"]
    schema = (f"conv_id {kind}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
              "repaired_sha256 string")

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, total, conv_type = None, None, None
        done: list[tuple] = []

        def flush() -> pa.RecordBatch:
            types = [conv_type, *[pa.int64()] * 6, pa.string(), pa.string()]
            names = ["conv_id", "gaps", BLANK, DUPLICATE, TRUNCATED, "illegal", "cost", "audit", "repaired_sha256"]
            out = pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done), types)], names)
            done.clear()
            return out

        for batch in batches:
            conv_type = batch.schema.field("conv_id").type
            for conv, *row in zip(*(c.to_pylist() for c in batch.columns)):
                if total is None or conv != current:
                    if total:
                        done.append((current, *total.result()))
                    current, total = conv, Summary()
                total.add(*row)
            if len(done) > 1000:
                yield flush()
        if total:
            done.append((current, *total.result()))
            yield flush()

    return repairs.mapInArrow(summarise, schema)


class Summary:
    """Counts over the edits of one conversation, taken in order."""

    def __init__(self):
        self.faults = dict.fromkeys((BLANK, DUPLICATE, TRUNCATED), 0)
        self.first = self.last = self.before = None
        self.turns = self.illegal = self.cost = 0
        self.audit: list[str] = []
        self.hash, self.joint = hashlib.sha256(), ""

    def add(self, edit: str, fault: str | None, turn: int | None, old_role: str | None, role: str | None, text: str,
            cost: int) -> None:
        self.audit.append(edit)
        self.cost += cost
        if edit != INSERT:
            if fault:
                self.faults[fault] += 1
            if turn is not None and turn != self.last:
                self.first = turn if self.first is None else self.first
                self.last, self.turns = turn, self.turns + 1
            self.illegal += self.before is not None and self.before + old_role[:1] not in ("su", "ua", "au")
            self.before = old_role[:1]
        if edit != DELETE:
            self.hash.update(f"{self.joint}{role}:{text}".encode())
            self.joint = "\n"

    def result(self) -> tuple:
        gaps = 0 if self.first is None else self.last - self.first + 1 - self.turns
        return gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit), self.hash.hexdigest()
