"""Cheapest repair of the order of roles in conversations.

A sound conversation is an optional system turn and then pairs of a user's and an
assistant's turn, or nothing at all.  Turns can be kept, given another role, deleted,
or inserted.  The repair is found by weighted interval parsing (CYK): the cell of a
span of turns holds, for each pair of grammar states, the cheapest edits that lead from
one to the other.  Single turns are closed under insertions, and cells are combined
bottom-up by the length of their spans.

The grammar is in Chomsky normal form with one symbol per pair of states, and has a rule
for each state in between, so every split of a span gives the same cell and one split
is enough.  Long conversations are parsed in blocks, by many tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalframe.llm.common import stored

#: States: nothing yet, after the system turn, after a user's turn, after an assistant's.
#: Each role's turn leads from some states to one.
STATES = range(4)
STEPS = {"s": {0: 1}, "u": {0: 2, 1: 2, 3: 2}, "a": {2: 3}, "o": {}}
ROLES = {2: "user", 3: "assistant"}
FINAL = (0, 3)
REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1

#: A turn as one letter: the initial of its role (o: any other), upper case if its text
#: is cut off, a digit if it has to go.
INITIALS, CUT_OFF, TO_GO = "suao", "SUAO", "1234"
BLOCK_BITS = 12

#: Cheapest (cost, edits) from each state to each state; None where nothing leads there.
Cell = tuple[tuple[int, str] | None, ...]
CELL_TYPE = pa.list_(pa.struct([("cost", pa.int64()), ("edits", pa.string())]))
CELL_DDL = "array<struct<cost:bigint,edits:string>>"


def _cell(found: dict[tuple[int, int], list[tuple[int, str]]]) -> Cell:
    return tuple(min(found.get((p, q), []), default=None) for p in STATES for q in STATES)


def _via(left: Cell, right: Cell, p: int, q: int) -> list[tuple[int, str, int]]:
    """Ways from ``p`` to ``q``: cost, edits and the state between the two spans."""
    return [(a[0] + b[0], a[1] + b[1], r) for r in STATES
            if (a := left[4 * p + r]) is not None and (b := right[4 * r + q]) is not None]


def combine(left: Cell, right: Cell) -> Cell:
    """Cell of two adjacent spans.  Of equally cheap edits, the first in ASCII order stay.

    Edits of the same turns at the same cost never begin with each other, so what
    is better for a part is better for the whole.
    """
    return tuple((min(ways)[:2] if (ways := _via(left, right, p, q)) else None) for p in STATES for q in STATES)


NOTHING = _cell({(p, p): [(0, "")] for p in STATES})
_ONE_MORE = _cell({(p, p): [(0, "")] for p in STATES}
                  | {(p, q): [(INSERT, "I")] for role in "ua" for p, q in STEPS[role].items()})
INSERTIONS = reduce(combine, [_ONE_MORE] * len(STATES))


@lru_cache(None)
def turn_cell(letter: str) -> Cell:
    """Cell of a single turn with any insertions around it."""
    ways = {(p, p): [(DELETE, "D")] for p in STATES}
    if letter not in TO_GO:
        extra = TRUNCATED if letter in CUT_OFF else 0
        for role in "ua":
            for p, q in STEPS[role].items():
                ways.setdefault((p, q), []).append((REROLE + extra, "R"))
        for p, q in STEPS[letter.lower()].items():
            ways.setdefault((p, q), []).append((extra, "K"))
    return combine(combine(INSERTIONS, _cell(ways)), INSERTIONS)


def levels(cells: list[Cell]) -> list[list[Cell]]:
    """Cells of spans of 1, 2, 4, ... until one spans all."""
    rows = [cells]
    while len(rows[-1]) > 1:
        row = rows[-1]
        rows.append([combine(*row[i:i + 2]) if i + 1 < len(row) else row[i] for i in range(0, len(row), 2)])
    return rows


def states_between(rows: list[list[Cell]], start: int, end: int) -> list[tuple[int, int]]:
    """States before and after each of the smallest spans on the cheapest way."""
    path = [(start, end)]
    for row in rows[-2::-1]:
        finer = []
        for i, (p, q) in enumerate(path):
            if 2 * i + 1 < len(row):
                middle = min(_via(row[2 * i], row[2 * i + 1], p, q))[2]
                finer += [(p, middle), (middle, q)]
            else:
                finer.append((p, q))
        path = finer
    return path


@lru_cache(100_000)
def _short_block(letters: str) -> Cell:
    return levels([turn_cell(x) for x in letters])[-1][0]


def block_cell(letters: str) -> Cell:
    return _short_block(letters) if len(letters) <= 16 else _short_block.__wrapped__(letters)


def conversation_edits(blocks: list[Cell]) -> dict:
    """Cost and edits of a whole conversation, and the states around each of its blocks."""
    rows = levels(blocks)
    (cost, edits), end = min((rows[-1][0][q], q) for q in FINAL)
    return {"cost": cost, "edits": edits,
            "states": [{"start": p, "end": q} for p, q in states_between(rows, 0, end)]}


def changes(letters: str, start: int, end: int) -> list[dict]:
    """What becomes of the turns of a block, kept ones left out.

    ``at`` is the turn's place in the block, ``rank`` is 0 for the turn itself, below 0
    for insertions before it and above for those behind it.  ``role`` is null for
    deleted turns.
    """
    cells = [turn_cell(x) for x in letters]
    found = []
    for at, (p, q) in enumerate(states_between(levels(cells), start, end)):
        edits = cells[at][4 * p + q][1]
        own = len(edits) - len(edits.lstrip("I"))
        for i, edit in enumerate(edits):
            # Insertions and new roles are a user's turn unless one has just spoken.
            if edit == "K":
                p = STEPS[letters[at].lower()][p]
                continue
            if edit != "D":
                p = 3 if p == 2 else 2
            found.append({"at": at, "rank": i - own, "role": None if edit == "D" else ROLES[p]})
    return found


def _judged(turns: DataFrame) -> DataFrame:
    """All turns in the order of their conversations, each with its first fault.

    Sorting by ranges splits a conversation of any length among tasks; ``place`` counts
    on within each of them.
    """
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    order = ["conversation", "turn", "role", "head", "digest"]
    rows = (turns.where("conversation IS NOT NULL")
            .select("conversation", "turn", role.alias("role"), text.alias("text"),
                    F.left(text, F.lit(64)).alias("head"), F.md5(text.cast("binary")).alias("digest"))
            .repartitionByRange(*order).sortWithinPartitions(*order)
            .withColumn("place", F.monotonically_increasing_id()).drop("head"))
    last = F.regexp_extract("text", r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    return stored(rows.withColumn("last", last), "turns")


def _letters(rows: DataFrame) -> DataFrame:
    """``(conversation, turn, place, fault, letter)`` of each turn."""
    first = rows.groupBy("conversation", "role", "digest").agg(F.min("place").alias("place")).select("place", F.lit(True).alias("new"))
    fault = (F.when(F.col("last") == "", "blank").when(F.col("new").isNull(), "duplicate")
             .when(~F.col("last").isin(*".!?"), "truncated"))
    initial = F.left("role", F.lit(1))
    initial = F.when(initial.isin(*"sua"), initial).otherwise("o")
    letter = (F.when(F.col("fault").isin("blank", "duplicate"), F.translate(initial, INITIALS, TO_GO))
              .when(F.col("fault") == "truncated", F.upper(initial)).otherwise(initial))
    return (rows.select("conversation", "turn", "place", "role", "last").join(first, "place", "left")
            .withColumn("fault", fault).select("conversation", "turn", "place", "fault", letter.alias("letter")))


def _fault_counts(letters: DataFrame) -> DataFrame:
    kinds = ["blank", "duplicate", "truncated"]
    return (letters.groupBy("conversation", "turn").agg(*[F.count_if(F.col("fault") == k).alias(k) for k in kinds])
            .groupBy("conversation").agg(
                F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).cast("long").alias("gaps"),
                *[F.sum(k).alias(k) for k in kinds]))


def repair(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Faults and cheapest edits of each conversation, and the turns after the repair.

    ``turns`` has ``conversation``, ``turn``, ``role`` and ``text``; other columns are
    left out, and so are turns without a conversation.  Turns are taken by ``turn``
    (nulls first), then role and text.  Null roles and texts count as empty.

    The first result has one row per conversation:

    * ``gaps``: numbers missing between the smallest and the largest turn
    * ``blank``, ``duplicate`` (role and text seen earlier), ``truncated`` (no full stop,
      question or exclamation mark at the end): turns by their first fault
    * ``illegal``: neighbouring turns whose roles may not follow each other
    * ``cost``, ``edits``: K keep (0), R new role (2), D delete (3; blank and duplicate
      turns must go), I insert an empty turn (2), 1 more for each truncated turn
      that stays.  Of equally cheap edits, the first in ASCII order are taken.

    The second holds ``conversation, place, rank, role, text``, in the order of ``place``
    and ``rank``.  Conversations of which nothing is left have no row there.
    """
    rows = _judged(turns)
    letters = stored(_letters(rows), "turn-letters")

    @F.arrow_udf(CELL_DDL)
    def parsed(blocks: pa.Array) -> pa.Array:
        return pa.array([[c and {"cost": c[0], "edits": c[1]} for c in block_cell(b)] for b in blocks.to_pylist()], CELL_TYPE)

    @F.arrow_udf("struct<cost:bigint,edits:string,states:array<struct<start:int,end:int>>>")
    def whole(conversations: pa.Array) -> pa.Array:
        found = [conversation_edits([tuple(c and (c["cost"], c["edits"]) for c in cell) for cell in cells])
                 for cells in conversations.to_pylist()]
        states = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        return pa.array(found, pa.struct([("cost", pa.int64()), ("edits", pa.string()), ("states", states)]))

    @F.arrow_udf("array<struct<at:int,rank:int,role:string>>")
    def changed(blocks: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
        return pa.array([changes(*b) for b in zip(blocks.to_pylist(), starts.to_pylist(), ends.to_pylist())],
                        pa.list_(pa.struct([("at", pa.int32()), ("rank", pa.int32()), ("role", pa.string())])))

    in_order = F.array_sort(F.collect_list(F.struct("place", "letter")))
    blocks = (letters.groupBy("conversation", F.shiftright("place", BLOCK_BITS).alias("block"))
              .agg(in_order.alias("turns"))
              .select("conversation", F.col("turns")[0]["place"].alias("place"),
                      F.array_join("turns.letter", "").alias("letters"))
              .withColumn("cell", parsed("letters")))
    conversations = (blocks.groupBy("conversation")
                     .agg(F.array_sort(F.collect_list(F.struct("place", "letters", "cell"))).alias("blocks"))
                     .withColumn("repair", whole("blocks.cell")))
    conversations = stored(conversations.withColumn("blocks", F.transform("blocks", lambda b: b.dropFields("cell"))),
                           "repairs")

    roles = F.translate(F.lower(F.array_join("blocks.letters", "")), TO_GO, INITIALS)
    illegal = F.length(roles) - 1 - F.regexp_count(roles, F.lit("(?=su|ua|au)"))
    report = (_fault_counts(letters)
              .join(conversations.select("conversation", illegal.cast("long").alias("illegal"),
                                         "repair.cost", "repair.edits"), "conversation"))

    edited = (conversations.select("conversation", F.inline(F.arrays_zip("blocks", "repair.states")))
              .select("conversation", "blocks.*", "states.*")
              .select("conversation", "place", F.inline(changed("letters", "start", "end")))
              .select("conversation", (F.col("place") + F.col("at")).alias("place"), "rank", F.col("role").alias("new_role")))
    edited = stored(edited, "edits")
    stay = (rows.select("conversation", "place", "role", "text")
            .join(edited.where("rank = 0").select("place", "rank", "new_role"), "place", "left")
            .where("rank IS NULL OR new_role IS NOT NULL")
            .select("conversation", "place", F.lit(0).alias("rank"), F.coalesce("new_role", "role").alias("role"), "text"))
    new = edited.where("rank <> 0").select("conversation", "place", "rank", F.col("new_role").alias("role"), F.lit("").alias("text"))
    return report, stay.unionByName(new)


def digests(turns: DataFrame, line: Column) -> DataFrame:
    """``(conversation, sha256)`` of each conversation's lines, joined by newlines.

    Lines pass through the hash in order, so no task holds a conversation.
    """
    lines = (turns.select("conversation", "place", "rank", line.alias("line")).repartition("conversation")
             .sortWithinPartitions("conversation", "place", "rank").select("conversation", "line"))
    schema = turns.select("conversation", F.lit("").alias("sha256")).schema

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = running = None
        for batch in batches:
            done = []
            for conversation, text in zip(batch["conversation"].to_pylist(), batch["line"].to_pylist()):
                if running is None or conversation != current:
                    if running:
                        done.append((current, running.hexdigest()))
                    current, running = conversation, hashlib.sha256()
                else:
                    running.update(b"\n")
                running.update(text.encode())
            yield _digest_rows(done, batch.schema.field("conversation").type)
        if running:
            yield _digest_rows([(current, running.hexdigest())], batch.schema.field("conversation").type)

    return lines.mapInArrow(hashed, schema)


def _digest_rows(rows: list[tuple], key: pa.DataType) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], key), pa.array([r[1] for r in rows], pa.string())],
                                      ["conversation", "sha256"])
