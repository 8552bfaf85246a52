"""Cheapest repair of conversations whose turns are lost, doubled, cut off or mislabelled.

A repaired conversation has an optional system turn, then pairs of a user's and an
assistant's turn. Four states tell how far one has come: nothing yet, or the role of the
last turn. The cheapest edits are found by divide and conquer: costs of reaching each state
from the front and of going on from it to the end meet in the middle; the best
crossing splits the task in two. Only vectors of four costs are held, no table of choices.

Long conversations lie in several partitions. Each stretch is summed up by what it costs
to get from any state to any other, and the same search over stretches gives the states
in between, so that every stretch is then repaired by itself.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dispatchscope.llm.groups import whole_groups
from dispatchscope.llm.tables import kept, schema_with

KEEP, REROLE, DELETE, INSERT, CUT_OFF = 0, 3, 4, 3, 3
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
#: The state after one more turn of a user or an assistant.
FOLLOWING = (USER, USER, ASSISTANT, USER)
ROLES = {USER: "user", ASSISTANT: "assistant"}
#: Turns to insert at the end until a conversation is whole.
MISSING = (0, 2, 1, 0)
FAR = 1 << 40
FAULTS = (None, "truncated", "duplicate", "blank")

Vector = tuple[tuple[int, int], ...]  # for each state its cost, and its place in the order of the least audits
Moves = tuple[tuple[tuple[int, str | int], ...], ...]  # from each state to each other: cost, and what to order equal costs by


def row_moves(initial: str, fault: int) -> Moves:
    """What each way to deal with a row costs, and its letters: inserts before it, then its own edit."""
    table = []
    for state in range(4):
        best = [(FAR, "")] * 4
        for inserts in range(3):
            ways = [(DELETE, "D", state)]
            if fault < 2:
                extra = CUT_OFF * fault
                ways.append((REROLE + extra, "R", FOLLOWING[state]))
                if initial == "s" and state == NOTHING:
                    ways.append((KEEP + extra, "K", SYSTEM))
                elif initial and initial == ROLES[FOLLOWING[state]][0]:
                    ways.append((KEEP + extra, "K", FOLLOWING[state]))
            for cost, letter, after in ways:
                best[after] = min(best[after], (cost + INSERT * inserts, "I" * inserts + letter))
            state = FOLLOWING[state]
        table.append(tuple(best))
    return tuple(table)


class Repair:
    """The cheapest way through steps, each an index into a table of moves."""

    def __init__(self, table: Sequence[Moves]) -> None:
        self.table = table
        self._ahead: dict[tuple[int, Vector], tuple[int, Vector]] = {}
        self._back: dict[tuple[int, tuple[int, ...]], tuple[int, tuple[int, ...]]] = {}

    def ahead(self, steps: Sequence[int], start: int) -> Vector:
        """Costs of reaching each state from ``start``. Of equally cheap ways the least audit counts."""
        vector: Vector = tuple((0 if state == start else FAR, state) for state in range(4))
        total = 0
        for step in steps:
            if (step, vector) not in self._ahead:
                moves = self.table[step]
                found = [min((vector[a][0] + moves[a][b][0], vector[a][1], moves[a][b][1]) for a in range(4)) for b in range(4)]
                order = sorted(range(4), key=lambda b: (found[b][0] >= FAR, *found[b][1:], b))
                least = min(found)[0]
                self._ahead[step, vector] = least, tuple((min(found[b][0] - least, FAR), order.index(b)) for b in range(4))
            more, vector = self._ahead[step, vector]
            total += more
        return tuple((cost + total, place) for cost, place in vector)

    def back(self, steps: Sequence[int], goals: tuple[int, ...]) -> tuple[int, ...]:
        """Costs of going on from each state to the end, where ``goals`` are due."""
        total = 0
        for step in reversed(steps):
            if (step, goals) not in self._back:
                found = [min(cost + goals[b] for b, (cost, _) in enumerate(moves)) for moves in self.table[step]]
                least = min(found)
                self._back[step, goals] = least, tuple(min(x - least, FAR) for x in found)
            more, goals = self._back[step, goals]
            total += more
        return tuple(x + total for x in goals)

    def states(self, steps: Sequence[int], start: int, goals: tuple[int, ...]) -> list[int]:
        """The state after each step of the cheapest way, of the least audit among equals."""
        if not steps:
            return []
        half = (len(steps) + 1) // 2
        ahead, back = self.ahead(steps[:half], start), self.back(steps[half:], goals)
        crossing = min(range(4), key=lambda x: (ahead[x][0] + back[x], ahead[x][1]))
        if len(steps) == 1:
            return [crossing]
        there = tuple(0 if x == crossing else FAR for x in range(4))
        return self.states(steps[:half], start, there) + self.states(steps[half:], crossing, goals)


_INITIALS = ("s", "u", "a", "")
ROWS = Repair([row_moves(initial, fault) for initial in _INITIALS for fault in range(3)])
WHOLE = tuple(INSERT * n for n in MISSING)


def faults(turns: DataFrame) -> DataFrame:
    """Distinct turns with their number of copies, as small rows without their texts.

    ``fault``: 3 for a text without a word, 2 for one that the same role said before
    in the conversation, 1 for one that doesn't end in ``.``, ``!`` or ``?``, else 0.
    """
    last = F.regexp_extract("text", r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    fault = F.when(last == "", 3).when(last.isin(".", "!", "?"), 0).otherwise(1)
    rows = kept(turns.groupBy("id", "turn", "role", "text_key").agg(F.count(F.lit(1)).alias("copies"), F.min(fault).alias("fault")))
    said = F.struct("id", "role", "text_key").alias("said")
    again = rows.groupBy(said).agg(F.min(F.struct("turn")).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    found = rows.withColumn("said", said).join(again, "said", "left")
    later = F.col("first").isNotNull() & (F.struct("turn") != F.col("first"))
    return found.select("id", "turn", "role", "text_key", "copies", F.when((F.col("fault") < 3) & later, 2).otherwise(F.col("fault")).alias("fault"))


def _steps(table: pa.Table) -> list[int]:
    initial = [_INITIALS.index(x[:1]) if x[:1] in _INITIALS else 3 for x in table["role"].to_pylist()]
    return (np.array(initial, np.int64) * 3 + np.minimum(table["fault"].to_numpy(), 2)).tolist()


def crossings(rows: DataFrame) -> DataFrame:
    """For conversations in several partitions, the states in which each partition begins and ends.

    Only the first and last conversation of a partition can lie in others too, so there
    are at most two rows per partition, whatever the size of the table.
    """
    def ends(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for table, bounds in whole_groups(batches, "group"):
            groups = [(table.slice(a, b - a)) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
            if last is None:
                yield summed(groups.pop(0))
            last = groups[-1] if groups else last
        if last is not None:
            yield summed(last)

    def summed(table: pa.Table) -> pa.RecordBatch:
        steps = _steps(table)
        moves = [x for start in range(4) for pair in ROWS.ahead(steps, start) for x in pair]
        return pa.RecordBatch.from_arrays([table["part"][:1].combine_chunks(), table["group"][:1].combine_chunks(), pa.array([moves])], ["part", "group", "moves"])

    def between(parts: pd.DataFrame) -> pd.DataFrame:
        parts = parts.sort_values("part")
        table = [tuple(tuple((int(m[8 * a + 2 * b]), int(m[8 * a + 2 * b + 1])) for b in range(4)) for a in range(4)) for m in parts["moves"]]
        states = Repair(table).states(range(len(table)), NOTHING, WHOLE)
        return pd.DataFrame({"part": parts["part"], "group": parts["group"], "begins": [NOTHING, *states[:-1]], "ends": [*states[:-1], -1]})

    found = kept(rows.select("part", "group", "role", "fault").mapInArrow(ends, "part int, group long, moves array<long>"))
    return found.groupBy("group").applyInPandas(between, "part int, group long, begins int, ends int")


def turn_edits(turns: DataFrame) -> DataFrame:
    """The edits of each distinct turn: letters, the state before them, and inserts after the last turn."""
    order = ["id", "turn", "role", "text_key"]
    placed = kept(faults(turns).repartitionByRange(*order).sortWithinPartitions(*order))
    # The id as a value that is never null tells neighbouring conversations apart.
    rows = placed.withColumns({"part": F.spark_partition_id(), "group": F.xxhash64("id")})
    known = rows.join(F.broadcast(crossings(rows)), ["part", "group"], "left")

    def edited(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(batches, "group"):
            steps, begins, ends = _steps(table), table["begins"].to_pylist(), table["ends"].to_pylist()
            before, letters, after = [], [], []
            for a, b in zip(bounds[:-1], bounds[1:], strict=True):
                state = begins[a] or NOTHING
                inner = ends[a] is not None and ends[a] >= 0
                goals = tuple(0 if x == ends[a] else FAR for x in range(4)) if inner else WHOLE
                for step, then in zip(steps[a:b], ROWS.states(steps[a:b], state, goals), strict=True):
                    before.append(state)
                    letters.append(ROWS.table[step][state][then][1])
                    state = then
                after += [0] * (b - a - 1) + [0 if inner else MISSING[state]]
            columns = [*(table[x].combine_chunks() for x in (*order, "copies", "fault")), pa.array(before, pa.int32()), pa.array(letters), pa.array(after, pa.int32())]
            yield from pa.Table.from_arrays(columns, [*order, "copies", "fault", "state", "letters", "after"]).to_batches()

    columns = known.select(*order, "copies", "fault", "group", "begins", "ends")
    return columns.mapInArrow(edited, schema_with(columns, [*order, "copies", "fault"], "state int, letters string, after int"))


def repair_turns(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """The log of all edits that repair conversations at the least cost.

    A conversation's rows are taken by turn, null first, then by role and text; a null
    role or text is an empty one. Repaired role initials read ``(s?(ua)+)?``. ``edit`` is K (keep),
    R (make it the user's or assistant's turn, cost 3), D (delete, 4; a must for blank and
    repeated turns) or I (insert an empty turn, 3); a truncated turn that stays adds 3. Of
    equally cheap repairs the one whose letters come first is taken.

    Returns one row per input or inserted row: the id column, ``place`` (from 0), ``edit``,
    ``fault``, ``turn``, ``old_role``, ``role``, ``text`` (both null if deleted) and ``cost``. Rows of
    a conversation lie in one partition, in order; they stream through, none is held.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    # Orders by the beginning of the text, and tells texts apart.
    key = F.concat(F.substring("text", 1, 32), F.lit(" "), F.md5(F.col("text").cast("binary")))
    rows = turns.select(F.col(id_col).alias("id"), F.col(turn_col).alias("turn"), F.coalesce(F.col(role_col).cast("string"), F.lit("")).alias("role"), text.alias("text")).withColumn("text_key", key)
    edits = turn_edits(rows)
    order = ["id", "turn", "role", "text_key"]
    both = edits.unionByName(rows, allowMissingColumns=True).repartition("id").sortWithinPartitions(*order, F.asc_nulls_last("letters"))

    def applied(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, known, edit, left, state = 0, False, {}, 0, NOTHING
        last = None
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                if not known or row["id"] != last:
                    place, last, known = 0, row["id"], True
                if row["letters"] is not None:
                    edit, left, state = row, row["copies"], row["state"]
                    continue
                first, fault = left == edit["copies"], edit["fault"]
                left -= 1
                for letter in edit["letters"] if first else "D":
                    if letter in "IR":
                        state = FOLLOWING[state]
                    if letter == "I":
                        out.append((last, place, "I", None, None, None, ROLES[state], "", INSERT))
                    else:
                        role = {"K": row["role"], "R": ROLES.get(state), "D": None}[letter]
                        extra = CUT_OFF if fault == 1 and letter != "D" else 0
                        name = FAULTS[fault if first else max(fault, 2)]
                        out.append((last, place, letter, name, row["turn"], row["role"], role, None if letter == "D" else row["text"], {"K": KEEP, "R": REROLE, "D": DELETE}[letter] + extra))
                        if letter == "K":
                            state = {"s": SYSTEM, "u": USER, "a": ASSISTANT}[row["role"][0]]
                    place += 1
                if not left:
                    for _ in range(edit["after"]):
                        state = FOLLOWING[state]
                        out.append((last, place, "I", None, None, None, ROLES[state], "", INSERT))
                        place += 1
            columns = zip(*out, strict=True) if out else [[]] * len(types)
            yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(columns, types, strict=True)], names)

    some = both.select("id", "turn", "role", "text", "copies", "fault", "state", "letters", "after")
    schema = schema_with(some, ["id"], "place long, edit string, fault string")
    schema = schema.add(some.schema["turn"]).add("old_role", "string").add("role", "string").add("text", "string").add("cost", "long")
    names, types = schema.names, _arrow_types(schema)
    return some.mapInArrow(applied, schema).withColumnRenamed("id", id_col)


def _arrow_types(schema) -> list[pa.DataType]:
    from pyspark.sql.pandas.types import to_arrow_schema

    return to_arrow_schema(schema).types


def summed_repairs(log: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """One row per conversation of an edit log as ``repair_turns`` returns it.

    ``gaps``: turn numbers missing between the least and the greatest. ``blank``, ``duplicate``,
    ``truncated``: rows by fault. ``illegal``: neighbours whose roles don't follow each other.
    ``cost``, ``audit``: of all edits, and their letters. ``repaired_sha256``: digest of the
    repaired turns, each as ``role:text``, joined by line breaks.
    """
    def summed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict = {}
        for batch in batches:
            done = []
            for row in batch.to_pylist():
                if row["place"] == 0:
                    if sums:
                        done.append(finished(sums))
                    sums = {"id": row["id"], "turns": [], "faults": dict.fromkeys(FAULTS, 0), "illegal": 0, "cost": 0, "audit": [], "digest": hashlib.sha256(), "role": None, "some": False}
                sums["audit"].append(row["edit"])
                sums["cost"] += row["cost"]
                if row["edit"] != "I":
                    sums["faults"][row["fault"]] += 1
                    if sums["role"] is not None:
                        sums["illegal"] += sums["role"][:1] + row["old_role"][:1] not in ("su", "ua", "au")
                    sums["role"] = row["old_role"]
                    if row["turn"] is not None:  # first, last and number of distinct turns
                        seen = sums["turns"] or [row["turn"], None, 0]
                        sums["turns"] = [seen[0], row["turn"], seen[2] + (seen[1] != row["turn"])]
                if row["edit"] != "D":
                    sums["digest"].update(f"{chr(10) if sums['some'] else ''}{row['role']}:{row['text']}".encode())
                    sums["some"] = True
            yield pa.RecordBatch.from_pylist(done, arrow)
        if sums:
            yield pa.RecordBatch.from_pylist([finished(sums)], arrow)

    def finished(sums: dict) -> dict:
        first, last, n = sums["turns"] or (0, 0, 1)
        counts = {x: sums["faults"][x] for x in ("blank", "duplicate", "truncated")}
        return {"id": sums["id"], "gaps": last - first + 1 - n, **counts, "illegal": sums["illegal"], "cost": sums["cost"], "audit": "".join(sums["audit"]), "repaired_sha256": sums["digest"].hexdigest()}

    rows = log.withColumnRenamed(id_col, "id")
    schema = schema_with(rows, ["id"], "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string")
    arrow = pa.schema(list(zip(schema.names, _arrow_types(schema), strict=True)))
    return rows.mapInArrow(summed, schema).withColumnRenamed("id", id_col)


def repair_conversations(turns: DataFrame, ids: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """``summed_repairs`` for each of ``ids``; one without turns has zeros and an empty audit."""
    found = summed_repairs(repair_turns(turns, id_col), id_col)
    wanted = ids.select(F.struct(id_col).alias("_id")).distinct()
    rows = wanted.join(found.withColumn("_id", F.struct(id_col)).drop(id_col), "_id", "left")
    empty = {"audit": F.lit(""), "repaired_sha256": F.sha2(F.lit(b""), 256)}
    return rows.select(f"_id.{id_col}", *(F.coalesce(x, empty.get(x, F.lit(0).cast("long"))).alias(x) for x in found.columns if x != id_col))
