"""Repairing the turn structure of conversations at the least cost.

A sound conversation is empty, or turns of user and assistant in pairs, after at most one system turn.
Turns may be kept, given to the other role, deleted, or inserted empty, each at a price. The cheapest repair
is a lightest derivation: an item says "from this turn on, in this state, the rest can be repaired so", and
every edit derives a new item from a known one. Items wait on an agenda ordered by cost, turns covered and
edits as text. No derivation is lighter than what it derives from, so the first item popped for a place and
state is final (Knuth's generalisation of Dijkstra's algorithm), and the search ends with the goal.

A conversation of any length is cut into stretches of bounded size. A stretch lists its lightest repair from
each state to each other one, and one more derivation of the same kind joins a stretch to what follows it.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain, repeat

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType, _parse_datatype_string

from staffline.workspace import spooled

SPACE = " \t\n\x0b\x0c\r"
#: Prices of the edits. A truncated turn that stays costs one more.
REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1
ROLES = {"s": "system", "u": "user", "a": "assistant"}
#: States: nothing yet, after the system turn, after a user turn, after an assistant turn; and what may follow.
STATES = "-sua"
MOVES = {("-", "s"), ("-", "u"), ("s", "u"), ("u", "a"), ("a", "u")}
BEFORE = {to: [start for start, role in MOVES if role == to] for to in "sua"}
SOUND = ("-", "a")
#: Roles that may follow each other in a conversation as it is.
LEGAL = {("s", "u"), ("u", "a"), ("a", "u")}
#: A stretch ends after so many turns or characters.
STRETCH_TURNS, STRETCH_CHARS = 512, 4 << 20

Turn = tuple[str, str, str]  # role, text, fault
Derivation = tuple[int, str, int, str]  # place, state, added cost, edits put in front


def lightest(length: int, exits: Iterable[str], derive: Callable[[int, str], Iterable[Derivation]],
             goal: tuple[int, str] | None = None) -> dict[tuple[int, str], tuple[int, str, tuple[int, str] | None]]:
    """Final items by (place, state): cost, edits and the item each was derived from.

    Items are derived backwards from the end, ``length``, where any of the ``exits`` costs nothing. Putting
    edits in front keeps the order of two texts, so ties go to the ASCII-least edits.
    """
    final: dict = {}
    agenda = [(0, 0, "", length, state, None) for state in exits]
    heapq.heapify(agenda)
    while agenda:
        cost, covered, edits, place, state, source = heapq.heappop(agenda)
        item = (place, state)
        if item in final:
            continue
        final[item] = (cost, edits, source)
        if item == goal:
            break
        for at, start, price, made in derive(place, state):
            if (at, start) not in final:
                heapq.heappush(agenda, (cost + price, length - at, made + edits, at, start, item))
    return final


def turn_edits(turns: Sequence[Turn]) -> Callable[[int, str], Iterator[Derivation]]:
    """The edits that lead into a state: an inserted turn, or the turn before a place kept, reroled or deleted."""
    def derive(place: int, state: str) -> Iterator[Derivation]:
        starts = BEFORE.get(state, ())
        if state in "ua":
            for start in starts:
                yield place, start, INSERT, "I"
        if not place:
            return
        role, _, fault = turns[place - 1]
        yield place - 1, state, DELETE, "D"
        if fault not in ("blank", "duplicate"):
            extra = TRUNCATED if fault == "truncated" else 0
            for start in starts:
                if role[:1] == state:
                    yield place - 1, start, extra, "K"
                if state in "ua":
                    yield place - 1, start, REROLE + extra, "R"
    return derive


def repaired(turns: Sequence[Turn], edits: str, state: str = "-") -> list[dict]:
    """The turns after the edits, from a state on."""
    out, rest = [], iter(turns)
    for edit in edits:
        role, text, _ = ("", "", "") if edit == "I" else next(rest)
        if edit == "D":
            continue
        state = role[0] if edit == "K" else "a" if state == "u" else "u"
        out.append({"role": role if edit == "K" else ROLES[state], "text": text})
    return out


def fault_of(text: str, seen: bool) -> str:
    """A turn's first fault, or an empty text."""
    end = text.rstrip(SPACE)[-1:]
    return "blank" if not end else "duplicate" if seen else "truncated" if end not in ".!?" else ""


COUNTS = ("blank", "duplicate", "truncated", "illegal")
_TURNS = "array<struct<role:string,text:string>>"
#: A repaired stretch; counts, cost and edits cover the conversation and stand in its first one.
REPAIRED = f"stretch int, stretches int, gaps long, {', '.join(f'{c} long' for c in COUNTS)}, cost long, audit string, repaired {_TURNS}"
#: What joining needs to know of a stretch whose conversation may go on elsewhere.
OPEN = (f"part long, nth int, first_turn long, last_turn long, n_turns long, roles string, costs array<int>, edits array<string>, "
        "turns array<struct<role:string,text:string,fault:string>>")


class _Stretch:
    """Turns of one conversation in a row, with what is counted on the way."""

    def __init__(self, conversation, nth: int):
        self.conversation, self.nth, self.turns, self.chars = conversation, nth, [], 0
        self.counts, self.first_turn, self.last_turn, self.n_turns = dict.fromkeys(COUNTS, 0), None, None, 0

    def add(self, turn: int | None, role: str, text: str, seen: bool) -> None:
        fault = fault_of(text, seen)
        if fault:
            self.counts[fault] += 1
        if self.turns and (self.turns[-1][0][:1], role[:1]) not in LEGAL:
            self.counts["illegal"] += 1
        if turn is not None and turn != self.last_turn:
            self.first_turn = turn if self.first_turn is None else self.first_turn
            self.last_turn, self.n_turns = turn, self.n_turns + 1
        self.turns.append((role, text, fault))
        self.chars += len(text)

    def full(self) -> bool:
        return len(self.turns) >= STRETCH_TURNS or self.chars >= STRETCH_CHARS

    def whole(self) -> dict:
        """The repaired conversation, if this is all of it."""
        cost, edits, _ = lightest(len(self.turns), SOUND, turn_edits(self.turns), (0, "-"))[0, "-"]
        return {"id": self.conversation, "stretch": 0, "stretches": 1, "gaps": _gaps(self.first_turn, self.last_turn, self.n_turns),
                **self.counts, "cost": cost, "audit": edits, "repaired": repaired(self.turns, edits)}

    def open(self, part: int) -> dict:
        """Its lightest repairs between all states, for joining; impossible ones are NULL."""
        ways = [lightest(len(self.turns), to, turn_edits(self.turns)) for to in STATES]
        pairs = [ways[e].get((0, start), (None, None)) for start in STATES for e in range(len(STATES))]
        return {"id": self.conversation, "part": part, "nth": self.nth, "first_turn": self.first_turn, "last_turn": self.last_turn,
                "n_turns": self.n_turns, **self.counts, "roles": (self.turns[0][0][:1] or " ") + (self.turns[-1][0][:1] or " "),
                "costs": [p[0] for p in pairs], "edits": [p[1] for p in pairs],
                "turns": [dict(zip(("role", "text", "fault"), t)) for t in self.turns]}


def _gaps(first: int | None, last: int | None, distinct: int) -> int:
    return 0 if first is None else last - first + 1 - distinct


def _repair_sorted(rows: Iterable[tuple], part: int) -> Iterator[dict]:
    """Repair sorted rows (id, turn, role, text, copies, seen before), passing on what may continue elsewhere."""
    held, first = None, True
    for conversation, turn, role, text, copies, seen in rows:
        for again in chain((seen,), repeat(True, copies - 1)):
            if held is not None and held.conversation != conversation:
                yield held.open(part) if first or held.nth else held.whole()
                held, first = None, False
            elif held is not None and held.full():
                yield held.open(part)
                held = _Stretch(conversation, held.nth + 1)
            held = held or _Stretch(conversation, 0)
            held.add(turn, role, text, again)
    if held is not None:
        yield held.open(part)


def _join(stretches: list[dict]) -> list[dict]:
    """Choose each stretch's repair so that together they are the lightest, and count over all of them."""
    stretches.sort(key=lambda s: (s["part"], s["nth"]))
    n = len(STATES)

    def derive(place: int, state: str) -> Iterator[Derivation]:
        for i, start in enumerate(STATES if place else ""):
            at = i * n + STATES.index(state)
            if stretches[place - 1]["costs"][at] is not None:
                yield place - 1, start, stretches[place - 1]["costs"][at], stretches[place - 1]["edits"][at]

    final = lightest(len(stretches), SOUND, derive, (0, "-"))
    cost, edits, _ = final[0, "-"]
    totals = {c: sum(s[c] for s in stretches) for c in COUNTS}
    totals["illegal"] += sum((a["roles"][1], b["roles"][0]) not in LEGAL for a, b in zip(stretches, stretches[1:]))
    dated = [s for s in stretches if s["first_turn"] is not None]
    distinct = sum(s["n_turns"] for s in dated) - sum(a["last_turn"] == b["first_turn"] for a, b in zip(dated, dated[1:]))
    gaps = _gaps(dated[0]["first_turn"], dated[-1]["last_turn"], distinct) if dated else 0
    out, item = [], (0, "-")
    for k, s in enumerate(stretches):
        following = final[item][2]
        own = s["edits"][STATES.index(item[1]) * n + STATES.index(following[1])]
        head = {"gaps": gaps, **totals, "cost": cost, "audit": edits} if k == 0 else {}
        out.append({"of": s["id"], "part": s["part"], "nth": s["nth"], "stretch": k, "stretches": len(stretches), **head, "state": item[1], "own": own})
        item = following
    return out


def _schema(key: StructField, *parts: str) -> StructType:
    fields = [f for p in parts for f in _parse_datatype_string(p).fields]
    return StructType([StructField("id", key.dataType), *fields])


def _batches(rows: Iterable[dict], schema: pa.Schema, size: int = 500) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == size or row.get("turns") and len(row["turns"]) >= STRETCH_TURNS:
            yield pa.RecordBatch.from_pylist(held, schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_pylist(held, schema=schema)


def repair_conversations(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """Repair every conversation: id, stretch, stretches, gaps, blank, duplicate, truncated, illegal, cost, audit, repaired.

    Turns are ordered by number, NULL first, ties by role and text. ``gaps`` counts missing numbers; the other
    counts are turns by their first fault and neighbours whose roles may not follow each other. ``audit`` has a
    letter for each edit (Keep, Rerole, Delete, Insert) and ``repaired`` the resulting turns. A conversation is
    one row unless it is very long: then its turns go on in further rows, ``stretch`` 1 and up, whose other
    columns are NULL. NULL roles and texts count as a space, a NULL id as a conversation of its own, repeated
    rows as duplicates. An empty table gives no rows.
    """
    # Copies of a row become one, so rows can be dealt out by their order however often one repeats.
    rows = turns.select(F.col(conv_id).alias("id"), F.col(turn).cast("long").alias("turn"), F.coalesce(role, F.lit(" ")).alias("role"),
                        F.coalesce(text, F.lit(" ")).alias("text")).groupBy("id", "turn", "role", "text").agg(F.count(F.lit(1)).alias("copies"))
    rows = spooled(rows.withColumn("digest", F.unhex(F.sha2("text", 256))), "conversations")
    order = F.struct(F.col("turn").isNotNull(), F.col("turn"))
    told = rows.groupBy(F.col("id").alias("i"), F.col("role").alias("r"), F.col("digest").alias("d")).agg(
        F.min(order).alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n")
    seen = F.coalesce(F.col("first") < order, F.lit(False))
    marked = rows.join(told, F.col("id").eqNullSafe(F.col("i")) & (F.col("role") == F.col("r")) & (F.col("digest") == F.col("d")), "left")
    ordered = marked.select("id", "turn", "role", "text", "copies", seen.alias("seen"))
    keys = [F.asc_nulls_first("id"), F.asc_nulls_first("turn"), "role", "text"]
    ordered = ordered.repartitionByRange(*keys).sortWithinPartitions(*keys)

    schema = _schema(rows.schema["id"], REPAIRED, OPEN)
    arrow = to_arrow_schema(schema)

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        yield from _batches(_repair_sorted(values, TaskContext.get().partitionId()), arrow)

    found = spooled(ordered.mapInArrow(repair, schema), "repaired")
    done = found.filter("part IS NULL").select("id", *_parse_datatype_string(REPAIRED).names)

    ways = found.filter("part IS NOT NULL")
    joined_schema = _schema(rows.schema["id"], "part long, nth int, state string, own string", REPAIRED)
    joined_schema = StructType([StructField("of", f.dataType) if f.name == "id" else f for f in joined_schema if f.name != "repaired"])
    joined_arrow = to_arrow_schema(joined_schema)

    def join(table: pa.Table) -> pa.Table:
        return pa.Table.from_pylist(_join(table.to_pylist()), schema=joined_arrow)

    # Only the conversations at the edges of partitions and very long ones come here, without their texts.
    chosen = ways.select("id", "part", "nth", "first_turn", "last_turn", "n_turns", "roles", *COUNTS, "costs", "edits").groupBy("id").applyInArrow(
        join, joined_schema)
    texts = ways.select("id", "turns", F.col("part").alias("p"), F.col("nth").alias("k"), F.col("id").alias("i"))
    rest = texts.join(chosen, (F.col("p") == F.col("part")) & (F.col("k") == F.col("nth")) & F.col("i").eqNullSafe(F.col("of"))).drop("i", "of")
    rest_schema = _schema(rows.schema["id"], REPAIRED)
    rest_arrow = to_arrow_schema(rest_schema)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                row["repaired"] = repaired([(t["role"], t["text"], t["fault"]) for t in row["turns"]], row["own"], row["state"])
                yield pa.RecordBatch.from_pylist([{name: row[name] for name in rest_arrow.names}], schema=rest_arrow)

    return done.unionByName(rest.mapInArrow(apply, rest_schema)).withColumnRenamed("id", conv_id)


def repaired_text(conversations: DataFrame, conv_id: str = "conv_id") -> DataFrame:
    """One row per conversation with its counts and ``repaired_text``: ``role:text`` of every turn, a line each.

    Only conversations of several stretches are brought together; each becomes one value, as asked for here.
    """
    lines = F.array_join(F.transform("repaired", lambda t: F.concat(t["role"], F.lit(":"), t["text"])), "\n")
    report = ["gaps", *COUNTS, "cost", "audit"]
    told = conversations.select(conv_id, "stretch", "stretches", *report, lines.alias("lines"), (F.size("repaired") > 0).alias("filled"))
    whole = told.filter("stretches = 1").select(conv_id, *report, F.col("lines").alias("repaired_text"))
    long = told.filter("stretches > 1").groupBy(conv_id).agg(
        *[F.max(c).alias(c) for c in report],
        F.sort_array(F.collect_list(F.when(F.col("filled"), F.struct("stretch", "lines")))).alias("parts"))
    return whole.unionByName(long.select(conv_id, *report, F.array_join("parts.lines", "\n").alias("repaired_text")))
