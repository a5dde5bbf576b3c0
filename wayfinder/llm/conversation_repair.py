"""Repair the order of roles in conversations with the fewest edits.

A sound conversation may open with a system turn; then user and assistant alternate, and the
assistant has the last word.  Turns that are blank or repeated must go.  Others are kept, given
the other role, or deleted, and missing ones are inserted, each at a cost.

What an edit may do depends only on the last role kept, one of four states, and on what kind of
turn follows.  So a turn's kind is a 4 x 4 table of least costs from state to state, a run of
equal turns is a power of that table, and its costs to the end come from cached binary powers.
From these costs the edits are then read off in order.

Turns are sorted over the whole table and each partition works on its own stretch, so one long
conversation is spread over many tasks.  Where it crosses from one partition to the next, the
costs behind the border and the state before it are worked out first, from one table of costs
per border.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfinder.session import materialize

RETAG, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5

ROLES = "sua"
#: States: nothing yet, after a system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = STATES = range(4)
ENDS = (START, ASSISTANT)
#: The role that has to follow each state, and the state after it.
WANTED = {START: "user", SYSTEM: "user", USER: "assistant", ASSISTANT: "user"}
NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
#: The kind of a turn that has to go.  Others are its role's place in ``ROLES`` (or 3), plus 4 if truncated.
GONE = 8
FAR = float("inf")

Costs = tuple[float, ...]
_BLANKS = " \t\n\x0b\x0c\r"


def _combined(a: tuple[Costs, ...], b: tuple[Costs, ...]) -> tuple[Costs, ...]:
    """Least costs through ``a`` and then ``b``."""
    return tuple(tuple(min(x + b[m][j] for m, x in enumerate(row)) for j in STATES) for row in a)


def _behind(table: tuple[Costs, ...], after: Costs) -> Costs:
    """Least costs from each state through ``table`` to the end."""
    return tuple(min(x + y for x, y in zip(row, after)) for row in table)


def _edits(kind: int, state: int) -> Iterator[tuple[str, int, int]]:
    """What may be done with a turn: edit, cost and next state."""
    yield "D", DELETE, state
    if kind == GONE:
        return
    role, extra = "sua?"[kind % 4], TRUNCATED * (kind > 3)
    if role == WANTED[state][0]:
        yield "K", extra, NEXT[state]
    if role == "s" and state == START:
        yield "K", extra, SYSTEM
    yield "R", RETAG + extra, NEXT[state]


@cache
def _inserts() -> tuple[Costs, ...]:
    """Costs of getting from state to state by inserted turns alone."""
    one = tuple(tuple(0 if i == j else INSERT if NEXT[i] == j else FAR for j in STATES) for i in STATES)
    return _combined(one, _combined(one, one))


@cache
def _power(kind: int, exponent: int) -> tuple[Costs, ...]:
    """The costs of ``2 ** exponent`` turns of a kind, inserts before them included."""
    if exponent:
        half = _power(kind, exponent - 1)
        return _combined(half, half)
    turn = tuple(tuple(min((c for _, c, to in _edits(kind, i) if to == j), default=FAR) for j in STATES) for i in STATES)
    return _combined(_inserts(), turn)


def _bits(n: int) -> list[int]:
    return [i for i in range(n.bit_length()) if n >> i & 1]


def at_the_end() -> Costs:
    """Costs from each state when no turn is left."""
    return _behind(_inserts(), tuple(0 if s in ENDS else FAR for s in STATES))


def _costs_of(runs: list[tuple[int, int]]) -> tuple[Costs, ...]:
    table = tuple(tuple(0 if i == j else FAR for j in STATES) for i in STATES)
    for kind, length in runs:
        for bit in _bits(length):
            table = _combined(table, _power(kind, bit))
    return table


@cache
def _choice(kind: int | None, state: int, after: Costs) -> tuple[str, int, int]:
    """The cheapest edits up to and including a turn: letters, cost, next state.

    Of equally cheap ways the letters that sort first win.  Without a turn (``None``) only
    inserts are left.
    """
    here = _behind(_power(kind, 0), after) if kind is not None else after
    letters, cost = "", 0
    while True:
        done = [] if kind is None else [e for e in _edits(kind, state) if e[1] + after[e[2]] == here[state]]
        if kind is None and state in ENDS and not here[state]:
            return letters, cost, state
        inserted = INSERT + here[NEXT[state]] == here[state]
        if done and (done[0][0] < "I" or not inserted):
            return letters + done[0][0], cost + done[0][1], done[0][2]
        letters, cost, state = letters + "I", cost + INSERT, NEXT[state]


def _unrolled(runs: list[tuple[int, int]], state: int, after: Costs, last: bool) -> tuple[list[str], int, int]:
    """The letters for each turn of the runs (and for what follows the last), their cost, the final state."""
    behind = [after]
    for kind, length in reversed(runs):
        for bit in _bits(length):
            after = _behind(_power(kind, bit), after)
        behind.append(after)
    letters, total = [], 0
    for (kind, length), after in zip(runs, reversed(behind[:-1])):
        steps = [after]
        for _ in range(length - 1):
            steps.append(_behind(_power(kind, 0), steps[-1]))
        for after in reversed(steps):
            low = min(after)  # equal up to a constant, so long conversations share the cache
            edits, cost, state = _choice(kind, state, tuple(x - low for x in after))
            letters.append(edits)
            total += cost
    if last:
        edits, cost, state = _choice(None, state, behind[0])
        letters.append(edits)
        total += cost
    return letters, total, state


@dataclass
class _Stretch:
    """Turns of one conversation that follow each other in a partition."""

    conv: object
    kinds: list[int] = field(default_factory=list)
    rows: list[tuple] = field(default_factory=list)

    def runs(self) -> list[tuple[int, int]]:
        return [(kind, sum(1 for _ in same)) for kind, same in groupby(self.kinds)]


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[_Stretch]:
    """Columns: conv_id, kind, times, then others that ``rows`` holds with ``times`` in front.

    A row that stands for several equal turns is one turn of its kind and repeats that have to go.
    """
    current = None
    for batch in batches:
        for conv, kind, times, *others in zip(*(c.to_pylist() for c in batch.columns)):
            if current is None or conv != current.conv:
                if current:
                    yield current
                current = _Stretch(conv)
            current.kinds += [kind] + [GONE] * (times - 1)
            current.rows.append((times, *others))
    if current:
        yield current


_BORDER = "piece int, conv_id long, place int, costs array<double>, initial string, turn long"


def _border_costs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The first and the last conversation of a partition: costs, last initial and last turn."""
    first = last = None
    for number, stretch in enumerate(_stretches(batches)):
        last = (number, stretch)
        first = first or last
    rows = []
    for number, stretch in ([first] if first is last else [first, last]) if first else []:
        costs = [x for row in _costs_of(stretch.runs()) for x in row]
        _, piece, initial, _ = stretch.rows[-1]
        turns = [t for _, _, _, t in stretch.rows if t is not None]
        rows.append((piece, stretch.conv, number, costs, initial, turns[-1] if turns else None))
    if rows:
        names = ["piece", "conv_id", "place", "costs", "initial", "turn"]
        types = [pa.int32(), pa.int64(), pa.int32(), pa.list_(pa.float64()), pa.string(), pa.int64()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)


@dataclass
class _Border:
    """What a stretch needs to know about its conversation outside its partition."""

    state: int = START
    after: Costs = field(default_factory=at_the_end)
    last: bool = True
    initial: str | None = None
    turn: int | None = None


def _borders(sorted_turns: DataFrame) -> dict[tuple[int, int], _Border]:
    """The borders of conversations that cross partitions, by piece and conversation."""
    narrow = sorted_turns.select("conv_id", "kind", "times", "piece", F.left("role", F.lit(1)).alias("initial"), "turn")
    # At most two rows per partition.
    ends = sorted(narrow.mapInArrow(_border_costs, _BORDER).collect(), key=lambda r: (r["piece"], r["place"]))
    found: dict[tuple[int, int], _Border] = {}
    for before, row in zip(ends, ends[1:]):
        if before["conv_id"] == row["conv_id"]:
            left = found.setdefault((before["piece"], row["conv_id"]), _Border())
            turn = before["turn"] if before["turn"] is not None else left.turn
            found[row["piece"], row["conv_id"]] = _Border(initial=before["initial"], turn=turn)
            left.last = False
    for row, following in reversed(list(zip(ends, ends[1:]))):
        if row["conv_id"] == following["conv_id"]:
            costs = following["costs"]
            table = tuple(tuple(costs[4 * i : 4 * i + 4]) for i in STATES)
            found[row["piece"], row["conv_id"]].after = _behind(table, found[following["piece"], row["conv_id"]].after)
    if not found:
        return found

    def final_states(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for s in _stretches(batches):
            border = found.get((s.rows[0][1], s.conv))
            if border and not border.last:
                to = [_unrolled(s.runs(), state, border.after, False)[2] for state in STATES]
                columns = [pa.array([s.rows[0][1]], pa.int32()), pa.array([to], pa.list_(pa.int32()))]
                yield pa.RecordBatch.from_arrays(columns, ["piece", "to"])

    crossing = narrow.where(F.col("conv_id").isin(sorted({conv for _, conv in found})))
    to = dict(crossing.mapInArrow(final_states, "piece int, to array<int>").collect())
    states: dict[int, int] = {}
    for piece, conv in sorted(found):
        border = found[piece, conv]
        border.state = states.get(conv, START)
        if not border.last:
            states[conv] = to[piece][border.state]
    return found


_PARTS = (
    "conv_id long, piece int, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
    "first_turn long, last_turn long, n_turns long, turns array<struct<role: string, text: string>>"
)


def _repaired(borders: dict[tuple[int, int], _Border]):
    def repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([
            ("conv_id", pa.int64()), ("piece", pa.int32()),
            *[(n, pa.int64()) for n in ("blank", "duplicate", "truncated", "illegal", "cost")], ("audit", pa.string()),
            *[(n, pa.int64()) for n in ("first_turn", "last_turn", "n_turns")],
            ("turns", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))),
        ])
        rows, size = [], 0
        for stretch in _stretches(batches):
            rows.append(_repaired_stretch(stretch, borders.get((stretch.rows[0][1], stretch.conv)) or _Border()))
            size += sum(len(turn["text"]) for turn in rows[-1]["turns"])
            if len(rows) == 1000 or size > 1 << 22:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)

    return repaired


def _repaired_stretch(stretch: _Stretch, border: _Border) -> dict:
    letters, cost, _ = _unrolled(stretch.runs(), border.state, border.after, border.last)
    found = dict.fromkeys(["blank", "duplicate", "truncated", "illegal"], 0)
    seen, before, previous = set(), border.initial, border.turn
    state, turns, at = border.state, [], 0
    for times, _, fault, turn, role, text in stretch.rows:
        found["duplicate"] += 0 if fault == "blank" else times - 1
        if fault:
            found[fault] += times if fault == "blank" else 1
        for initial in [role[:1]] * times:
            found["illegal"] += before is not None and before + initial not in ("su", "ua", "au")
            before = initial
        if turn is not None:
            seen.add(turn)
        for edits in letters[at : at + times]:
            for edit in edits:
                if edit == "K":
                    turns.append({"role": role, "text": text})
                    state = SYSTEM if role[:1] == "s" else NEXT[state]
                elif edit != "D":
                    turns.append({"role": WANTED[state], "text": text if edit == "R" else ""})
                    state = NEXT[state]
        at += times
    for _ in "".join(letters[at:]):
        turns.append({"role": WANTED[state], "text": ""})
        state = NEXT[state]
    return found | {
        "conv_id": stretch.conv, "piece": stretch.rows[0][1], "cost": int(cost), "audit": "".join(letters), "turns": turns,
        "first_turn": min(seen, default=None), "last_turn": max(seen, default=None), "n_turns": len(seen - {previous}),
    }


def _described(turns: DataFrame) -> DataFrame:
    """Distinct turns with ``times``, their first ``fault`` and their ``kind``."""
    plain = turns.where(F.col("conv_id").isNotNull()).select("conv_id", "turn", *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
    rows = plain.groupBy("conv_id", "turn", "role", "text").agg(F.count("*").cast("int").alias("times"))
    said = F.sha2(F.concat_ws(":", F.length("role"), "role", "text"), 256)
    rows = rows.withColumn("said", said)
    earliest = rows.groupBy("conv_id", "said").agg(F.min(F.struct("turn")).alias("earliest"), F.count("*").alias("n"))
    repeated = earliest.where("n > 1").select("conv_id", "said", "earliest")
    joined = rows.join(repeated, ["conv_id", "said"], "left")
    stripped = F.btrim("text", F.lit(_BLANKS))
    fault = (
        F.when(stripped == "", "blank")
        .when(F.col("earliest").isNotNull() & ~F.col("earliest.turn").eqNullSafe(F.col("turn")), "duplicate")
        .when(~F.right(stripped, F.lit(1)).isin(".", "!", "?"), "truncated")
    )
    role = F.instr(F.lit(ROLES), F.left("role", F.lit(1)))
    role = F.when((role == 0) | (F.col("role") == ""), 3).otherwise(role - 1)
    kind = F.when(F.col("fault").isin("blank", "duplicate"), GONE).when(F.col("fault") == "truncated", role + 4).otherwise(role)
    return joined.withColumn("fault", fault).select("conv_id", kind.alias("kind"), "times", "fault", "turn", "role", "text")


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns`` (conv_id, turn, role, text; others are left out).

    Turns follow by ``turn``, missing ones first, then by role and text.  A missing role or text
    is one space; turns without a ``conv_id`` are left out.  Returns ``gaps`` (turn numbers missing between the first and the last), how
    many turns are ``blank``, else ``duplicate`` (role and text seen before), else ``truncated``
    (no closing mark), how many neighbours have ``illegal`` roles, the least ``cost`` of a repair
    and its edits as ``audit``: K(eep), R(ole changed), D(elete), I(nsert); of equally cheap
    repairs the first in the alphabet.  ``turns`` is the repaired conversation: role and text.

    A conversation is only put together from its partitions' parts at the very end.
    """
    # Long texts would make the sampled borders of the partitions heavy.
    order = ["conv_id", F.asc_nulls_first("turn"), "role"]
    spread = _described(turns).repartitionByRange(*order, F.left("text", F.lit(50)))
    ordered = spread.sortWithinPartitions(*order, "text").withColumn("piece", F.spark_partition_id())
    ordered = materialize(ordered)
    borders = _borders(ordered)
    columns = ["conv_id", "kind", "times", "piece", "fault", "turn", "role", "text"]
    crossing = F.col("conv_id").isin(sorted({conv for _, conv in borders}))

    def parts(rows: DataFrame) -> DataFrame:
        return rows.select(*columns).mapInArrow(_repaired(borders), _PARTS)

    def columns_of(gaps: Column, rows: DataFrame) -> DataFrame:
        return rows.select("conv_id", F.coalesce(gaps, F.lit(0)).cast("long").alias("gaps"),
                           "blank", "duplicate", "truncated", "illegal", "cost", "audit", "turns")

    gaps = F.col("last_turn") - F.col("first_turn") + 1 - F.col("n_turns")
    if not borders:
        return columns_of(gaps, parts(ordered))
    in_order = F.array_sort(F.collect_list(F.struct("piece", "audit", "turns")))
    joined = parts(ordered.where(crossing)).groupBy("conv_id").agg(
        *[F.sum(c).alias(c) for c in ("blank", "duplicate", "truncated", "illegal", "cost", "n_turns")],
        F.min("first_turn").alias("first_turn"), F.max("last_turn").alias("last_turn"), in_order.alias("parts"),
    )
    joined = joined.select("*", F.array_join("parts.audit", "").alias("audit"), F.flatten("parts.turns").alias("turns"))
    return columns_of(gaps, parts(ordered.where(~crossing))).union(columns_of(gaps, joined))
