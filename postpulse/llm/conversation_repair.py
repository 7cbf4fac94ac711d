"""Repair of conversations whose turns are lost, repeated, cut off or out of order.

A repaired conversation is empty, or an optional system turn followed by pairs of a
user's and an assistant's turn.  Edits lead there, each with a cost: keep a turn (0),
give it the role of user or assistant (1), delete it (2) or insert an empty turn (5).
A turn that is blank, or repeats an earlier one's role and text, must be deleted, and
one that is cut off costs 5 more if it stays.  The cheapest edits win, and of equally
cheap ones those whose initials (K, R, D, I) come first in the alphabet.

Edits depend only on roles and faults, so a conversation is a short text with one
symbol for each turn, and many conversations share parts of it.  Re-Pair (Larsson and
Moffat, 1999) replaces the most frequent pair of neighbouring symbols by a new one,
again and again.  Each symbol has a matrix with the cheapest edits that lead from one
state of a conversation to another; a new symbol's matrix is the min-plus product of
its pair's.  It is worked out once, for all conversations that hold the symbol.  The
edits are ropes: texts made of shared parts.

Turns are read in the order of ``turn`` (nulls first), then of role and text.  A null
role is no known one, and a null text is blank.  Turns without a conversation are left
out.  Repeated rows are repeated turns.  A conversation may have any number of turns:
only one symbol of each is brought together.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from heapq import heapify, heappop, heappush
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from postpulse.llm.words import stored

REROLE, DELETE, INSERT, CUT_OFF = 1, 2, 5, 5
#: What stands last in a conversation: nothing, a system, a user's or an assistant's turn.
NOTHING, SYSTEM, USER, ASSISTANT = STATES = range(4)
#: The states before which a turn of each role may stand, and the state after it.
FOLLOWS = {"s": ((NOTHING,), SYSTEM), "u": ((NOTHING, SYSTEM, ASSISTANT), USER), "a": ((USER,), ASSISTANT)}
#: The role that a changed or inserted turn has after each state.
NEXT = {NOTHING: "u", SYSTEM: "u", USER: "a", ASSISTANT: "u"}
ROLE_NAMES = {"u": "user", "a": "assistant"}

#: Symbols of turns: the initial of the role, or x for an unknown one, as a capital if the turn
#: is cut off; or d if it must be deleted.
SYMBOLS = "suaxSUAXd"

FAULTS = ("blank", "duplicate", "truncated")

#: White space, and turns whose symbols are brought together first.
BLANKS, CHUNK = " \t\n\v\f\r", 65_536

Rope = str | tuple
Matrix = list[list[tuple[int, Rope] | None]]


def join(a: Rope, b: Rope) -> Rope:
    """A rope is a short text, or ``(length, rope, rope)``."""
    if not a or not b:
        return a or b
    if isinstance(a, str) and isinstance(b, str) and len(a) + len(b) <= 32:
        return a + b
    return length(a) + length(b), a, b


def length(rope: Rope) -> int:
    return len(rope) if isinstance(rope, str) else rope[0]


def text_of(rope: Rope) -> str:
    parts, left = [], [rope]
    while left:
        part = left.pop()
        if isinstance(part, str):
            parts.append(part)
        else:
            left += part[:0:-1]
    return "".join(parts)


def comes_before(a: Rope, b: Rope) -> bool:
    """Whether the text of ``a`` comes before that of ``b``; shared parts at the same place are not read."""
    a_left, b_left = [a], [b]
    while a_left and b_left:
        x, y = a_left.pop(), b_left.pop()
        if x is y:
            continue
        if isinstance(x, str) and isinstance(y, str):
            n = min(len(x), len(y))
            if x[:n] != y[:n]:
                return x < y
            a_left += [x[n:]] if x[n:] else []
            b_left += [y[n:]] if y[n:] else []
            continue
        longer = length(x) - length(y)
        a_left += x[:0:-1] if not isinstance(x, str) and (longer >= 0 or isinstance(y, str)) else [x]
        b_left += y[:0:-1] if not isinstance(y, str) and (longer <= 0 or isinstance(x, str)) else [y]
    return bool(b_left)


def cheaper(a: tuple[int, Rope] | None, b: tuple[int, Rope] | None) -> tuple[int, Rope] | None:
    if a is None or b is None:
        return a or b
    if a[0] != b[0]:
        return min(a, b, key=lambda edits: edits[0])
    return b if comes_before(b[1], a[1]) else a


def product(a: Matrix, b: Matrix) -> Matrix:
    """The cheapest edits from each state of ``a`` to each of ``b``, through any state between."""
    result: Matrix = []
    for row in a:
        to: list[tuple[int, Rope] | None] = [None] * len(STATES)
        for first, onward in zip(row, b, strict=True):
            for state, second in enumerate(onward if first else ()):
                if second and not (to[state] and to[state][0] < first[0] + second[0]):
                    to[state] = cheaper(to[state], (first[0] + second[0], join(first[1], second[1])))
        result.append(to)
    return result


def insertions() -> Matrix:
    """Empty turns between two turns."""
    matrix: Matrix = [[None] * len(STATES) for _ in STATES]
    for start in STATES:
        state, edits = start, (0, "")
        while matrix[start][state] is None:
            matrix[start][state] = edits
            state, edits = FOLLOWS[NEXT[state]][1], (edits[0] + INSERT, edits[1] + "I")
    return matrix


def symbol_matrix(symbol: str) -> Matrix:
    """The edits of one turn, and of turns inserted before it."""
    turn: Matrix = [[None] * len(STATES) for _ in STATES]
    for state in STATES:
        turn[state][state] = (DELETE, "D")
        if symbol != "d":
            extra, role = CUT_OFF * symbol.isupper(), symbol.lower()
            after = FOLLOWS[NEXT[state]][1]
            turn[state][after] = cheaper(turn[state][after], (REROLE + extra, "R"))
            if role in FOLLOWS and state in FOLLOWS[role][0]:
                after = FOLLOWS[role][1]
                turn[state][after] = cheaper(turn[state][after], (extra, "K"))
    return product(insertions(), turn)


def paired(sequences: list[list[int]], new: int) -> tuple[list[tuple[int, int]], list[list[int]]]:
    """The pairs that the symbols ``new``, ``new + 1``, ... stand for, and the sequences written with them."""
    symbols = [s for sequence in sequences for s in (*sequence, -1)]
    after, before = list(range(1, len(symbols) + 1)), list(range(-1, len(symbols) - 1))
    places: dict[tuple[int, int], set[int]] = defaultdict(set)

    def pair_at(i: int) -> tuple[int, int] | None:
        if i < 0 or symbols[i] < 0 or after[i] >= len(symbols) or symbols[after[i]] < 0:
            return None
        return symbols[i], symbols[after[i]]

    for i in range(len(symbols)):
        if pair := pair_at(i):
            places[pair].add(i)
    often = [(-len(found), pair) for pair, found in places.items()]
    heapify(often)
    rules = []
    while often:
        count, pair = heappop(often)
        if -count != len(places[pair]):
            if len(places[pair]) > 1:
                heappush(often, (-len(places[pair]), pair))
            continue
        if count > -2:
            break
        symbol, changed = new + len(rules), set()
        rules.append(pair)
        for i in sorted(places.pop(pair)):
            if pair_at(i) != pair:
                continue  # the second half of a pair such as "aa" in "aaa"
            gone = after[i]
            for place in (before[i], gone):
                if (old := pair_at(place)) and old != pair:
                    places[old].discard(place)
            symbols[i], symbols[gone] = symbol, -2
            after[i] = after[gone]
            if after[i] < len(symbols):
                before[after[i]] = i
            for place in (before[i], i):
                if found := pair_at(place):
                    places[found].add(place)
                    changed.add(found)
        for found in changed:
            heappush(often, (-len(places[found]), found))
    written, row = [], []
    for symbol in symbols:
        if symbol == -1:
            written.append(row)
            row = []
        elif symbol >= 0:
            row.append(symbol)
    return rules, written


def cheapest_edits(conversations: Iterable[str]) -> dict[str, tuple[int, str]]:
    """Cost and initials of the cheapest edits of each distinct conversation, given by its symbols."""
    distinct = sorted(set(conversations))
    rules, written = paired([[SYMBOLS.index(s) for s in text] for text in distinct], len(SYMBOLS))
    matrices = [symbol_matrix(symbol) for symbol in SYMBOLS]
    for first, second in rules:
        matrices.append(product(matrices[first], matrices[second]))
    end, result = insertions(), {}
    for text, row in zip(distinct, written, strict=True):
        edits: Matrix = [[(0, "")] + [None] * (len(STATES) - 1)]
        for symbol in row:
            edits = product(edits, matrices[symbol])
        (last,) = product(edits, end)
        cost, rope = cheaper(last[NOTHING], last[ASSISTANT])
        result[text] = cost, text_of(rope)
    return result


def remaining_turns(symbols: str, audit: str) -> list[tuple[int | None, str]]:
    """Number and role initial of each turn after the edits; inserted ones have no number."""
    turns, place, state = [], 0, NOTHING
    for edit in audit:
        place += edit != "I"
        if edit != "D":
            role = symbols[place - 1].lower() if edit == "K" else NEXT[state]
            state = FOLLOWS[role][1]
            turns.append((None if edit == "I" else place, role))
    return turns


def edit_finder() -> Callable[[Column], Column]:
    """A column function from a conversation's symbols to its edits and the turns that remain."""

    @F.arrow_udf("cost long, audit string, places array<int>, roles string")
    def edits_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            texts = batch.to_pylist()
            edits = cheapest_edits(texts)
            turns = {text: remaining_turns(text, audit) for text, (_, audit) in edits.items()}
            sizes = accumulate((len(turns[text]) for text in texts), initial=0)
            places = pa.array([place for text in texts for place, _ in turns[text]], pa.int32())
            columns = [
                pa.array([edits[text][0] for text in texts], pa.int64()),
                pa.array([edits[text][1] for text in texts], pa.string()),
                pa.ListArray.from_arrays(pa.array(sizes, pa.int32()), places),
                pa.array(["".join(role for _, role in turns[text]) for text in texts], pa.string()),
            ]
            yield pa.StructArray.from_arrays(columns, ["cost", "audit", "places", "roles"])

    return edits_of


def marked_turns(turns: DataFrame) -> DataFrame:
    """The turns with their ``place`` in the conversation, from 1, and first ``fault``: blank, duplicate or truncated."""
    in_order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    alike = Window.partitionBy("conv_id", "role", "text").orderBy("place")
    content = F.coalesce(F.rtrim("text", F.lit(BLANKS)), F.lit(""))
    fault = (
        F.when(content == "", "blank")
        .when(F.row_number().over(alike) > 1, "duplicate")
        .when(~F.right(content, F.lit(1)).isin(".", "!", "?"), "truncated")
    )
    return (
        turns.select("conv_id", "turn", "role", "text")
        .where("conv_id IS NOT NULL")
        .withColumn("place", F.row_number().over(in_order))
        .withColumn("fault", fault)
    )


def repairs_of(marked: DataFrame) -> DataFrame:
    """What is wrong with each conversation of ``marked_turns``, and its cheapest edits.

    Columns: ``conv_id``; ``gaps`` (numbers missing between the first and last turn); turns
    that are ``blank``, ``duplicate`` or ``truncated``; ``illegal`` (neighbours whose roles may
    not follow each other); ``cost`` and ``audit`` (initials) of the edits; and, of the turns
    that remain, their ``places`` (null for inserted ones) and ``roles`` (initials).
    """
    in_order = Window.partitionBy("conv_id").orderBy("place")
    initial = F.coalesce(F.left("role", F.lit(1)), F.lit(""))
    known = F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
    symbol = (
        F.when(F.col("fault").isin("blank", "duplicate"), "d").when(F.col("fault") == "truncated", F.upper(known)).otherwise(known)
    )
    follows = F.concat(F.lag(initial).over(in_order), initial)
    rows = marked.select(
        "conv_id",
        "turn",
        "place",
        symbol.alias("symbol"),
        (~F.lag("turn").over(in_order).eqNullSafe(F.col("turn")) & F.col("turn").isNotNull()).cast("long").alias("turns"),
        (~follows.isin("su", "ua", "au") & (F.col("place") > 1)).cast("long").alias("illegal"),
        *((F.col("fault").eqNullSafe(F.lit(name))).cast("long").alias(name) for name in FAULTS),
    )
    sums = [F.sum(name).alias(name) for name in ("turns", "illegal", *FAULTS)]
    chunks = rows.groupBy("conv_id", F.floor(F.col("place") / CHUNK).alias("chunk")).agg(
        F.expr("listagg(symbol, '') WITHIN GROUP (ORDER BY place)").alias("symbols"),
        F.min("turn").alias("first"),
        F.max("turn").alias("last"),
        *sums,
    )
    whole = chunks.groupBy("conv_id").agg(
        F.expr("listagg(symbols, '') WITHIN GROUP (ORDER BY chunk)").alias("symbols"),
        F.coalesce(F.max("last") - F.min("first") + 1 - F.sum("turns"), F.lit(0)).alias("gaps"),
        *sums[1:],
    )
    return whole.withColumn("edits", edit_finder()("symbols")).select("conv_id", "gaps", *FAULTS, "illegal", "edits.*")


def repaired_turns(marked: DataFrame, repairs: DataFrame) -> DataFrame:
    """The turns of the repaired conversations: ``conv_id``, ``place`` from 0, ``role`` and ``text``."""
    remaining = repairs.select(
        "conv_id", F.posexplode(F.arrays_zip("places", F.split("roles", "").alias("initials"))).alias("new_place", "turn")
    ).where("turn.initials != ''")
    remaining = remaining.select("conv_id", "new_place", F.col("turn.places").alias("place"), F.col("turn.initials").alias("initial"))
    named: Column = F.when(F.col("initial") == "u", ROLE_NAMES["u"]).otherwise(ROLE_NAMES["a"])
    role = F.when(F.left("role", F.lit(1)) == F.col("initial"), F.col("role")).otherwise(named)
    return remaining.join(marked.select("conv_id", "place", "role", "text"), ["conv_id", "place"], "left").select(
        "conv_id", F.col("new_place").alias("place"), role.alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """``conv_id`` and ``sha256`` of each conversation's lines ``role:text``; a conversation is never held whole."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, found = None, None
        for batch in batches:
            done: dict = {}
            for conversation, line in zip(batch["conv_id"].to_pylist(), batch["line"], strict=True):
                if found and conversation == current:
                    found.update(b"\n")
                else:
                    if found:
                        done[current] = found.hexdigest()
                    current, found = conversation, hashlib.sha256()
                found.update(line.as_py().encode())
            kind = batch["conv_id"].type
            yield pa.RecordBatch.from_arrays([pa.array(done, kind), pa.array(done.values(), pa.string())], ["conv_id", "sha256"])
        if found:
            yield pa.RecordBatch.from_arrays([pa.array([current], kind), pa.array([found.hexdigest()])], ["conv_id", "sha256"])

    lines = turns.select("conv_id", "place", F.concat_ws(":", "role", "text").alias("line"))
    ordered = lines.repartition("conv_id").sortWithinPartitions("conv_id", "place").select("conv_id", "line")
    return ordered.mapInArrow(digest, f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, sha256 string")


def repair_report(turns: DataFrame) -> DataFrame:
    """One row for each conversation of ``turns``: its faults, edits, and a digest of the repaired conversation."""
    marked = stored(marked_turns(turns), "marked-turns")
    repairs = stored(repairs_of(marked), "repairs")
    digests = conversation_digests(repaired_turns(marked, repairs))
    nothing = hashlib.sha256().hexdigest()
    return (
        repairs.drop("places", "roles")
        .join(digests, "conv_id", "left")
        .withColumn("repaired_sha256", F.coalesce("sha256", F.lit(nothing)))
        .drop("sha256")
    )
