"""Repair the order of turns in conversations at the least cost.

A sound conversation is an optional system turn and then pairs of a user's and an
assistant's turn. Turns may be kept, given another role or deleted, and empty
turns may be inserted.

What the cheapest repair needs to know of a conversation is its signature: one
letter a turn, for its role and fault. Signatures that end alike share the nodes
of an automaton built from the end: a node is a suffix, and for each state of the
grammar it holds the cost to go and the edit to begin with. Sorted by their
reversed letters, signatures pass through the automaton in depth-first order, so
each node is worked out once and only the current path is kept.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagmart.llm.tables import store

SPACES = " \t\n\v\f\r"
CHANGE_ROLE, DELETE, INSERT, CUT_OFF = 3, 4, 3, 3
# Letters of a signature: a role's initial (o: other roles), in upper case if the
# text breaks off; x for a turn that must go.
GONE = "x"
# Grammar states: nothing yet, after the system turn, after a user's, after an
# assistant's. Which turn of an ordinary pair comes next, and the state after it.
NEXT = (("u", 2), ("u", 2), ("a", 3), ("u", 2))
ENDS = (True, False, False, True)
NEVER = 1 << 60


def _with_inserts(plain: list[tuple[int, str]]) -> list[tuple[int, str]]:
    """Best (cost, first edit) of each state if turns may be inserted first; two
    are the most that can help. Equal costs are decided by the edit's letter,
    which is another one for each edit."""
    best = plain
    for _ in range(2):
        best = [min(own, (INSERT + best[after][0], "I")) for own, (_, after) in zip(plain, NEXT)]
    return best


def _edits(letter: str, state: int) -> Iterator[tuple[int, str, int]]:
    """Cost, letter and next state of each edit of a turn."""
    yield DELETE, "D", state
    if letter == GONE:
        return
    role, extra = letter.lower(), CUT_OFF * letter.isupper()
    wanted, after = NEXT[state]
    if role == "s" and state == 0:
        yield extra, "K", 1
    if role == wanted:
        yield extra, "K", after
    else:
        yield CHANGE_ROLE + extra, "R", after


class Suffixes:
    """The automaton's nodes along one signature, from its end."""

    def __init__(self) -> None:
        self.letters = ""  # the signature, reversed
        self.costs = [array("q") for _ in ENDS]
        self.firsts = [bytearray() for _ in ENDS]
        self._add(_with_inserts([(0 if end else NEVER, "") for end in ENDS]))

    def _add(self, node: list[tuple[int, str]]) -> None:
        for state, (cost, first) in enumerate(node):
            self.costs[state].append(cost)
            self.firsts[state].append(ord(first or "."))

    def follow(self, letters: str) -> None:
        """Go back to where ``letters`` branch off, and add nodes for the rest."""
        shared = 0
        for old, new in zip(self.letters, letters):
            if old != new:
                break
            shared += 1
        for column in (*self.costs, *self.firsts):
            del column[shared + 1:]
        for letter in letters[shared:]:
            self._add(_with_inserts([min((cost + self.costs[after][-1], edit) for cost, edit, after in _edits(letter, state))
                                     for state in range(len(ENDS))]))
        self.letters = letters

    def repair(self) -> tuple[int, str, list[int], str]:
        """The cheapest repair of the whole signature: its cost and edits, and of
        each turn that results the number it had (0: inserted) and its role."""
        n = at = len(self.letters)
        state, edits, turns, roles = 0, [], [], []
        while (edit := chr(self.firsts[state][at])) != ".":
            edits.append(edit)
            if edit == "I":
                role, after = NEXT[state]
            else:
                after = next(after for _, same, after in _edits(self.letters[at - 1], state) if same == edit)
                role = "s" if after == 1 else NEXT[state][0]
                at -= 1
            if edit != "D":
                turns.append(0 if edit == "I" else n - at)
                roles.append(role)
            state = after
        return self.costs[0][-1], "".join(edits), turns, "".join(roles)


def audited(signatures: DataFrame) -> DataFrame:
    """The cheapest repair of each of some different signatures, reversed."""
    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = Suffixes()
        for batch in batches:
            found = []
            for letters in batch["reversed"].to_pylist():
                path.follow(letters)
                found.append(path.repair())
            yield pa.RecordBatch.from_arrays([batch["reversed"], *[
                pa.array([repair[k] for repair in found], kind)
                for k, kind in enumerate((pa.int64(), pa.string(), pa.list_(pa.int32()), pa.string()))]],
                ["reversed", "cost", "audit", "turns", "roles"])

    return signatures.repartitionByRange("reversed").sortWithinPartitions("reversed") \
        .mapInArrow(walk, "reversed string, cost long, audit string, turns array<int>, roles string")


def _signed(turns: DataFrame, conv_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """Turns in order (``at`` from 1) with ``fault`` and the role's initial."""
    rows = turns.select(F.col(conv_col).alias("conv"), F.col(turn_col).alias("turn"),
                        *[F.coalesce(c, F.lit(" ")).alias(name) for c, name in ((role_col, "role"), (text_col, "text"))])
    rows = rows.withColumn("same", F.sha2(F.concat_ws(":", F.char_length("role"), "role", "text"), 256)) \
        .withColumn("last", F.substring(F.rtrim("text", F.lit(SPACES)), -1, 1))
    seen = F.row_number().over(Window.partitionBy("conv", "same").orderBy(F.col("turn").asc_nulls_first())) > 1
    fault = F.when(F.col("last") == "", "blank").when(F.col("again"), "duplicate") \
        .when(~F.col("last").isin(".", "!", "?"), "truncated")
    at = F.row_number().over(Window.partitionBy("conv").orderBy(F.col("turn").asc_nulls_first(), "role", "same"))
    return rows.withColumn("again", seen).withColumn("at", at) \
        .select("conv", "turn", "role", "text", "at", fault.alias("fault"), F.substring("role", 1, 1).alias("initial"))


def repair_turns(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                 text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """Find what is wrong with each conversation, and repair it.

    The first table has one row per conversation: its id, ``gaps`` in the turn
    numbers, turns that are ``blank``, ``duplicate`` (role and text came before)
    or ``truncated`` (no closing mark at the end; each turn counts for its first
    fault only), ``illegal`` neighbours of roles, and the ``cost`` and ``audit`` of
    the cheapest repair: K keeps a turn, R changes its role, D deletes it, I
    inserts one. Blank and duplicate turns must go. Of equally cheap repairs the
    alphabetically first is taken. The second table has the repaired turns:
    id, ``position``, ``role`` and ``text``.

    Turns are taken by number, NULL first, then by role and text. A NULL role or
    text counts as one space, and turns without a conversation's id as one
    conversation. Other columns are not read.
    """
    signed = store(_signed(turns, conv_col, turn_col, role_col, text_col), "turns")
    role = F.when(F.col("initial").isin("s", "u", "a"), F.col("initial")).otherwise("o")
    letter = F.when(F.col("fault") == "truncated", F.upper(role)).when(F.col("fault").isNotNull(), GONE).otherwise(role)

    def faults(name: str) -> Column:
        return F.count_if(F.col("fault") == name).alias(name)

    def text_of(field: str) -> Column:
        return F.array_join(F.transform("letters", lambda x: x[field]), "")

    found = signed.groupBy("conv").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.size(F.collect_set("turn")), F.lit(0)).cast("long").alias("gaps"),
        faults("blank"), faults("duplicate"), faults("truncated"),
        F.array_sort(F.collect_list(F.struct("at", letter.alias("letter"), role.alias("role")))).alias("letters"))
    roles = F.col("roles")
    legal = sum([F.regexp_count(roles, F.lit(pair)) for pair in ("s(?=u)", "u(?=a)", "a(?=u)")], F.lit(0))
    found = store(found.withColumn("roles", text_of("role")).select(
        "conv", "gaps", "blank", "duplicate", "truncated", (F.length(roles) - 1 - legal).cast("long").alias("illegal"),
        F.reverse(text_of("letter")).alias("reversed")), "signatures")
    repairs = store(audited(found.select("reversed").distinct()), "audits")
    audits = store(found.join(repairs, "reversed").drop("reversed"), "conversations")

    result = audits.select("conv", "roles", F.posexplode("turns").alias("position", "at"))
    own = signed.select(F.col("conv").alias("of"), F.col("at").alias("number"), "role", "text", "initial")
    wanted = F.substring("roles", F.col("position") + 1, F.lit(1))
    repaired = result.join(own, F.col("conv").eqNullSafe(F.col("of")) & (F.col("at") == F.col("number")), "left").select(
        F.col("conv").alias(conv_col), "position",
        F.when(F.col("initial") == wanted, F.col("role")).when(wanted == "u", "user").otherwise("assistant").alias("role"),
        F.coalesce("text", F.lit("")).alias("text"))
    return audits.select(F.col("conv").alias(conv_col), "gaps", "blank", "duplicate", "truncated", "illegal", "cost",
                         "audit"), repaired


def digests(turns: DataFrame, conv_col: str = "conv_id") -> DataFrame:
    """SHA-256 of each conversation's lines ``role:text``, from a table of repaired
    turns. Lines are read one by one, so a long conversation takes no memory."""
    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, digest = None, None
        for batch in batches:
            done = []
            for id_, line in zip(batch["conv"].to_pylist(), batch["line"].to_pylist()):
                if digest is None or id_ != conv:
                    if digest:
                        done.append((conv, digest.hexdigest()))
                    conv, digest = id_, hashlib.sha256(line)
                else:
                    digest.update(b"\n" + line)
            yield rows(done, batch.schema.field("conv").type)
        if digest:
            yield rows([(conv, digest.hexdigest())], batch.schema.field("conv").type)

    def rows(found: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([c for c, _ in found], kind), pa.array([d for _, d in found], pa.string())],
                                          ["conv", "sha256"])

    lines = turns.select(F.col(conv_col).alias("conv"), "position", F.concat("role", F.lit(":"), "text").cast("binary").alias("line"))
    kind = lines.schema["conv"].dataType.simpleString()
    return lines.repartition("conv").sortWithinPartitions("conv", "position").select("conv", "line") \
        .mapInArrow(walk, f"conv {kind}, sha256 string").withColumnRenamed("conv", conv_col)
