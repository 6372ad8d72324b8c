"""Find what is wrong with conversations and repair their structure at the least cost.

A conversation may begin with a system message; then user and assistant take turns, and the
assistant has the last word.  Role initials tell who speaks.  Messages are taken by turn (null
first), those of one turn by role and text.  The first fault of a message counts: it is *blank*,
a *duplicate* of an earlier one, or *truncated* (it ends without ``.``, ``!`` or ``?``).

A repair keeps a message (free), gives it the role user or assistant (3), deletes it (4; blank
messages and duplicates must go) or inserts an empty one (3); a truncated message that stays
costs 3 more.  The initials of the edits in order, ``K R D I``, are the repair's audit; among
the cheapest repairs the one with the smallest audit is taken.

The repair is parsed with a weighted grammar in Chomsky normal form.  Its symbols ``(p, q)`` stand
for messages that lead from one state of the conversation to another, with the rules ``(p, q) ->
(p, r) (r, q)``; insertions are part of the symbols of single messages.  Every split of a span
yields the same repairs, so one split is enough, and cells are combined bottom-up from spans of 1,
2, 4, 8... messages.  Long conversations are parsed in blocks, by many tasks.
"""

from __future__ import annotations

import hashlib
from collections import deque
from collections.abc import Iterable, Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from textbayes.session import ensure_checkpoint_dir

REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
BLOCK_BITS = 10
# Messages that differ only after so many characters follow one another by their digests.
HEAD_CHARS = 32
SPACES = " \t\n\x0b\x0c\r"
SLICE = 256

# States: nothing yet, then the initial of the message before.  NEXT[state] tells which may follow.
STATES = ["", "s", "u", "a"]
NEXT = [{"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2}]
COMPLETE = (0, 3)
INITIALS = ["s", "u", "a", "other"]
SOUND, CUT_SHORT, MUST_GO = range(3)
NEVER = 1 << 40

Batches = Iterable[pa.RecordBatch]


def speaker(state: int) -> str:
    """Who speaks next in a message that may be given a role."""
    return "a" if state == 2 else "u"


def insertions(state: int) -> list[tuple[int, str, int]]:
    """Cost, audit and state after inserting nothing, one or two messages; more lead nowhere else."""
    found = [(0, "", state)]
    for _ in range(2):
        cost, audit, at = found[-1]
        found.append((cost + INSERT, audit + "I", NEXT[at][speaker(at)]))
    return found


def edits(initial: str, fault: int, state: int) -> Iterator[tuple[int, str, int]]:
    """What can be done with a message in a state: cost, audit and the state after it."""
    yield DELETE, "D", state
    if fault != MUST_GO:
        more = TRUNCATED if fault == CUT_SHORT else 0
        yield REROLE + more, "R", NEXT[state][speaker(state)]
        if initial in NEXT[state]:
            yield more, "K", NEXT[state][initial]


def single_messages() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Costs, ranks and audits of the cells (kind of message, state before, state after).

    A rank orders the audits of the cells with the same kind and state before.  They all end with
    the edit of a message, so none is the beginning of another.
    """
    costs, audits = np.full((12, 4, 4), NEVER), np.full((12, 4, 4), "", object)
    for kind, before in product(range(12), range(4)):
        best: dict[int, tuple[int, str]] = {}
        for cost, audit, at in insertions(before):
            for more, edit, after in edits(INITIALS[kind // 3], kind % 3, at):
                best[after] = min(best.get(after, (NEVER, "")), (cost + more, audit + edit))
        for after, (cost, audit) in best.items():
            costs[kind, before, after], audits[kind, before, after] = cost, audit
    return costs, (audits[..., None, :] < audits[..., None]).sum(-1), audits


COSTS, RANKS, AUDITS = single_messages()
MAY_FOLLOW = np.array([[INITIALS[a // 3] + INITIALS[b // 3] in ("su", "ua", "au") for b in range(12)] for a in range(12)])
EMPTY_COSTS = np.where(np.eye(4, dtype=bool), 0, NEVER)[None]
EMPTY_RANKS = np.zeros((1, 4, 4), np.int64)


class Chart:
    """Cells of spans of 1, 2, 4... items, for many runs of items side by side."""

    def __init__(self, costs: np.ndarray, ranks: np.ndarray, lengths: np.ndarray):
        self.levels = []  # the choices of a level, the places of its right halves, and how many there are below
        while len(lengths) and lengths.max() > 1:
            halves = (lengths + 1) // 2
            place = np.arange(halves.sum()) - np.repeat(np.cumsum(halves) - halves, halves)
            left = np.repeat(np.cumsum(lengths) - lengths, halves) + 2 * place
            right = np.where(2 * place + 1 < np.repeat(lengths, halves), left + 1, len(costs))
            size = len(costs)
            costs, ranks, split = self.combine(costs, ranks, left, right)
            self.levels.append((split, left, right, size))
            lengths = halves
        self.costs, self.ranks = costs, ranks

    @staticmethod
    def combine(costs: np.ndarray, ranks: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, ...]:
        """Cells of spans from those of their halves, and the state between the halves."""
        later = np.concatenate([costs, EMPTY_COSTS])[right]
        later_ranks = np.concatenate([ranks, EMPTY_RANKS])[right]
        sums = np.minimum(costs[left][:, :, :, None] + later[:, None], NEVER)  # span, before, between, after
        split = (sums * 4 + ranks[left][:, :, :, None]).argmin(2)
        order = 4 * np.take_along_axis(ranks[left], split, 2) + np.take_along_axis(later_ranks, split, 1)
        found = np.take_along_axis(sums, split[:, :, None], 2)[:, :, 0]
        order = np.where(found < NEVER, order, 16)
        return found, (order[..., None, :] < order[..., None]).sum(-1), split.astype(np.int8)

    def states(self, before: np.ndarray, after: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The states before and after every item, from those of every run."""
        for split, left, right, size in reversed(self.levels):
            between = split[np.arange(len(split)), before, after]
            starts, ends = np.zeros((2, size + 1), np.int64)
            starts[left], ends[left] = before, between
            starts[right], ends[right] = between, after
            before, after = starts[:size], ends[:size]
        return before, after


def runs(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """The items of all lists one after another, and how many each list has."""
    return lists.flatten().to_numpy(zero_copy_only=False), lists.value_lengths().to_numpy(zero_copy_only=False)


def block_cells(kinds: pa.Array) -> pa.Array:
    """The cell of a whole block, and its neighbours with roles that may not follow one another."""
    items, lengths = runs(kinds)
    chart = Chart(COSTS[items], RANKS[items], lengths)
    block = np.repeat(np.arange(len(lengths)), lengths)
    bad = ~MAY_FOLLOW[items[:-1], items[1:]] & (block[:-1] == block[1:])
    illegal = np.bincount(block[1:][bad], minlength=len(lengths))
    cells = [pa.FixedSizeListArray.from_arrays(pa.array(x.reshape(-1)), 16).cast(pa.list_(pa.int64())) for x in (chart.costs, chart.ranks)]
    return pa.StructArray.from_arrays([*cells, pa.array(illegal)], ["costs", "ranks", "illegal"])


def conversation_repair(blocks: pa.Array) -> pa.Array:
    """The cheapest repair of every conversation: its cost, and the states around each block."""
    flat, lengths = blocks.flatten(), blocks.value_lengths().to_numpy(zero_copy_only=False)
    costs, ranks = (runs(flat.field(name))[0].reshape(-1, 4, 4) for name in ("costs", "ranks"))
    chart = Chart(costs, ranks, lengths)
    closing = [next(x for x in insertions(state) if x[2] in COMPLETE) for state in range(4)]
    totals = chart.costs[:, 0] + [cost for cost, _, _ in closing]
    last = (totals * 4 + chart.ranks[:, 0]).argmin(1)
    before, after = chart.states(np.zeros(len(last), np.int64), last)
    ends = np.cumsum(lengths)
    inserted = np.full(len(flat), "", object)
    inserted[ends - 1] = np.array([audit for _, audit, _ in closing], object)[last]
    first, final = (flat.field(name).to_numpy(zero_copy_only=False) for name in ("first", "last"))
    run = np.repeat(np.arange(len(lengths)), lengths)
    bad = ~MAY_FOLLOW[final[:-1], first[1:]] & (run[:-1] == run[1:])
    illegal = np.bincount(run, flat.field("illegal").to_numpy(), len(lengths)) + np.bincount(run[1:][bad], minlength=len(lengths))
    found = pa.StructArray.from_arrays(
        [flat.field("at"), pa.array(before), pa.array(after), pa.array(inserted, pa.string())], ["at", "before", "after", "closing"]
    )
    found = pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), found)
    cost = totals[np.arange(len(last)), last]
    return pa.StructArray.from_arrays([pa.array(cost), pa.array(illegal.astype(np.int64)), found], ["cost", "illegal", "blocks"])


def block_audit(kinds: pa.Array, before: pa.Array, after: pa.Array) -> pa.Array:
    items, lengths = runs(kinds)
    chart = Chart(COSTS[items], RANKS[items], lengths)
    starts, ends = chart.states(before.to_numpy(), after.to_numpy())
    audits, stops = AUDITS[items, starts, ends], np.cumsum(lengths)
    return pa.array(["".join(audits[stop - length : stop]) for stop, length in zip(stops, lengths)], pa.string())


def messages_in_order(rows: DataFrame) -> DataFrame:
    """The rows with null roles and texts as empty ones, and the columns that give their order."""
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    rows = rows.select("conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"))
    digest = F.unhex(F.md5(F.concat_ws(":", F.length("role"), "role", "text")))
    return rows.withColumn("head", F.left("text", F.lit(HEAD_CHARS))).withColumn("digest", digest)


ORDER = ["turn", "role", "head", "digest"]


def message_kinds(messages: DataFrame) -> DataFrame:
    """``conv_id, turn, role, head, digest, at, fault, kind``: no texts, but ``at`` in their order."""
    bare = F.rtrim("text", F.lit(SPACES))
    initial = F.array_position(F.array(*map(F.lit, INITIALS[:3])), F.left("role", F.lit(1)))
    slim = messages.select(
        "conv_id",
        *ORDER,
        F.when(initial == 0, 3).otherwise(initial - 1).alias("initial"),
        (bare == "").alias("blank"),
        (~F.right(bare, F.lit(1)).isin(".", "!", "?")).alias("open"),
        F.monotonically_increasing_id().alias("copy"),  # so that equal rows can be dealt over tasks
    )
    width = int(slim.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    slim = slim.repartitionByRange(width, "conv_id", *ORDER, "copy").sortWithinPartitions("conv_id", *ORDER, "copy").drop("copy")
    slim = slim.withColumn("at", F.monotonically_increasing_id()).checkpoint()
    firsts = slim.groupBy("conv_id", "digest").agg(F.min("at").alias("at")).select("at", F.lit(True).alias("is_first"))
    fault = F.when(F.col("blank"), "blank").when(F.col("is_first").isNull(), "duplicate").when(F.col("open"), "truncated")
    slim = slim.join(firsts, "at", "left").withColumn("fault", fault)
    weight = F.when(F.col("fault") == "truncated", CUT_SHORT).when(F.col("fault").isNotNull(), MUST_GO).otherwise(SOUND)
    return slim.withColumn("kind", (F.col("initial") * 3 + weight).cast("long")).drop("initial", "blank", "open", "is_first")


def repair(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What is wrong with the conversations in ``rows (conv_id, turn, role, text)``, and their repair.

    The first table has one row per conversation: ``conv_id``, ``gaps`` (turns missing between the
    first and the last), ``blank``, ``duplicate``, ``truncated``, ``illegal`` (neighbours whose
    roles may not follow one another), the repair's ``cost`` and its ``audit``.  The second has the
    repaired messages, ``conv_id, role, text``, those of a conversation together and in order; one
    with nothing left has none.

    Null roles and texts count as empty, and an empty role as none of the three.  Rows without a
    ``conv_id`` are one conversation.  Rows that are repeated are duplicates.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    cell_of = F.arrow_udf(block_cells, "costs array<long>, ranks array<long>, illegal long")
    states = "array<struct<at: long, before: long, after: long, closing: string>>"
    repair_of = F.arrow_udf(conversation_repair, f"cost long, illegal long, blocks {states}")
    audit_of = F.arrow_udf(block_audit, "string")

    messages = messages_in_order(rows)
    kinds = message_kinds(messages).checkpoint()
    listed = F.array_sort(F.collect_list(F.struct("at", "kind")))
    blocks = kinds.groupBy("conv_id", F.shiftright("at", BLOCK_BITS)).agg(
        F.min("at").alias("at"),
        F.min(F.struct("at", *ORDER)).alias("start"),
        listed["kind"].alias("kinds"),
        *(F.count_if(F.col("fault") == fault).alias(fault) for fault in ("blank", "duplicate", "truncated")),
    ).drop(f"shiftright(at, {BLOCK_BITS})").checkpoint()
    cells = blocks.select("*", cell_of("kinds").alias("cell"))
    ends = [F.col("kinds")[0].alias("first"), F.element_at("kinds", -1).alias("last")]
    found = cells.groupBy("conv_id").agg(
        *(F.sum(fault).alias(fault) for fault in ("blank", "duplicate", "truncated")),
        F.array_sort(F.collect_list(F.struct("at", "cell.*", *ends))).alias("blocks"),
    )
    found = found.select("conv_id", "blank", "duplicate", "truncated", repair_of("blocks").alias("found")).checkpoint()
    around = found.select(F.inline("found.blocks"))
    edited = blocks.join(around, "at").select("conv_id", "at", "start", F.concat(audit_of("kinds", "before", "after"), "closing").alias("audit")).checkpoint()

    turns = kinds.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps")
    )
    audits = edited.groupBy("conv_id").agg(F.array_join(F.array_sort(F.collect_list(F.struct("at", "audit")))["audit"], "").alias("audit"))
    faults = found.select("conv_id", "blank", "duplicate", "truncated", "found.illegal", "found.cost")
    parts = turns.unionByName(audits, True).unionByName(faults, True)  # unlike joins, groups hold null ids
    names = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]
    return parts.groupBy("conv_id").agg(*(F.max(name).alias(name) for name in names)), apply_audits(messages, edited)


def apply_audits(messages: DataFrame, edited: DataFrame) -> DataFrame:
    """The repaired messages.  Audits of blocks are sorted in before the messages they are about."""
    audits = edited.select("conv_id", "start.*", "audit")
    rows = messages.withColumn("at", F.lit(None).cast("long")).unionByName(audits, True)
    rows = rows.repartition("conv_id").sortWithinPartitions("conv_id", *ORDER, F.asc_nulls_last("at"))
    id_field = messages.schema["conv_id"]
    schema = StructType([StructField("conv_id", id_field.dataType), StructField("role", StringType()), StructField("text", StringType())])
    return rows.select("conv_id", "audit", "role", "text").mapInArrow(edit_messages, schema)


def edit_messages(batches: Batches) -> Iterator[pa.RecordBatch]:
    names = {"u": "user", "a": "assistant"}
    current, state, todo = object(), 0, deque()
    for batch in batches:
        for offset in range(0, len(batch), SLICE):
            part = batch.slice(offset, SLICE)
            ids, roles, texts = [], [], []

            def write(role: str, text: str) -> int:
                ids.append(conv_id)
                roles.append(role)
                texts.append(text)
                return NEXT[state][role[0]]

            for conv_id, audit, role, text in zip(*(column.to_pylist() for column in part.columns)):
                if conv_id != current:
                    current, state = conv_id, 0
                    todo.clear()
                if audit is not None:
                    todo.extend(audit)
                else:
                    edit = todo.popleft()
                    if edit != "D":
                        state = write(role if edit == "K" else names[speaker(state)], text)
                while todo and todo[0] == "I":
                    todo.popleft()
                    state = write(names[speaker(state)], "")
            yield pa.RecordBatch.from_arrays([pa.array(ids, part.schema.field(0).type), pa.array(roles, pa.string()), pa.array(texts, pa.string())], ["conv_id", "role", "text"])


def text_digests(messages: DataFrame) -> DataFrame:
    """``conv_id, sha256`` of the lines ``role:text`` of every conversation, joined by line ends.

    The rows of a conversation must be together and in order, as ``repair`` gives them.  They are
    read one by one, so that a conversation may have any length.
    """

    def digests(batches: Batches) -> Iterator[pa.RecordBatch]:
        current, digest, kind = None, None, None

        def result() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([current], kind), pa.array([digest.hexdigest()])], ["conv_id", "sha256"])

        for batch in batches:
            kind = batch.schema.field(0).type
            for offset in range(0, len(batch), SLICE):
                for conv_id, role, text in zip(*(column.to_pylist() for column in batch.slice(offset, SLICE).columns)):
                    if digest is None or conv_id != current:
                        if digest is not None:
                            yield result()
                        current, digest = conv_id, hashlib.sha256()
                    else:
                        digest.update(b"\n")
                    digest.update(f"{role}:{text}".encode())
        if digest is not None:
            yield result()

    schema = StructType([messages.schema["conv_id"], StructField("sha256", StringType())])
    return messages.mapInArrow(digests, schema)
