"""Repair of damaged conversations at the least cost.

Turns are kept, given another role, deleted, or inserted without text, until the
roles read: an optional system turn, then user and assistant in turn. Blank and
repeated turns are always deleted. Of all repairs that cost least, the one whose
audit, the edits' initials in order, comes first in ASCII order is made.

A dynamic programme finds the costs from every turn and state to the end. The
edits on cheapest ways form a graph. Its nodes are ranked by their least audit
of length 1, then 2, 4 and so on: the rank of twice the length is the pair of the
node's own rank and that of the node its pointer leads to, and the pointers
double with it. Nodes of equal rank share one audit, which is read off once,
through the doubled pointers.

A conversation is cut into blocks of bounded length wherever it lies in the
order of all turns, so no task holds a whole one. Blocks are solved for every
state they may be entered in, and joined by passes over one short row per block.
Only an audit, a letter per turn, is a single value.

Defined cases: turns of equal number follow each other by role and text; turns
without a number come first. A null text or role is empty: such a text is blank,
such a role must change. Rows without a conversation id form one conversation.
Repeated rows are duplicates. A conversation without turns is repaired to none.
Other columns are ignored. Texts of any length only pass through Spark.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caredock.llm.tables import stored

BLOCK = 1024  # turns solved together
SPACES = " \t\n\x0b\x0c\r"
FINE, TRUNCATED, REMOVED = 0, 1, 2
# A turn is one letter: "A" + 4 * condition + role, roles being system, user, assistant, other.
ROLES = "sua"
END = 12
LEGAL = {(0, 1), (1, 2), (2, 1)}

# States: nothing yet, after the system turn, after a user turn, after an assistant turn.
NEVER = 1 << 40
AFTER_INSERT = np.array([2, 2, 3, 2])  # the one role that may come next, user or assistant
KEEP_TO = np.full((13, 4), -1)
for _condition in (FINE, TRUNCATED):
    KEEP_TO[4 * _condition + 0] = [1, -1, -1, -1]
    KEEP_TO[4 * _condition + 1] = [2, 2, -1, 2]
    KEEP_TO[4 * _condition + 2] = [-1, -1, 3, -1]
KEEP_TO[END] = [0, -1, -1, 0]
EXTRA = np.array([0] * 4 + [3] * 4 + [NEVER] * 4 + [0])  # for a turn that stays
REROLE = np.array([3] * 12 + [NEVER])
DELETE = np.array([4] * 12 + [NEVER])
EDITS = np.frombuffer(b" .DIKR", np.uint8)  # in ASCII order; the end of a conversation comes first


def costs(turns: np.ndarray, ahead: np.ndarray) -> np.ndarray:
    """Least cost from each place and state to the end: places + 1, conversations, 4.

    ``turns`` holds a row of letters for each conversation, aligned at its end; ``ahead`` the costs beyond it.
    """
    n, length = turns.shape
    cost = np.empty((length + 1, n, 4), np.int64)
    cost[length] = ahead
    for at in range(length - 1, -1, -1):
        after, turn = cost[at + 1], turns[:, at]
        direct = np.minimum(_keep(after, turn), np.minimum(_rerole(after, turn), DELETE[turn][:, None] + after))
        cost[at] = direct
        cost[at, :, 2] = np.minimum(direct[:, 2], direct[:, 3] + 3)
        cost[at, :, 3] = np.minimum(direct[:, 3], direct[:, 2] + 3)
        cost[at, :, :2] = np.minimum(direct[:, :2], cost[at, :, 2:3] + 3)
    return np.minimum(cost, NEVER)


def _keep(after: np.ndarray, turn: np.ndarray) -> np.ndarray:
    to = KEEP_TO[turn]
    return np.where(to < 0, NEVER, np.take_along_axis(after, np.maximum(to, 0), axis=-1) + EXTRA[turn][..., None])


def _rerole(after: np.ndarray, turn: np.ndarray) -> np.ndarray:
    return after[..., AFTER_INSERT] + (REROLE + EXTRA)[turn][..., None]


def least_audits(turns: np.ndarray, lengths: np.ndarray, ahead: np.ndarray) -> tuple[list[bytes], list[bytes], np.ndarray]:
    """The first of the cheapest audits from each of the four states, with the roles it gives, and the state it ends in."""
    n, length = turns.shape
    cost = costs(turns, ahead)
    here, after, turn = cost[:-1], cost[1:], turns.T
    keeps, deletes = _keep(after, turn) == here, DELETE[turn][..., None] + after == here
    inserts = here[..., AFTER_INSERT] + 3 == here
    # The least edit of each node, then the node it leads to. A node's edits all differ.
    last = (turn == END)[..., None]
    edit = np.select([last & keeps, deletes, inserts, keeps], [1, 2, 3, 4], 5)
    state = np.select([edit == 2, (edit == 1) | (edit == 4)], [np.arange(4), np.maximum(KEEP_TO[turn], 0)], AFTER_INSERT)
    place = np.arange(length)[:, None, None] + (edit != 3)
    step = ((place * n + np.arange(n)[None, :, None]) * 4 + state).ravel()
    exits = np.arange(length * n * 4, (length + 1) * n * 4)
    pointer = np.concatenate([step, exits])
    edit = np.concatenate([edit.ravel(), np.zeros(n * 4, int)])
    given = np.where(np.isin(edit, (3, 5)), np.where(pointer % 4 == 2, ord("u"), ord("a")), ord("-"))
    given[edit == 4] = ord("=")

    # Of equal audits, those that give other roles rank apart.
    rank, pointers, reached = edit * 4 + pointer % 4, [], 1
    while True:
        pointers.append(pointer)
        if reached > 2 * length + 2:
            break
        rank = np.unique(rank * (rank.max() + 1) + rank[pointer], return_inverse=True)[1]
        pointer, reached = pointer[pointer], 2 * reached

    entries = (((length - lengths) * n + np.arange(n))[:, None] * 4 + np.arange(4)).ravel()
    _, firsts, which = np.unique(rank[entries], return_index=True, return_inverse=True)
    path = entries[firsts][:, None]
    for jump in pointers[:-1]:
        path = np.concatenate([path, jump[path]], axis=1)
    sizes = (edit[path] > 0).sum(axis=1)
    audits = [bytes(a[:k]) for a, k in zip(EDITS[edit[path]], sizes)]
    roles = [bytes(r[:k]) for r, k in zip(given[path].astype(np.uint8), sizes)]
    return [audits[i] for i in which], [roles[i] for i in which], pointers[-1][entries] % 4


def _aligned(codes: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Blocks of like length together: their numbers, letters aligned at the end, and lengths."""
    lengths = np.array([len(c) for c in codes])
    order = np.argsort(lengths, kind="stable")
    at = 0
    while at < len(order):
        end = at + 1
        while end < len(order) and (end - at + 1) * lengths[order[end]] <= 1 << 15:
            end += 1
        some = order[at:end]
        longest = lengths[some[-1]]
        letters = "".join(codes[i].rjust(longest, "A") for i in some).encode()
        yield some, np.frombuffer(letters, np.uint8).reshape(len(some), longest) - 65, lengths[some]
        at = end


def _crossing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add what it costs to cross each block, from each state to each state."""
    for b in batches:
        out = np.zeros((b.num_rows, 16), np.int64)
        for some, turns, lengths in _aligned(b.column("codes").to_pylist()):
            for state in range(4):
                ahead = np.full((len(some), 4), NEVER)
                ahead[:, state] = 0
                out[some, state::4] = costs(turns, ahead)[turns.shape[1] - lengths, np.arange(len(some))]
        yield pa.RecordBatch.from_arrays([*b.columns, pa.array(list(out), pa.list_(pa.int64()))], [*b.schema.names, "crossing"])


def _paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add each block's audits, roles and last states, by the state it is entered in."""
    for b in batches:
        audits, roles, ends = ([None] * b.num_rows for _ in range(3))
        ahead = np.array(b.column("ahead").to_pylist(), np.int64).reshape(-1, 4)
        for some, turns, lengths in _aligned(b.column("codes").to_pylist()):
            edits, given, last = least_audits(turns, lengths, ahead[some])
            for k, i in enumerate(some):
                audits[i] = [a.decode() for a in edits[4 * k : 4 * k + 4]]
                roles[i] = [r.decode() for r in given[4 * k : 4 * k + 4]]
                ends[i] = last[4 * k : 4 * k + 4].tolist()
        columns = [pa.array(audits, pa.list_(pa.string())), pa.array(roles, pa.list_(pa.string())), pa.array(ends, pa.list_(pa.int32()))]
        yield pa.RecordBatch.from_arrays([*b.columns, *columns], [*b.schema.names, "audits", "given", "ends"])


def _pass(blocks: DataFrame, forward: bool, visit: Callable[[dict, object], tuple[dict, object]], schema: str) -> DataFrame:
    """Visit each conversation's blocks in order, handing a small value from one to the next."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, carried = object(), None
        for b in batches:
            out = []
            for row in b.to_pylist():
                if row["conv_id"] != conversation:
                    conversation, carried = row["conv_id"], None
                made, carried = visit(row, carried)
                out.append(made)
            yield from pa.Table.from_pylist(out, _arrow(schema)).to_batches()

    order = F.asc("start") if forward else F.desc("start")
    return blocks.repartition("conv_id").sortWithinPartitions("conv_id", order).mapInArrow(run, schema)


def _arrow(schema: str) -> pa.Schema:
    kinds = {"long": pa.int64(), "string": pa.string(), "array<long>": pa.list_(pa.int64()), "array<string>": pa.list_(pa.string())}
    return pa.schema([(name, kinds[kind]) for name, kind in (field.split(" ") for field in schema.split(", "))])


def _look_ahead(row: dict, ahead: list[int] | None) -> tuple[dict, list[int]]:
    ahead = ahead or [0, NEVER, NEVER, NEVER]
    crossing = row.pop("crossing")
    before = [min(crossing[4 * state + to] + ahead[to] for to in range(4)) for state in range(4)]
    return row | {"ahead": ahead, "cost": before[0]}, before


def _follow(row: dict, carried: tuple[int, int | None] | None) -> tuple[dict, tuple[int, int | None]]:
    state, previous = carried or (0, None)
    roles = [(ord(c) - 65) % 4 for c in row["codes"] if ord(c) - 65 != END]
    met = roles if previous is None else [previous, *roles]
    audit, given, cuts = row["audits"][state], row["given"][state], [0]
    cuts += [m.end() for m in re.finditer("I*[^I]", audit)]
    made = {k: row[k] for k in ("conv_id", "start", "cost")}
    made |= {"audit": audit.rstrip("."), "illegal": sum(pair not in LEGAL for pair in zip(met, met[1:]))}
    made["given"] = [given[a:b] for a, b in zip(cuts, cuts[1:])]
    return made, (row["ends"][state], met[-1] if met else None)


def _role(letter: Column) -> Column:
    return F.when(letter == "u", "user").otherwise("assistant")


def _same(a: DataFrame, b: DataFrame, names: list[str]) -> Column:
    return F.expr(" AND ".join(f"{x}.{n} <=> {y}.{n}" for n in names for x, y in [("a", "b")]))


def diagnose(turns: DataFrame) -> DataFrame:
    """``conv_id, turn, role, head, digest, condition, fault, copy``: one narrow row per turn, with its first fault."""
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    end = F.rtrim(text, F.lit(SPACES))
    fault = F.when(end == "", "blank").when(~F.substring(end, -1, 1).isin(".", "!", "?"), "truncated")
    alike = (
        turns.select("conv_id", "turn", role.alias("role"), F.substring(text, 1, 32).alias("head"), F.sha2(text, 256).alias("digest"), fault.alias("fault"))
        .groupBy("conv_id", "turn", "role", "head", "digest", "fault")
        .agg(F.count("*").alias("copies"))
    )
    when = F.struct(F.col("turn").isNotNull().alias("numbered"), "turn")
    first = alike.groupBy("conv_id", "role", "digest").agg(F.min(when).alias("first"))
    seen = alike.alias("a").join(first.alias("b"), _same(alike, first, ["conv_id", "role", "digest"])).select("a.*", (when != F.col("first")).alias("later"))
    each = seen.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    repeated = F.col("later") | (F.col("copy") > 1)
    first_fault = F.when(F.col("fault") == "blank", "blank").when(repeated, "duplicate").otherwise(F.col("fault"))
    return each.withColumn("fault", first_fault).drop("later", "copies")


def plan_repairs(turns: DataFrame, conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The diagnosed turns with the roles they are ``given``, and the blocks' audits."""
    initial = F.substring("role", 1, 1)
    role = F.coalesce(*[F.when(initial == r, k) for k, r in enumerate(ROLES)], F.lit(3))
    condition = F.when(F.col("fault").isin("blank", "duplicate"), REMOVED).when(F.col("fault") == "truncated", TRUNCATED).otherwise(FINE)
    rows = diagnose(turns).withColumn("code", F.char(65 + 4 * condition + role)).withColumn("ended", F.lit(False))
    ends = conversations.select("conv_id").distinct().select("conv_id", F.lit(chr(65 + END)).alias("code"), F.lit(True).alias("ended"))
    order = ["conv_id", "ended", "turn", "role", "head"]
    placed = stored(
        rows.unionByName(ends, allowMissingColumns=True)
        .repartitionByRange(*order)
        .sortWithinPartitions(*order, "digest", "copy")
        .withColumn("place", F.monotonically_increasing_id()),
        "placed-turns",
    )
    listed = F.array_sort(F.collect_list(F.struct("place", "code")))
    blocks = (
        placed.groupBy("conv_id", F.expr(f"place div {BLOCK}").alias("block"))
        .agg(F.min("place").alias("start"), F.array_join(F.transform(listed, lambda t: t["code"]), "").alias("codes"))
        .drop("block")
    )
    crossed = blocks.mapInArrow(_crossing, "conv_id long, start long, codes string, crossing array<long>")
    priced = _pass(crossed, False, _look_ahead, "conv_id long, start long, codes string, ahead array<long>, cost long")
    solved = priced.repartition("conv_id", "start").mapInArrow(
        _paths,
        "conv_id long, start long, codes string, ahead array<long>, cost long, audits array<string>, given array<string>, ends array<int>",
    )
    audits = stored(
        _pass(solved, True, _follow, "conv_id long, start long, cost long, audit string, illegal long, given array<string>"), "audits"
    )
    given = audits.select("start", F.posexplode("given").alias("k", "given")).select((F.col("start") + F.col("k")).alias("place"), "given")
    return placed.join(given, "place"), audits


def repaired_turns(turns: DataFrame, planned: DataFrame) -> DataFrame:
    """``conv_id, place, step, role, text``: the turns after repair; order them by place and step."""
    keys = ["conv_id", "turn", "role", "digest"]
    own = F.substring("given", -1, 1)
    changed = planned.where((own != "-") | (F.length("given") > 1))
    texts = (
        turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
        .withColumn("digest", F.sha2("text", 256))
        .groupBy(*keys)
        .agg(F.first("text").alias("text"))
    )
    # A turn that goes may still have turns inserted before it; only turns that stay need their text.
    joined = changed.alias("a").join(texts.alias("b"), _same(changed, texts, keys), "left").select("a.*", "b.text")
    letters = F.split(F.expr("substring(given, 1, length(given) - 1)"), "")
    inserted = F.transform(F.filter(letters, lambda c: c != ""), lambda c: F.struct(_role(c).alias("role"), F.lit("").alias("text")))
    stays = F.when(own != "-", F.struct(F.when(own == "=", F.col("role")).otherwise(_role(own)).alias("role"), F.col("text").alias("text")))
    made = joined.select("conv_id", "place", F.posexplode(F.array_compact(F.concat(inserted, F.array(stays)))).alias("step", "made"))
    return made.select("conv_id", "place", "step", "made.role", "made.text")


def digests(repaired: DataFrame) -> DataFrame:
    """``conv_id, repaired_sha256`` of each conversation's ``role:text`` lines, hashed as they stream by."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, digest = None, None

        def done() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([conversation], pa.int64()), pa.array([digest.hexdigest()])], ["conv_id", "repaired_sha256"])

        for b in batches:
            for conv_id, role, text in zip(*(b.column(c).to_pylist() for c in ("conv_id", "role", "text"))):
                if digest is None or conv_id != conversation:
                    if digest is not None:
                        yield done()
                    conversation, digest = conv_id, hashlib.sha256()
                else:
                    digest.update(b"\n")
                digest.update(f"{role}:{text}".encode())
        if digest is not None:
            yield done()

    ordered = repaired.repartition("conv_id").sortWithinPartitions("conv_id", "place", "step")
    return ordered.mapInArrow(run, "conv_id long, repaired_sha256 string")


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for each id in ``conversations``: its faults, the repair's cost and audit, and a digest of the repaired turns."""
    planned, audits = plan_repairs(turns, conversations)
    real = planned.where(~F.col("ended"))
    counted = real.groupBy("conv_id").agg(
        *[F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")],
        (F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")).alias("gaps"),
    )
    pieces = F.array_sort(F.collect_list(F.struct("start", "audit")))
    audited = audits.groupBy("conv_id").agg(
        F.sum("illegal").alias("illegal"), F.min_by("cost", "start").alias("cost"), F.array_join(F.transform(pieces, lambda p: p["audit"]), "").alias("audit")
    )
    parts = [counted, audited, digests(repaired_turns(turns, planned))]
    together = parts[0]
    for part in parts[1:]:
        together = together.unionByName(part, allowMissingColumns=True)
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return together.groupBy("conv_id").agg(
        *[F.coalesce(F.max(c), F.lit(0)).cast("long").alias(c) for c in counts],
        F.max("audit").alias("audit"),
        F.coalesce(F.max("repaired_sha256"), F.lit(hashlib.sha256().hexdigest())).alias("repaired_sha256"),
    )
