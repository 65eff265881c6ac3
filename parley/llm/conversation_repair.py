"""Repairing the structure of conversations: an optional system turn, then user and assistant in turn.

Blank and repeated turns go; others may be kept, given another role or deleted,
and turns without text may be inserted.  The cheapest such edits are found for
blocks of turns at once and joined over each conversation, so that a very long
one is shared among tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parley.llm import edit_paths
from parley.llm.common import look_up, stored

#: Distinct turns that are edited together at most.
BLOCK_TURNS = 10_000

NOT_BLANK = r"[^\x20\x09-\x0D]"
FINISHED = r"[.!?][\x20\x09-\x0D]*\z"

PATH = "first int, last int, cost long, edits string"
AUDIT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def ordered_turns(turns: DataFrame) -> DataFrame:
    """The distinct turns of each conversation in order, with their faults.

    ``at`` numbers them: one conversation's turns follow each other in it, by
    turn (nulls first), then role and text.  ``copies`` counts equal rows.
    """
    rows = turns.groupBy("conv_id", "turn", "role", "text").agg(F.count("*").alias("copies"))
    said = F.sha2(F.concat_ws(":", F.length(F.col("conv_id").cast("string")), "conv_id", F.length("role"), "role", "text"), 256)
    rows = rows.withColumn("blank", ~F.col("text").rlike(NOT_BLANK)).withColumn("said", said)
    repeated = (rows.where("NOT blank").groupBy("said").agg(F.count("*").alias("n"), F.max(F.col("turn").isNull()).alias("untimed"), F.min("turn").alias("earliest"))
                .where("n > 1").drop("n"))
    rows = look_up(rows, stored(repeated, "repeated-turns"), "said", "turn")
    later = F.when(F.col("untimed"), F.col("turn").isNotNull()).otherwise(F.col("turn") > F.col("earliest"))
    order = ["conv_id", "turn", "role", "text"]
    ranged = (rows.withColumn("again", F.coalesce(later, F.lit(False))).select(*order, "copies", "blank", "again")
              .repartitionByRange(*order).sortWithinPartitions(*order))
    return stored(ranged.withColumn("at", F.monotonically_increasing_id()), "ordered-turns")


def edited_blocks(ordered: DataFrame) -> DataFrame:
    """Blocks of each conversation's turns, coded for editing, with the cheapest edits between all states before and after."""
    initial = F.substring("role", 1, 1)
    role = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    removed = F.translate(role, edit_paths.SOUND, edit_paths.REMOVED)
    gone = F.col("blank") | F.col("again")
    cut = ~gone & ~F.col("text").rlike(FINISHED)
    code = F.when(gone, removed).when(cut, F.translate(role, edit_paths.SOUND, edit_paths.TRUNCATED)).otherwise(role)
    coded = ordered.select("conv_id", "turn", "at", F.concat(code, F.repeat(removed, (F.col("copies") - 1).cast("int"))).alias("code"),
                           F.when(F.col("blank"), F.col("copies")).otherwise(0).alias("blank"),
                           F.when(F.col("blank"), 0).otherwise(F.col("copies") - 1 + F.col("again").cast("long")).alias("duplicate"),
                           cut.cast("long").alias("truncated"))
    blocks = coded.groupBy("conv_id", F.floor(F.col("at") / BLOCK_TURNS).alias("block")).agg(
        F.min("at").alias("first_at"), F.array_sort(F.collect_list(F.struct("at", "code"))).alias("turns"),
        F.sum("blank").alias("blank"), F.sum("duplicate").alias("duplicate"), F.sum("truncated").alias("truncated"),
        F.count_distinct("turn").alias("n_turns"), F.min("turn").alias("first_turn"), F.max("turn").alias("last_turn"))
    # Only a block's or partition's first conversation can have begun before it.
    begun = (F.col("first_at") % BLOCK_TURNS == 0) | (F.col("first_at") % (1 << 33) == 0)
    codes = F.array_join(F.col("turns.code"), "")
    blocks = blocks.withColumn("codes", codes).withColumn("begun", begun).drop("block")

    def edit(batches: Iterator) -> Iterator:
        import pyarrow as pa

        kind = pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32()), ("cost", pa.int64()), ("edits", pa.string())]))
        for batch in batches:
            found = []
            for codes, begun in zip(batch.column("codes").to_pylist(), batch.column("begun").to_pylist()):
                starts = range(4) if begun else [edit_paths.START]
                found.append([(first, last, cost, edits) for first in starts for last, (cost, edits) in edit_paths.cheapest_edits(codes, first).items()])
            names = ["first", "last", "cost", "edits"]
            yield batch.append_column("paths", pa.array([[dict(zip(names, path)) for path in paths] for paths in found], kind))

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in blocks.schema)
    return stored(blocks.mapInArrow(edit, f"{schema}, paths array<struct<{PATH.replace(' ', ':').replace(',:', ',')}>>"), "edited-blocks")


def joined_blocks(blocks: DataFrame) -> DataFrame:
    """One row for each conversation: its faults, the least cost, all edits, and which edits hold for each block."""
    told = ["first_at", "codes", "paths", "blank", "duplicate", "truncated", "n_turns", "first_turn", "last_turn"]
    by_conversation = blocks.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("first_at"))).alias("order"),
                                                    F.map_from_entries(F.collect_list(F.struct("first_at", F.struct(*told[1:])))).alias("told"))
    by_conversation = by_conversation.select("conv_id", F.transform("order", lambda x: F.struct(x["first_at"], F.col("told")[x["first_at"]].alias("told"))).alias("blocks"))

    def join(batches: Iterator) -> Iterator:
        import pyarrow as pa

        roles = str.maketrans(edit_paths.TRUNCATED + edit_paths.REMOVED, edit_paths.SOUND * 2)
        for batch in batches:
            rows = []
            for blocks in batch.column(1).to_pylist():
                parts = [block["told"] for block in blocks]
                cost, edits = edit_paths.joined_edits([{(p["first"], p["last"]): (p["cost"], p["edits"]) for p in part["paths"]} for part in parts])
                said = "".join(part["codes"] for part in parts).translate(roles)
                timed = [part for part in parts if part["n_turns"]]
                # A turn cut by a block's end counts once.
                distinct = sum(part["n_turns"] for part in timed) - sum(a["last_turn"] == b["first_turn"] for a, b in zip(timed, timed[1:]))
                position, chosen = 0, []
                for block, (state, piece) in zip(blocks, edits):
                    chosen.append({"first_at": block["first_at"], "state": state, "edits": piece, "position": position})
                    position += len(piece) - piece.count(edit_paths.DELETE)
                rows.append({
                    "gaps": timed[-1]["last_turn"] - timed[0]["first_turn"] + 1 - distinct if timed else 0,
                    **{name: sum(part[name] for part in parts) for name in ("blank", "duplicate", "truncated")},
                    "illegal": len(said) - 1 - sum(said.count(pair) for pair in ("su", "ua", "au")),
                    "cost": cost, "audit": "".join(piece for _, piece in edits), "blocks": chosen})
            kinds = [("first_at", pa.int64()), ("state", pa.int32()), ("edits", pa.string()), ("position", pa.int64())]
            schema = pa.schema([*[(name, pa.string() if name == "audit" else pa.int64()) for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")],
                                ("blocks", pa.list_(pa.struct(kinds)))])
            found = pa.RecordBatch.from_pylist(rows, schema)
            yield pa.RecordBatch.from_arrays([batch.column(0), *found.columns], ["conv_id", *schema.names])

    kind = blocks.schema["conv_id"].dataType.simpleString()
    return stored(by_conversation.mapInArrow(join, f"conv_id {kind}, {AUDIT}, blocks array<struct<first_at:long,state:int,edits:string,position:long>>"), "joined-blocks")


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Make each conversation an optional system turn and then pairs of user and assistant turns, at the least cost.

    ``turns`` has ``conv_id``, ``turn`` (a number), ``role`` and ``text``; a null
    role or text counts as one space.  Turns are taken by number, nulls first,
    then role and text.  A turn's first fault counts: ``blank``, ``duplicate``
    (role and text came earlier) or ``truncated`` (its last character is none of
    ``.!?``).  To keep a turn is free; another role costs 1, deleting 2,
    inserting 5, and leaving a truncated turn in 5 more.  Blank and duplicate
    turns are deleted.

    Returns the audits and the repaired turns.  An audit has the faults,
    missing turn numbers (``gaps``), neighbours with roles out of order
    (``illegal``), the ``cost``, and the edits' initials (Delete, Insert, Keep,
    Rerole), in ASCII order the first of the cheapest.  The repaired turns are
    ``conv_id``, ``position`` from 0, ``role`` and ``text``.
    """
    turns = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    ordered = ordered_turns(turns)
    blocks = edited_blocks(ordered)
    audits = joined_blocks(blocks)
    chosen = audits.select("conv_id", F.inline("blocks"))

    def survivors(batches: Iterator) -> Iterator:
        import pyarrow as pa

        for batch in batches:
            rows: dict[str, list] = {"number": [], "position": [], "at": [], "role": []}
            for number, (turns, state, edits, position) in enumerate(zip(*[batch.column(i).to_pylist() for i in range(1, 5)])):
                # Only the first of equal turns can survive.
                at = [turn["at"] for turn in turns for _ in turn["code"]]
                for turn, role in edit_paths.surviving_turns("".join(turn["code"] for turn in turns), state, edits):
                    for name, value in zip(rows, (number, position, None if turn is None else at[turn], role)):
                        rows[name].append(value)
                    position += 1
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows["number"], pa.int64())), pa.array(rows["position"], pa.int64()),
                                              pa.array(rows["at"], pa.int64()), pa.array(rows["role"], pa.string())], ["conv_id", "position", "at", "new_role"])

    kind = turns.schema["conv_id"].dataType.simpleString()
    left = (chosen.join(blocks.select("first_at", "turns"), "first_at").select("conv_id", "turns", "state", "edits", "position")
            .mapInArrow(survivors, f"conv_id {kind}, position long, at long, new_role string"))
    repaired = left.join(ordered.select("at", "role", "text"), "at", "left").select(
        "conv_id", "position", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return audits.drop("blocks"), repaired


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """The SHA-256 of each conversation's turns as lines ``role:text`` (``repaired_sha256``).

    A conversation is hashed from first to last turn, one at a time, so its
    task holds no more than a batch of turns.
    """
    def digest(batches: Iterator) -> Iterator:
        import hashlib

        import pyarrow as pa

        schema = None
        held = None  # conversation, digest so far
        for batch in batches:
            schema = schema or pa.schema([("conv_id", batch.schema.field(0).type), ("repaired_sha256", pa.string())])
            done = []
            for conversation, line in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if held and held[0] == conversation:
                    held[1].update(b"\n")
                else:
                    if held:
                        done.append((held[0], held[1].hexdigest()))
                    held = conversation, hashlib.sha256()
                held[1].update(line.encode())
            yield pa.RecordBatch.from_arrays([pa.array([x for x, _ in done], schema.field(0).type), pa.array([x for _, x in done], pa.string())], schema=schema)
        if held:
            yield pa.RecordBatch.from_arrays([pa.array([held[0]], schema.field(0).type), pa.array([held[1].hexdigest()])], schema=schema)

    kind = repaired.schema["conv_id"].dataType.simpleString()
    lines = repaired.repartition("conv_id").sortWithinPartitions("conv_id", "position").select("conv_id", F.concat_ws(":", "role", "text"))
    return lines.mapInArrow(digest, f"conv_id {kind}, repaired_sha256 string")
