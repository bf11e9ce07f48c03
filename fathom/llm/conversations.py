"""Repair of damaged conversations by weighted interval parsing.

A sound conversation is an optional system turn followed by pairs of a user's and an assistant's
turn. The grammar for it has one symbol (p, q) for whatever leads from role p to role q, and only rules
of the form (p, q) -> (p, r) (r, q), which is Chomsky normal form. A cell of a span of rows holds the
cheapest edits for each symbol; inserted turns are closed over before and after every row. Spans are
joined bottom-up by length, as in the CYK algorithm. Every split of a span gives the same cells with this
grammar, so one split per span is enough and long conversations are parsed piece by piece in parallel.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fathom.operators.numbering import number_rows
from fathom.sources.storage import new_run_dir, write_table

SPACES = " \t\n\x0b\x0c\r"
#: Costs of the edits. A truncated row that stays costs one more.
REROLE, DELETE, INSERT = 2, 3, 2
#: Rows of a conversation that are parsed in one piece.
PIECE_ROWS = 4096
START, SYSTEM, USER, ASSISTANT = range(4)
#: Which role may follow which, as (before, after).
TO_USER, TO_ASSISTANT = [(START, USER), (SYSTEM, USER), (ASSISTANT, USER)], [(USER, ASSISTANT)]
OWN = {"s": [(START, SYSTEM)], "u": TO_USER, "a": TO_ASSISTANT, "x": []}
#: Rows as letters: the role's initial (x: any other), in capitals if truncated, as a digit if it must go.
PLAIN = str.maketrans("SUAX1234", "suaxsuax")

Cells = dict[tuple[int, int], tuple[int, str]]


def _joined(left: Cells, right: Cells) -> Cells:
    """Cells of two neighbouring spans as one; equal costs go to the smaller edits."""
    found: Cells = {}
    for (p, r), (cost, edits) in left.items():
        for q in range(4):
            if (rest := right.get((r, q))) is not None:
                both = (cost + rest[0], edits + rest[1])
                if (p, q) not in found or both < found[p, q]:
                    found[p, q] = both
    return found


def _insertions() -> Cells:
    """What inserted turns alone can reach."""
    one: Cells = {(p, p): (0, "") for p in range(4)} | {move: (INSERT, "I") for move in TO_USER + TO_ASSISTANT}
    return _joined(one, one)


@lru_cache(maxsize=4096)
def short_cells(rows: str) -> Cells:
    """:func:`cells` of a short span; such spans recur in many conversations."""
    if len(rows) > 1:
        return _joined(short_cells(rows[: len(rows) // 2]), short_cells(rows[len(rows) // 2 :]))
    if not rows:
        return _insertions()
    edits: Cells = {(p, p): (DELETE, "D") for p in range(4)}
    if not rows.isdigit():
        late = int(rows.isupper())
        edits |= {move: (REROLE + late, "R") for move in TO_USER + TO_ASSISTANT}
        edits |= {move: (late, "K") for move in OWN[rows.lower()]}
    return _joined(_joined(_insertions(), edits), _insertions())


def _by_length(spans: list[Cells]) -> Cells:
    """Join neighbouring spans in pairs until one is left."""
    while len(spans) > 1:
        spans = [_joined(*spans[at : at + 2]) if at + 1 < len(spans) else spans[at] for at in range(0, len(spans), 2)]
    return spans[0] if spans else _insertions()


def cells(rows: str) -> Cells:
    """The cheapest edits (cost, initials) of a span of rows for each pair of roles before and after it."""
    return _by_length([short_cells(rows[at : at + 32]) for at in range(0, len(rows), 32)])


def _after(role: int, row: str, edit: str) -> int:
    """The role that the conversation has reached once ``edit`` is done."""
    if edit == "D":
        return role
    if edit == "K" and row.translate(PLAIN) == "s":
        return SYSTEM
    return ASSISTANT if role == USER else USER


def _whole(pieces: list[dict]) -> dict:
    """Join the pieces of one conversation, choose its cheapest sound form and cut the edits by piece."""
    total = _by_length([{(c["before"], c["after"]): (c["cost"], c["edits"]) for c in piece["cells"]} for piece in pieces])
    cost, audit = min(total[START, end] for end in (START, ASSISTANT) if (START, end) in total)
    parts, role, at = [], START, 0
    for piece in pieces:
        begin, first, row = at, role, 0
        last = piece is pieces[-1]
        while at < len(audit) and (last or row < len(piece["rows"])):
            role = _after(role, piece["rows"][row] if audit[at] != "I" else "", audit[at])
            row += audit[at] != "I"
            at += 1
        parts.append({"piece": piece["piece"], "role": first, "edits": audit[begin:at]})
    roles = "".join(piece["rows"] for piece in pieces).translate(PLAIN)
    dated = [piece for piece in pieces if piece["turns"]]
    shared = sum(a["last"] == b["first"] for a, b in zip(dated, dated[1:]))
    turns = sum(piece["turns"] for piece in dated) - shared
    return {
        "gaps": dated[-1]["last"] - dated[0]["first"] + 1 - turns if dated else 0,
        **{k: sum(piece[k] for piece in pieces) for k in ("blank", "duplicate", "truncated")},
        "illegal": len(roles) - 1 - sum(roles.count(pair) for pair in ("su", "ua", "au")),
        "cost": cost, "audit": audit, "parts": parts,
    }


def _key(name: str) -> Column:
    """NULL roles and texts count as one space."""
    return F.coalesce(name, F.lit(" "))


FOUND = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
PARTS = "parts array<struct<piece long, role int, edits string>>"
CELLS = "array<struct<before int, after int, cost long, edits string>>"


def repair_conversations(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Repair ``rows`` (conv_id, turn, role, text) and tell what was wrong.

    Rows stand in order of turn (NULLs first), then role, then text. A row is blank without a character other than
    white space, duplicate if its role and text stood earlier in the conversation, and truncated if it doesn't end
    in one of ``.!?``; the first of these counts. Blank and duplicate rows are deleted. Keeping a row is free, a
    new role costs 2, deletion 3, an inserted empty turn 2, and a truncated row that stays 1.

    The first table has one row per conversation: gaps (turn numbers missing between the first and the last), blank,
    duplicate, truncated, illegal (neighbours whose roles cannot follow each other), cost and audit, the initials of
    the cheapest edits (Keep, Rerole, Delete, Insert) in order, the smallest among equals. The second has the
    repaired turns: conv_id, piece, place (order by both), edit, role and text. NULL roles and texts count as one
    space. Rows with a NULL conv_id are one conversation. Other columns are ignored. Empty tables give empty tables.
    """
    spark = rows.sparkSession
    folder = new_run_dir(spark, "conversations")
    named = rows.select("conv_id", "turn", _key("role").alias("role"), _key("text").alias("text"))
    # Texts stay where they are: rows are ordered and compared by a prefix and 128 bits of hashes.
    text = F.col("text")
    named = named.withColumns({"start": F.left(text, F.lit(40)), "hash": F.xxhash64(text), "check": F.xxhash64(F.lit(1), text)})
    key = ["conv_id", "turn", "role", "start", "hash", "check"]
    end = F.right(F.rtrim(text, F.lit(SPACES)), F.lit(1))
    copies = named.groupBy(*key, end.alias("end")).agg(F.count("*").alias("copies"))
    numbered = write_table(number_rows(copies, key), f"{folder}/rows")
    firsts = numbered.groupBy("conv_id", "role", "hash", "check").agg(F.min("position").alias("position"))
    faults = numbered.join(firsts.select("position", F.lit(1).alias("first")), "position", "left")

    blank, new = F.col("end") == "", F.col("first").isNotNull()
    late = ~F.col("end").isin(".", "!", "?")
    initial = F.left("role", F.lit(1))
    which = F.when(initial == "s", 1).when(initial == "u", 2).when(initial == "a", 3).otherwise(4)
    alphabet = F.when(blank | ~new, "1234").when(late, "SUAX").otherwise("suax")
    letters = F.concat(F.substring(alphabet, which, F.lit(1)), F.repeat(which.cast("string"), (F.col("copies") - 1).cast("int")))
    lettered = faults.select(
        "conv_id", "turn", "position", letters.alias("rows"), F.floor(F.col("position") / PIECE_ROWS).alias("piece"),
        F.when(blank, F.col("copies")).otherwise(0).alias("blank"),
        F.when(~blank, F.col("copies") - new.cast("long")).otherwise(0).alias("duplicate"),
        (~blank & new & late).cast("long").alias("truncated"),
    )
    grouped = lettered.groupBy("conv_id", "piece").agg(
        F.array_sort(F.collect_list(F.struct("position", "rows"))).alias("groups"),
        F.min("turn").alias("first"), F.max("turn").alias("last"), F.size(F.collect_set("turn")).alias("turns"),
        *[F.sum(c).alias(c) for c in ("blank", "duplicate", "truncated")],
    )

    @F.pandas_udf(CELLS)
    def parse(rows: pd.Series) -> pd.Series:
        return rows.map(lambda r: [{"before": p, "after": q, "cost": c, "edits": e} for (p, q), (c, e) in cells(r).items()])

    joined = F.array_join(F.transform("groups", lambda g: g["rows"]), "")
    pieces = write_table(grouped.withColumn("rows", joined).withColumn("cells", parse("rows")), f"{folder}/pieces")

    @F.pandas_udf(f"{FOUND}, {PARTS}")
    def choose(pieces: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([_whole(list(p)) for p in pieces], columns=[*(c.split()[0] for c in FOUND.split(", ")), "parts"])

    parts = F.struct("piece", "rows", "cells", "first", "last", "turns", "blank", "duplicate", "truncated")
    ordered = pieces.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("piece", parts.alias("of")))).alias("all"))
    solved = ordered.select("conv_id", choose(F.transform("all", lambda p: p["of"])).alias("found"))
    solved = write_table(solved.select("conv_id", "found.*"), f"{folder}/audits")

    @F.pandas_udf("array<struct<place int, position long, edit string, new_role string>>")
    def follow(groups: pd.Series, role: pd.Series, edits: pd.Series) -> pd.Series:
        return pd.Series([_edited(*case) for case in zip(groups, role, edits, strict=True)])

    cut = solved.select(F.col("conv_id").alias("conv"), F.inline("parts")).withColumnRenamed("piece", "part")
    same = (F.col("piece") == F.col("part")) & F.col("conv_id").eqNullSafe(F.col("conv"))
    done = pieces.join(cut, same).select("conv_id", "piece", F.inline(follow("groups", "role", "edits")))

    def row_id(salt: int) -> Column:
        parts = [F.lit(salt), F.col("conv_id").isNull(), "conv_id", F.col("turn").isNull(), "turn", "role", "hash", "check"]
        return F.xxhash64(*parts)

    texts = named.select(row_id(0).alias("a"), row_id(1).alias("b"), "role", "text").dropDuplicates(["a", "b"])
    ids = numbered.select("position", row_id(0).alias("a"), row_id(1).alias("b"))
    old = done.join(ids, "position").join(texts, ["a", "b"])
    role = F.when(F.col("edit") == "K", F.col("role")).otherwise(F.col("new_role"))
    new = done.where("edit = 'I'").select("conv_id", "piece", "place", "edit", F.col("new_role").alias("role"), F.lit("").alias("text"))
    return solved.drop("parts"), old.select("conv_id", "piece", "place", "edit", role.alias("role"), "text").unionByName(new)


def _edited(groups: list[dict], role: int, edits: str) -> list[dict]:
    """The turns that are left of a piece, with the position of the row that each comes from."""
    rows = ((group["position"], letter) for group in groups for letter in group["rows"])
    found = []
    for place, edit in enumerate(edits):
        position, letter = (None, "") if edit == "I" else next(rows)
        role = _after(role, letter, edit)
        if edit != "D":
            new_role = "assistant" if role == ASSISTANT else "user"
            found.append({"place": place, "position": position, "edit": edit, "new_role": new_role})
    return found


def digest_turns(turns: DataFrame) -> DataFrame:
    """conv_id and sha256 of the ``role:text`` lines of each conversation that has turns.

    A hash covers a whole conversation in order, so its turns pass through one task, as a stream.
    """

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, hasher = None, None
        for batch in batches:
            done = []
            for conv, role, text in zip(batch["conv"], batch["role"], batch["text"], strict=True):
                if hasher is None or conv != current:
                    if hasher is not None:
                        done.append((current, hasher.hexdigest()))
                    current, hasher = conv, hashlib.sha256()
                else:
                    hasher.update(b"\n")
                hasher.update(f"{role}:{text}".encode("utf-8", "replace"))
            yield pd.DataFrame(done, columns=["conv", "sha256"], dtype=object)
        if hasher is not None:
            yield pd.DataFrame({"conv": [current], "sha256": [hasher.hexdigest()]}, dtype=object)

    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "piece", "place")
    found = ordered.select(F.col("conv_id").cast("string").alias("conv"), "role", "text").mapInPandas(hashed, "conv string, sha256 string")
    return found.select(F.col("conv").cast("long").alias("conv_id"), "sha256")
