"""Interleaving sources so that every prefix of the mix keeps their target weights."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fathom.operators.numbering import running_total
from fathom.sources.tables import table_path

#: Blocks placed before their slots are moved to the result, which keeps the list that grows short.
STRIDE = 500


def source_shares(df: DataFrame, source: str, size: str, power: float) -> DataFrame:
    """Target weight of each source: its total ``size`` to the given ``power``.

    1 keeps the sources' own shares, 0 gives all the same weight, values between lift small sources.
    """
    return df.groupBy(F.col(source).alias("source")).agg(F.pow(F.sum(F.greatest(size, F.lit(1))), F.lit(power)).alias("weight"))


def pfair_schedule(sources: DataFrame) -> DataFrame:
    """The slot of every block: source, block (0, 1 ... of the source), release, deadline and slot.

    ``sources`` has source, weight (over 0) and blocks, one row for each of any number of sources. Block k of
    a source with the share w of all weights is released at floor(k / w) and due at ceil((k + 1) / w). Each
    slot takes the released block with the earliest deadline. All deadlines are met, so while no source
    has run out, each is less than one block away from its exact share after any slot. Slots for which no
    block is released stay empty. The blocks are placed one after another in one task, which reads one
    row per source.
    """
    named = F.sort_array(F.collect_list(F.struct("weight", F.col("blocks").cast("long").alias("blocks"), "source")))
    one = sources.agg(named.alias("named"), F.sum("blocks").alias("total")).where("total > 0")
    # Added in sorted order, so that each run gets the same shares to the last bit.
    one = one.withColumn("whole", F.aggregate("named", F.lit(0.0), lambda whole, s: whole + s["weight"]))
    shares = F.transform("named", lambda s: F.struct((s["weight"] / F.col("whole")).alias("w"), s["blocks"].alias("blocks"), s["source"].alias("source")))
    one = one.select(shares.alias("all"), "total").withColumn("rates", F.transform("all", lambda s: s.dropFields("source")))

    def place(state: Column, _: Column) -> Column:
        def next_of(rate: Column, i: Column) -> Column:
            done = F.get(state["done"], i)
            start = F.greatest(F.floor(done / rate["w"]), state["at"])
            return F.when(done < rate["blocks"], F.struct(start.alias("slot"), F.ceil((done + 1) / rate["w"]).alias("due"), i.alias("i")))

        # Passing the choice through a one-element array computes it once.
        return F.transform(F.array(F.array_min(F.transform("rates", next_of))), lambda c: F.struct(
            (c["slot"] + 1).alias("at"),
            F.transform(state["done"], lambda d, i: F.when(i == c["i"], d + 1).otherwise(d)).alias("done"),
            F.concat(state["placed"], F.array(F.struct(c["i"].alias("i"), F.get(state["done"], c["i"]).alias("block"), c["slot"].alias("slot")))).alias("placed"),
        ))[0]

    none = F.array().cast("array<struct<i:int,block:bigint,slot:bigint>>")

    def stride(state: Column, first: Column) -> Column:
        start = F.struct(state["at"].alias("at"), state["done"].alias("done"), none.alias("placed"))
        steps = F.sequence(first, F.least(first + STRIDE, F.col("total")) - 1)
        return F.transform(F.array(F.aggregate(steps, start, place)), lambda s: F.struct(
            s["at"].alias("at"), s["done"].alias("done"), F.concat(state["strides"], F.array(s["placed"])).alias("strides")
        ))[0]

    start = F.struct(
        F.lit(0).cast("long").alias("at"),
        F.transform("rates", lambda _: F.lit(0).cast("long")).alias("done"),
        F.array().cast("array<array<struct<i:int,block:bigint,slot:bigint>>>").alias("strides"),
    )
    firsts = F.sequence(F.lit(0).cast("long"), F.col("total") - 1, F.lit(STRIDE).cast("long"))
    strides = one.select("all", F.explode(F.aggregate(firsts, start, stride, lambda s: s["strides"])).alias("placed"))
    own = F.get("all", F.col("i"))
    return strides.select("all", F.inline("placed")).select(
        own["source"].alias("source"),
        "block",
        F.floor(F.col("block") / own["w"]).alias("release"),
        F.ceil((F.col("block") + 1) / own["w"]).alias("deadline"),
        "slot",
    )


def mix_sources(df: DataFrame, weights: DataFrame, source: str, size: str, key: str, block_size: int, seed: int = 7) -> DataFrame:
    """``df`` with block (within its source), release, deadline and slot; ascending slots give the mix.

    Each source's rows, in a repeatable random order, are cut into blocks of ``block_size`` units of
    ``size``. Slots follow :func:`pfair_schedule`. All rows are kept: when a source runs
    out, its slots stay empty and the others keep their order. A row longer than a block starts in
    its first one. Columns of ``df`` named like the new ones are replaced. NULL sources form a source; NULL or 0 sizes count as 0. A source that ``weights`` doesn't
    name, or not with a weight over 0, is an error.
    """
    laid = running_total(df, source, [F.xxhash64(F.lit(seed), key), key], size, "__before")
    laid = laid.withColumn("__at", F.floor(F.col("__before") / block_size))
    blocks = laid.groupBy(F.col(source).alias("__source")).agg((F.max("__at") + 1).alias("blocks"))
    named = blocks.join(weights, F.col("__source").eqNullSafe(F.col("source")), "left")
    missing = F.raise_error(F.concat(F.lit("no weight over 0 for source "), F.coalesce(F.col("__source").cast("string"), F.lit("NULL"))))
    weight = F.when(F.col("weight") > 0, F.col("weight")).otherwise(missing.cast("double"))
    schedule = pfair_schedule(named.select(F.col("__source").alias("source"), weight.alias("weight"), "blocks"))
    slots = schedule.select(F.col("source").alias("__source"), F.col("block").alias("__block"), "release", "deadline", "slot")
    kept = [c for c in df.columns if c.lower() not in ("block", "release", "deadline", "slot")]
    mine = [F.col(f"`{c}`").alias(f"__own{n}") for n, c in enumerate(kept)]
    found = laid.select(*mine, F.col(source).alias("__of"), F.col("__at").alias("block")).join(
        slots, F.col("__of").eqNullSafe(F.col("__source")) & (F.col("block") == F.col("__block"))
    )
    return found.select(*[F.col(f"__own{n}").alias(c) for n, c in enumerate(kept)], "block", "release", "deadline", "slot")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix all documents by source, in blocks of about 64,000 bytes, small sources lifted by the square root."""
    documents = spark.read.parquet(table_path(data_dir, "documents")).select(
        "doc_id", "source", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("size")
    )
    return mix_sources(documents, source_shares(documents, "source", "size", 0.5), "source", "size", "doc_id", 64_000)
