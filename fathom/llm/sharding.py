"""Sharding along a Hilbert curve through several metadata columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fathom.operators.numbering import number_rows
from fathom.sources.tables import table_path


def hilbert_index(cells: Column, dims: int, bits: int) -> Column:
    """Place on the Hilbert curve of the cell whose ``dims`` coordinates (each below 2^bits) are in the
    array ``cells``. Cells that follow one another on the curve touch, so a run of the curve is
    compact in every dimension. NULL gives NULL.
    """

    def flip(x: Column, q: Column, i: Column) -> Column:
        """Invert or swap the low bits of coordinates 0 and i, as coordinate i has bit q or not."""
        low, first, own = q - 1, F.get(x, F.lit(0)), F.get(x, i)
        swap = first.bitwiseXOR(own).bitwiseAND(low)
        has = own.bitwiseAND(q) != 0
        return F.transform(
            x,
            lambda v, j: F.when(j == 0, v.bitwiseXOR(F.when(has, low).otherwise(swap)))
            .when((j == i) & ~has, v.bitwiseXOR(swap))
            .otherwise(v),
        )

    high_bits = F.array(*[F.lit(1 << b) for b in range(bits - 1, 0, -1)]).cast("array<int>")
    axes = F.sequence(F.lit(0), F.lit(dims - 1))
    turned = F.aggregate(high_bits, cells.cast("array<int>"), lambda x, q: F.aggregate(axes, x, lambda y, i: flip(y, q, i)))

    def gray(x: Column) -> Column:
        """Each coordinate XOR all before it."""
        return F.transform(x, lambda _, i: F.aggregate(F.slice(x, 1, i + 1), F.lit(0), lambda a, v: a.bitwiseXOR(v)))

    def settle(x: Column) -> Column:
        last = F.get(x, F.lit(dims - 1))
        fix = F.aggregate(high_bits, F.lit(0), lambda t, q: F.when(last.bitwiseAND(q) != 0, t.bitwiseXOR(q - 1)).otherwise(t))
        return F.transform(x, lambda v: v.bitwiseXOR(fix))

    def interleave(x: Column) -> Column:
        every_bit = F.array(*[F.lit(1 << b) for b in range(bits - 1, -1, -1)]).cast("array<int>")
        return F.aggregate(
            every_bit,
            F.lit(0).cast("long"),
            lambda h, q: F.aggregate(x, h, lambda g, v: g * 2 + F.when(v.bitwiseAND(q) != 0, 1).otherwise(0)),
        )

    # Each step reads the array several times; passing it through a one-element array computes it once.
    result = F.array(turned)
    for step in (gray, settle, interleave):
        result = F.transform(result, step)
    return F.get(result, F.lit(0))


def _with_cells(df: DataFrame, dims: list[str], bits: int) -> DataFrame:
    """Add for each dimension its cell: equal shares of the rows in value order, NULLs first.

    A column of metadata has few values beside the rows, so the order is taken over distinct values.
    """
    for n, dim in enumerate(dims):
        counts = df.groupBy(F.col(dim).alias("__value")).agg(F.count("*").alias("__rows"))
        order = Window.orderBy(F.col("__value").asc_nulls_first())
        before = F.sum("__rows").over(order) - F.col("__rows")
        cell = F.floor(before * (1 << bits) / F.sum("__rows").over(Window.partitionBy())).cast("int")
        cells = counts.select("__value", cell.alias(f"__cell{n}"))
        df = df.join(cells, F.col(dim).eqNullSafe(F.col("__value"))).drop("__value")
    return df


def shard_by_curve(df: DataFrame, dims: list[str], key: list[str], shards: int, bits: int = 4) -> DataFrame:
    """``df`` with shard (0 to ``shards`` - 1) and slot (0, 1, 2 ... in its shard).

    Rows are ordered along the Hilbert curve through the metadata columns ``dims`` and cut into runs
    whose lengths differ by one at most. Each shard then spans a narrow range of every dimension, so
    readers that filter on any of them skip most shards. ``key`` makes the order total. NULL metadata
    comes first; any number of equal rows is split as needed; an empty table stays empty.
    """
    cells = [f"__cell{n}" for n in range(len(dims))]
    curved = _with_cells(df, dims, bits).withColumn("__curve", hilbert_index(F.array(*cells), len(dims), bits)).drop(*cells)
    placed = number_rows(curved, ["__curve", *key], "__position")
    total = placed.agg(F.count("*").alias("__total"))
    exact = placed.join(F.broadcast(total)).withColumn(  # one row
        "shard", F.expr(f"(__position * {shards}) div __total").cast("int")
    )
    start = F.expr(f"(shard * __total + {shards - 1}) div {shards}")
    return exact.withColumn("slot", F.col("__position") - start).drop("__curve", "__position", "__total")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Put all documents into 40 shards of equal row counts, close in language, source and size."""
    text = F.coalesce("text", F.lit(""))
    documents = spark.read.parquet(table_path(data_dir, "documents")).select(
        "doc_id",
        "lang",
        "source",
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.floor(F.log2(F.octet_length(text) + 1) * 2).cast("int").alias("scale"),
    )
    placed = shard_by_curve(documents, ["lang", "source", "scale"], ["text_crc32", "doc_id"], shards=40)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
