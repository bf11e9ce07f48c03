"""From raw documents to packed training sequences, stage by stage.

Each stage is a function of (spark, docs, data_dir) over all documents that the one before it kept. All but
the last return the columns of ``documents``. :func:`run` writes each result as Parquet and reads it
back, so a lost executor costs one stage's tasks at most.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fathom.llm.language_id import PLAIN_BITS, UNKNOWN, identify_languages, learn_languages
from fathom.llm.mixing import mix_sources, source_shares
from fathom.llm.near_duplicates import near_duplicate_groups
from fathom.llm.packing import pack_documents
from fathom.llm.secret_scan import redact, scan_secrets
from fathom.sources.storage import new_run_dir, write_table
from fathom.sources.tables import table_path


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without a letter and those that no learned language explains better than chance.

    Missing ``lang`` labels are filled with the prediction. Without any label there is nothing to learn
    from, and all documents with a letter stay as they are.
    """
    model = learn_languages(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = identify_languages(docs, model).where((F.col("lang_pred") != UNKNOWN) & (F.col("lang_bits") < PLAIN_BITS))
    return found.withColumn("lang", F.coalesce("lang", "lang_pred")).select(*docs.columns)


def _name() -> Column:
    """A row's id and text in short, never NULL: rows with an id sort first, and only exact copies are equal."""
    text = F.coalesce("text", F.lit(""))
    return F.struct(
        F.col("doc_id").isNull().alias("no_id"), F.coalesce("doc_id", F.lit(0)).alias("id"),
        F.xxhash64(text).alias("hash"), F.crc32(text.cast("binary")).alias("check"),
    )


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row of each group of near duplicates: that with the smallest id, or any if none has an id.

    Ids may be missing or repeated; the choice is the same in every run.
    """
    named = docs.withColumn("__name", _name())
    groups = near_duplicate_groups(named.select(F.col("__name").alias("doc_id"), "text"))
    kept = groups.where(F.col("doc_id") == F.col("component_id")).select(F.col("doc_id").alias("__name"))
    copies = Window.partitionBy("__name").orderBy("lang", "source", "n_chars")
    found = named.join(kept.hint("shuffle_hash"), "__name", "left_semi").withColumn("__copy", F.row_number().over(copies))
    return found.where("__copy = 1").select(*docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace credentials in the texts by their kind."""
    return redact(scan_secrets(docs)).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def in_mix_order(docs: DataFrame) -> DataFrame:
    """Sort the documents so that every prefix holds the sources by the square roots of their sizes.

    The order depends on the rows alone, not on how they are stored. Ids may be missing or repeated.
    """
    named = docs.withColumn("__name", F.xxhash64("doc_id", "text"))
    sizes = named.groupBy("source", "__name").agg(F.sum(F.octet_length("text")).alias("size"))
    mixed = mix_sources(sizes, source_shares(sizes, "source", "size", 0.5), "source", "size", "__name", 64_000)
    slots = mixed.select(F.col("source").alias("__source"), F.col("__name").alias("__mixed"), F.col("slot").alias("__slot"))
    same = (F.col("__name") == F.col("__mixed")) & F.col("source").eqNullSafe(F.col("__source"))
    ranges = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = named.join(slots.hint("shuffle_hash"), same).repartitionByRange(ranges, "__slot", "__name")
    return placed.sortWithinPartitions("__slot", "__name").select(*docs.columns)


def mix_by_source(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Store the documents in mix order, so that the table's files by name are a ready mix."""
    return in_mix_order(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode the documents and pack them into sequences of 2048 tokens; ascending sequence ids keep the mix.

    Tables are not read in the order in which they were written, so the mix order is restored first.
    """
    return pack_documents(in_mix_order(docs), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=1)


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicate removal", keep_one_of_each_group),
    ("secret redaction", redact_secrets),
    ("source mixing", mix_by_source),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents below ``data_dir`` and return the packed pieces."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    folder = new_run_dir(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES):
        docs = write_table(stage(spark, docs, data_dir), f"{folder}/{number}")
    return docs
