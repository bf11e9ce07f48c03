"""Structured Streaming jobs: word count over arriving dump lines, a de-duplicating
ingest of postings, hourly counts of new questions per language, and the questions that
are still without an answer.

Exactly-once results across stops and restarts come from two standard mechanisms:

* file sinks (``writeStream.format("parquet")``) commit each micro-batch in a
  metadata log under the sink, so a replayed batch never adds files twice;
* stateful aggregates run in ``update`` mode and every micro-batch appends the
  *running totals* of the keys it touched, tagged with its batch id. Totals only
  grow, so the current value of a key is its largest total, and a batch replayed
  after a failure writes the same rows again without changing any result.

Progress (source offsets and operator state) lives in the checkpoint folder; a
restart with the same checkpoint continues where the last committed batch ended.
The jobs that take ``run_dir`` continue there when they are called again.
De-duplication keeps every seen id in the state store, because a repeat may arrive
arbitrarily late. State lives in RocksDB, on disk beyond memory, unless the session
names another provider.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from fathom.operators import text
from fathom.operators.threads import language_index, language_name
from fathom.plans.languages import LANGUAGES
from fathom.sources import postings as src
from fathom.sources.storage import new_run_dir
from fathom.sources.tables import SCHEMAS

DUMP_STOP_WORDS = ["the"]


def _arriving(source_dir: str, name: str) -> str:
    """The pattern of a table's files, ``<name>.parquet`` or ``<name>-*.parquet``. Each may be a folder of files."""
    return f"{source_dir.rstrip('/')}/{name}{{,-*}}.parquet"


def stream_table(spark: SparkSession, source_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming read of the Parquet files of table ``name`` arriving in ``source_dir``
    (files or folders ``<name>.parquet`` or ``<name>-*.parquet``), in file order."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(_arriving(source_dir, name))


STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
UNLOAD_CONF = "spark.sql.streaming.stateStore.unloadOnCommit"


def _start(spark: SparkSession, writer: DataStreamWriter, checkpoint_dir: str, available_now: bool) -> StreamingQuery:
    """Start a query with its state in RocksDB, unless the session itself names another provider.

    Every loaded partition of the state keeps some files open. A query that ends with the available input closes
    each partition after its task, unless the session says otherwise; else many partitions exceed the
    executors' limit of open files. A query that goes on keeps them loaded for its next batch.

    A query copies the session's settings when it starts, so the session's own are put back. A
    checkpoint keeps the provider that it was made with."""
    writer = writer.option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    own = {name: spark.conf.get(name, None) for name in (STATE_STORE_CONF, UNLOAD_CONF)}
    wanted = {}
    if not own[STATE_STORE_CONF] or own[STATE_STORE_CONF].endswith("HDFSBackedStateStoreProvider"):
        wanted[STATE_STORE_CONF] = ROCKSDB_PROVIDER
    if available_now and own[UNLOAD_CONF] is None:
        wanted[UNLOAD_CONF] = "true"
    try:
        for name, value in wanted.items():
            spark.conf.set(name, value)
        return writer.start()
    finally:
        for name in wanted:
            spark.conf.set(name, own[name]) if own[name] else spark.conf.unset(name)


def _append_batch(sink_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(sink_dir)

    return write


def _run(query: StreamingQuery, timeout: float | None) -> StreamingQuery:
    query.awaitTermination(timeout)
    if query.exception() is not None:
        raise query.exception()
    return query


# --- word count --------------------------------------------------------------


def start_word_count(
    spark: SparkSession,
    source_dir: str,
    sink_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    partitions: int | None = None,
) -> StreamingQuery:
    """Count words of arriving dump lines (split on spaces, trimmed, lower-cased,
    'the' dropped); each batch appends the updated running counts to ``sink_dir``.

    ``partitions`` spreads each micro-batch's lines over that many tasks before
    tokenising; use it when batches consist of a few large files."""
    lines = stream_table(spark, source_dir, "page_lines", max_files_per_trigger)
    if partitions:
        lines = lines.repartition(partitions)
    counts = text.words(lines, "line", " ", DUMP_STOP_WORDS).groupBy("word").agg(F.count(F.lit(1)).alias("count"))
    writer = counts.writeStream.outputMode("update").foreachBatch(_append_batch(sink_dir))
    return _start(spark, writer, checkpoint_dir, available_now)


def read_word_counts(spark: SparkSession, sink_dir: str) -> DataFrame:
    """The current count of every word from the appended running totals."""
    return spark.read.parquet(sink_dir).groupBy("word").agg(F.max("count").cast("bigint").alias("count"))


def word_count_stream(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Run the streaming word count over ``page_lines`` until the available input is
    consumed and return the final counts. A ``run_dir`` used before is continued."""
    run = run_dir or new_run_dir(spark, "word_count_stream")
    # The dump is one file here: spread its lines over the cores unless the source
    # already holds at least as many files.
    stored = spark.read.schema(SCHEMAS["page_lines"]).option("recursiveFileLookup", True).parquet(data_dir).inputFiles()
    files = [path for path in stored if re.search(r"/page_lines(-[^/]*)?\.parquet(/|$)", path)]
    cores = spark.sparkContext.defaultParallelism
    spread_to = cores if len(files) < cores else None
    _run(start_word_count(spark, data_dir, f"{run}/counts", f"{run}/checkpoint", partitions=spread_to), None)
    return read_word_counts(spark, f"{run}/counts")


# --- postings ingest with de-duplication ------------------------------------


def _postings_dedupe(
    spark: SparkSession,
    source_dir: str,
    clean_dir: str,
    quarantine_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> Iterator[StreamingQuery]:
    """The queries of ``start_postings_dedupe``, each started when it is asked for."""
    raw = stream_table(spark, source_dir, "postings", max_files_per_trigger)
    valid = raw.where(src.is_question() | src.is_answer()).dropDuplicates(["id"]).select(*src.POSTING_COLUMNS)
    rejected = raw.where(~(src.is_question() | src.is_answer())).select(
        *src.POSTING_COLUMNS, src.reject_reason().alias("reject_reason")
    )
    for name, frame, path in (("clean", valid, clean_dir), ("quarantine", rejected, quarantine_dir)):
        writer = frame.writeStream.format("parquet").outputMode("append").option("path", path)
        yield _start(spark, writer, f"{checkpoint_dir}/{name}", available_now)


def start_postings_dedupe(
    spark: SparkSession,
    source_dir: str,
    clean_dir: str,
    quarantine_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> list[StreamingQuery]:
    """Two queries over one source: valid postings de-duplicated by ``id`` into the
    clean table, and rejected rows with their reason into the quarantine."""
    return list(_postings_dedupe(spark, source_dir, clean_dir, quarantine_dir, checkpoint_dir, available_now, max_files_per_trigger))


def postings_dedupe_stream(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Stream the postings into a clean table keyed by id (and a quarantine) and return the clean
    table once the available input is consumed. A ``run_dir`` used before is continued."""
    run = run_dir or new_run_dir(spark, "postings_dedupe_stream")
    # One after the other: beside a second query, the tasks that write the shuffle crowd on fewer executors,
    # and each of them has a file open for every shuffle partition.
    for q in _postings_dedupe(spark, data_dir, f"{run}/postings", f"{run}/quarantine", f"{run}/checkpoint"):
        _run(q, None)
    return spark.read.parquet(f"{run}/postings")


# --- questions per hour ------------------------------------------------------


def start_questions_per_hour(
    spark: SparkSession,
    source_dir: str,
    sink_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Distinct new questions per one-hour window of ``posted_at`` and language (NULL
    when the tag is not exactly a known language). Late rows update their window,
    however late: no watermark drops them."""
    raw = stream_table(spark, source_dir, "postings", max_files_per_trigger)
    lang = language_name(language_index("tags", LANGUAGES), LANGUAGES)
    questions = src.questions(raw).dropDuplicates(["id"]).select("posted_at", lang.alias("lang"))
    counts = questions.groupBy(F.window("posted_at", "1 hour"), "lang").agg(F.count(F.lit(1)).alias("questions"))
    out = counts.select(F.col("window.start").alias("window_start"), "lang", "questions")
    writer = out.writeStream.outputMode("update").foreachBatch(_append_batch(sink_dir))
    return _start(spark, writer, checkpoint_dir, available_now)


def read_questions_per_hour(spark: SparkSession, sink_dir: str) -> DataFrame:
    """Current counts per (window_start, lang) from the appended running totals."""
    return (
        spark.read.parquet(sink_dir)
        .groupBy("window_start", "lang")
        .agg(F.max("questions").cast("bigint").alias("questions"))
    )


def questions_per_hour_stream(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Run the hourly question count over the postings and return the final counts. A
    ``run_dir`` used before is continued."""
    run = run_dir or new_run_dir(spark, "questions_per_hour_stream")
    _run(start_questions_per_hour(spark, data_dir, f"{run}/counts", f"{run}/checkpoint"), None)
    return read_questions_per_hour(spark, f"{run}/counts")


# --- questions without an answer ---------------------------------------------


def start_open_questions(
    spark: SparkSession,
    source_dir: str,
    sink_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Follow every question from its own row or its first answer on, whichever comes first.

    The state of a thread is the question, once seen, and whether any answer was. Both only ever grow, so the
    order and batches of the rows don't matter, and repeated rows change nothing. Each batch appends the threads
    it touched; a late answer so appends the row that takes its question off the list."""
    raw = stream_table(spark, source_dir, "postings", max_files_per_trigger)
    thread = F.when(src.is_question(), F.col("id")).when(src.is_answer(), F.col("parent_id"))
    question = F.when(src.is_question(), F.struct("tags", "score", "posted_at"))
    rows = raw.select(thread.alias("question_id"), question.alias("question"), src.is_answer().alias("answer"))
    threads = rows.where("question_id IS NOT NULL").groupBy("question_id").agg(
        F.max("question").alias("question"), F.bool_or("answer").alias("answered")
    )
    # An answer without its question says nothing yet; the state keeps it until the question comes.
    known = threads.where("question IS NOT NULL")
    return _start(spark, known.writeStream.outputMode("update").foreachBatch(_append_batch(sink_dir)), checkpoint_dir, available_now)


def read_open_questions(spark: SparkSession, sink_dir: str) -> DataFrame:
    """The questions that no appended row calls answered."""
    threads = spark.read.parquet(sink_dir).groupBy("question_id").agg(
        F.max("question").alias("question"), F.bool_or("answered").alias("answered")
    )
    return threads.where(~F.col("answered")).select("question_id", "question.*")


def open_questions_stream(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Run the list of open questions over the postings and return it. A ``run_dir`` used before is continued."""
    run = run_dir or new_run_dir(spark, "open_questions_stream")
    _run(start_open_questions(spark, data_dir, f"{run}/threads", f"{run}/checkpoint"), None)
    return read_open_questions(spark, f"{run}/threads")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB), used by the tests to check the final results above.
# ---------------------------------------------------------------------------

QUESTIONS_PER_HOUR_STREAM_SQL = """
WITH q AS (SELECT DISTINCT * FROM postings WHERE posting_type = 1 AND parent_id IS NULL)
SELECT date_trunc('hour', posted_at) AS window_start,
       CASE WHEN tags IN (""" + ", ".join(f"'{v}'" for v in LANGUAGES) + """) THEN tags END AS lang,
       CAST(count(*) AS BIGINT) AS questions
FROM q GROUP BY 1, 2
"""

OPEN_QUESTIONS_STREAM_SQL = """
SELECT DISTINCT id AS question_id, tags, score, posted_at FROM postings
WHERE posting_type = 1 AND parent_id IS NULL
  AND id NOT IN (SELECT parent_id FROM postings WHERE posting_type = 2 AND parent_id IS NOT NULL)
"""
