"""Sampling and splits, profiles and histograms, and streaming restarts."""

from __future__ import annotations

import math
import os
from datetime import datetime

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from fathom.operators import profile, sampling
from fathom.plans import articles, houses, postings
from fathom.streaming import jobs as streams


def _ids(spark, n, parts=1):
    return spark.range(n).select(F.col("id"), (F.col("id") % 3).alias("cls")).repartition(parts)


def test_sample_uniform_is_exact_and_layout_independent(spark):
    a = {r["id"] for r in sampling.sample_uniform(_ids(spark, 5000, 1), 100, ["id"], seed=7).collect()}
    b = {r["id"] for r in sampling.sample_uniform(_ids(spark, 5000, 13), 100, ["id"], seed=7).collect()}
    c = {r["id"] for r in sampling.sample_uniform(_ids(spark, 5000, 13), 100, ["id"], seed=8).collect()}
    assert len(a) == 100 and a == b and a != c
    assert sampling.sample_uniform(_ids(spark, 50), 100, ["id"]).count() == 50


def test_sample_per_group_counts(spark):
    df = _ids(spark, 1000, 7).union(spark.createDataFrame([(5000, 9)], "id bigint, cls bigint"))
    counts = {r["cls"]: r["count"] for r in sampling.sample_per_group(df, ["cls"], 3, ["id"], 1).groupBy("cls").count().collect()}
    assert counts == {0: 3, 1: 3, 2: 3, 9: 1}


def test_stratified_split_sizes_and_determinism(spark):
    df = _ids(spark, 2001, 5)
    s1 = sampling.split_stratified(df, "cls", ["id"], 0.25, seed=0)
    s2 = sampling.split_stratified(df.repartition(3), "cls", ["id"], 0.25, seed=0)
    tests = {r["cls"]: r["count"] for r in s1.where("split = 'test'").groupBy("cls").count().collect()}
    assert tests == {0: math.ceil(0.25 * 667), 1: math.ceil(0.25 * 667), 2: math.ceil(0.25 * 667)}
    assert sorted(r["id"] for r in s1.where("split = 'test'").collect()) == sorted(r["id"] for r in s2.where("split = 'test'").collect())
    assert s1.count() == 2001


def test_random_split_share_and_determinism(spark, data_root):
    sf = os.path.join(data_root, "sf0.1")
    a = houses.house_split(spark, sf)
    share = a.where("split = 'test'").count() / a.count()
    assert abs(share - 0.3) <= 0.02
    b = {(r["id"], r["date"]) for r in houses.house_split(spark, sf).where("split = 'test'").collect()}
    assert b == {(r["id"], r["date"]) for r in a.where("split = 'test'").collect()}


def test_histogram_edges_and_constant_input(spark):
    df = spark.createDataFrame([(float(v),) for v in [0, 1, 2, 3, 4, 10]], "v double")
    h = {r["bin"]: r["count"] for r in profile.histogram(df, "v", 5).collect()}
    assert h == {0: 2, 1: 2, 2: 1, 3: 0, 4: 1}
    const = spark.createDataFrame([(7.0,), (7.0,)], "v double")
    assert {r["bin"]: r["count"] for r in profile.histogram(const, "v", 3).collect()} == {0: 2, 1: 0, 2: 0}


def test_density_curve_matches_numpy(spark):
    vals = [1.0, 2.0, 2.0, 3.5, 7.0, 8.25]
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    got = [r["density"] for r in profile.density_curve(df, "v", 11).orderBy("step").collect()]
    x = np.array(vals)
    h = x.std(ddof=1) * len(x) ** -0.2
    grid = np.linspace(x.min(), x.max(), 11)
    want = [np.exp(-(((g - x) / h) ** 2) / 2).sum() / (len(x) * h * math.sqrt(2 * math.pi)) for g in grid]
    assert got == pytest.approx(want, rel=1e-12)


def test_null_profile_orders_by_missing_then_name(spark):
    df = spark.createDataFrame([(1, None, ""), (2, None, None)], "a int, b string, c string")
    rows = [(r["position"], r["field"], r["missing"]) for r in profile.null_profile(df).orderBy("position").collect()]
    assert rows == [(1, "a", 0), (2, "c", 1), (3, "b", 2)]


def _split_file(src_path, out_dir, name, parts):
    table = pq.read_table(src_path)
    n = table.num_rows
    bounds = [round(i * n / parts) for i in range(parts + 1)]
    paths = []
    for i in range(parts):
        path = os.path.join(out_dir, f"{name}-{i:03d}.parquet")
        paths.append((path, table.slice(bounds[i], bounds[i + 1] - bounds[i])))
    return paths


def test_word_count_stream_survives_restart(spark, data_root, tmp_path):
    sf = os.path.join(data_root, "sf0.01")
    source = tmp_path / "in"
    source.mkdir()
    pieces = _split_file(os.path.join(sf, "page_lines.parquet"), str(source), "page_lines", 4)
    sink, ckpt = str(tmp_path / "counts"), str(tmp_path / "ckpt")
    for path, part in pieces[:2]:
        pq.write_table(part, path)
    streams.start_word_count(spark, str(source), sink, ckpt, max_files_per_trigger=1).awaitTermination()
    for path, part in pieces[2:]:
        pq.write_table(part, path)
    # Restart from the same checkpoint: only the new files are read.
    streams.start_word_count(spark, str(source), sink, ckpt, max_files_per_trigger=1).awaitTermination()
    got = {r["word"]: r["count"] for r in streams.read_word_counts(spark, sink).collect()}
    want = {r["word"]: r["count"] for r in articles.word_count_dump(spark, sf).collect()}
    assert got == want


def test_postings_dedupe_stream_ignores_late_repeats(spark, data_root, tmp_path):
    sf = os.path.join(data_root, "sf0.01")
    source = tmp_path / "in"
    source.mkdir()
    pieces = _split_file(os.path.join(sf, "postings.parquet"), str(source), "postings", 3)
    clean, quarantine, ckpt = (str(tmp_path / n) for n in ("clean", "quarantine", "ckpt"))
    pq.write_table(pieces[0][1], pieces[0][0])
    for q in streams.start_postings_dedupe(spark, str(source), clean, quarantine, ckpt):
        q.awaitTermination()
    for path, part in pieces[1:]:
        pq.write_table(part, path)
    # The first piece arrives again under a new name: every row is a repeat.
    pq.write_table(pieces[0][1], os.path.join(str(source), "postings-repeat.parquet"))
    for q in streams.start_postings_dedupe(spark, str(source), clean, quarantine, ckpt, max_files_per_trigger=1):
        q.awaitTermination()
    got = spark.read.parquet(clean)
    assert got.count() == got.select("id").distinct().count()
    want = postings.ingest_postings(spark, sf)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0


def test_questions_per_hour_stream_counts_late_rows(spark, data_root, tmp_path):
    sf = os.path.join(data_root, "sf0.01")
    source = tmp_path / "in"
    source.mkdir()
    for path, part in _split_file(os.path.join(sf, "postings.parquet"), str(source), "postings", 5):
        pq.write_table(part, path)
    sink, ckpt = str(tmp_path / "hours"), str(tmp_path / "ckpt")
    streams.start_questions_per_hour(spark, str(source), sink, ckpt, max_files_per_trigger=1).awaitTermination()
    got = {(r["window_start"], r["lang"]): r["questions"] for r in streams.read_questions_per_hour(spark, sink).collect()}
    want = {(r["window_start"], r["lang"]): r["questions"] for r in streams.questions_per_hour_stream(spark, sf).collect()}
    assert got == want


def test_streams_keep_their_state_in_rocksdb(spark, data_root, tmp_path):
    before = spark.conf.get(streams.STATE_STORE_CONF, None)
    sf = os.path.join(data_root, "sf0.001")
    got = streams.postings_dedupe_stream(spark, sf, str(tmp_path))
    assert got.count() == got.select("id").distinct().count() == postings.ingest_postings(spark, sf).count()
    offsets = (tmp_path / "checkpoint" / "clean" / "offsets" / "0").read_text()
    assert streams.ROCKSDB_PROVIDER in offsets
    assert spark.conf.get(streams.STATE_STORE_CONF, None) == before


@pytest.mark.parametrize("job", [streams.postings_dedupe_stream, streams.questions_per_hour_stream])
def test_ended_streams_leave_no_state_open(spark, tmp_path, job):
    """Open files would add up over partitions and runs until the process may open no more."""
    rows = [(1, i, None, None, 0, "Java", datetime(2010, 1, 1, i % 24)) for i in range(50)]
    spark.createDataFrame(rows, streams.SCHEMAS["postings"]).write.parquet(str(tmp_path / "postings.parquet"))

    def open_state():
        folder = f"/proc/{spark._jvm.java.lang.ProcessHandle.current().pid()}/fd"
        return {link for fd in os.listdir(folder) if "StateStoreId" in (link := os.readlink(f"{folder}/{fd}"))}

    before = open_state()
    assert job(spark, str(tmp_path)).count() > 0
    assert not open_state() - before


def test_ingest_runs_its_streams_one_after_the_other(spark, data_root, tmp_path, monkeypatch):
    """Two at once would crowd the shuffle's tasks, with all their open files, on fewer executors."""
    start, before, active = streams._start, len(spark.streams.active), []

    def counted(*args):
        active.append(len(spark.streams.active) - before)
        return start(*args)

    monkeypatch.setattr(streams, "_start", counted)
    assert streams.postings_dedupe_stream(spark, os.path.join(data_root, "sf0.001"), str(tmp_path)).count() > 0
    assert active == [0, 0]
    assert spark.read.parquet(str(tmp_path / "quarantine")).count() > 0


@pytest.mark.parametrize("job", [streams.word_count_stream, streams.postings_dedupe_stream, streams.questions_per_hour_stream, streams.open_questions_stream])
def test_a_second_call_continues_its_run(spark, data_root, tmp_path, job):
    """The first call sees half of the files, the second all of them."""
    sf, source = os.path.join(data_root, "sf0.001"), tmp_path / "in"
    source.mkdir()
    name = "page_lines" if job is streams.word_count_stream else "postings"
    pieces = _split_file(os.path.join(sf, f"{name}.parquet"), str(source), name, 4)
    for path, part in pieces[:2]:
        pq.write_table(part, path)
    job(spark, str(source), str(tmp_path / "run")).collect()
    for path, part in pieces[2:]:
        pq.write_table(part, path)
    got = job(spark, str(source), str(tmp_path / "run"))
    want = job(spark, sf)
    assert sorted(map(str, got.select(want.columns).collect())) == sorted(map(str, want.collect()))


@pytest.mark.parametrize("job", [streams.open_questions_stream, streams.postings_dedupe_stream, streams.questions_per_hour_stream, streams.word_count_stream])
def test_streams_read_tables_stored_as_folders(spark, data_root, tmp_path, job):
    """Spark writes a table as a folder of part files, whose names don't tell the table."""
    sf = os.path.join(data_root, "sf0.001")
    name = "page_lines" if job is streams.word_count_stream else "postings"
    spark.read.parquet(os.path.join(sf, f"{name}.parquet")).repartition(3).write.parquet(str(tmp_path / f"{name}.parquet"))
    got, want = job(spark, str(tmp_path)), job(spark, sf)
    assert want.count() > 0
    assert sorted(map(str, got.select(want.columns).collect())) == sorted(map(str, want.collect()))


@pytest.mark.parametrize("order", [1, -1])
def test_late_answers_take_questions_off_the_list(spark, tmp_path, order):
    """One file per row, in both orders: an answer may come before or after its question."""
    when = datetime(2010, 1, 1)
    rows = [
        (1, 10, None, None, 5, "Java", when), (1, 11, None, None, -1, None, when), (1, 11, None, None, -1, None, when),
        (2, 20, None, 10, 1, None, when), (2, 21, None, 99, 1, None, when), (1, 12, 20, None, 0, "", when), (7, 13, None, None, 0, "", when),
    ]
    schema = pq.read_schema(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "postings.parquet"))
    source = tmp_path / "in"
    source.mkdir()
    for place, row in enumerate(rows[::order]):
        path = source / f"postings-{place}.parquet"
        pq.write_table(pa.table([[value] for value in row], schema=schema), path)
        os.utime(path, (place, place))
    query = streams.start_open_questions(spark, str(source), str(tmp_path / "threads"), str(tmp_path / "checkpoint"), max_files_per_trigger=1)
    query.awaitTermination()
    found = streams.read_open_questions(spark, str(tmp_path / "threads")).collect()
    assert sorted((r.question_id, r.tags, r.score) for r in found) == [(11, None, -1), (12, "", 0)]
