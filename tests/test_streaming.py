"""Streams stopped and restarted between batches end equal to the batch jobs."""

import os
import shutil
import tempfile

import pyarrow.parquet as pq

from compare import frames_equal
import pytest

from pitwall import jobs, stream_jobs
from pitwall.operators.versions import ENTRY_KEY
from pitwall.sources.store import followed_path
from pitwall.stream_jobs import UPSERT_COLUMNS, version_order
from pitwall.streaming import summaries, upsert
from pitwall.streaming.sources import table_stream
from pitwall.streaming.upsert import read_upserted, start_upsert


def _split_into(src_file, folder, parts, reverse=False):
    """Cut a table file into ``parts`` files (rows in reverse order when asked)."""
    t = pq.read_table(src_file)
    if reverse:
        t = t.take(list(range(t.num_rows - 1, -1, -1)))
    step = -(-t.num_rows // parts)
    paths = []
    for i in range(parts):
        p = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(t.slice(i * step, step), p)
        paths.append(p)
    return paths


def _run_in_two_sessions(spark, table, start, tmp, parts=4, reverse=False):
    staging, src = os.path.join(tmp, "staging"), os.path.join(tmp, "src")
    os.makedirs(staging)
    os.makedirs(src)
    files = _split_into(os.path.join(table), staging, parts, reverse)
    target, ck = os.path.join(tmp, "target"), os.path.join(tmp, "ck")
    for batch in (files[: parts // 2], files[parts // 2:]):
        for f in batch:
            shutil.copy(f, src)
        name = os.path.basename(table)[: -len(".parquet")]
        q = start(table_stream(spark, src, name, max_files_per_trigger=1), target, ck)
        q.awaitTermination()
    return target


def test_results_upsert_survives_restart(spark, sf001):
    tmp = tempfile.mkdtemp(prefix="pitwall-stream-")

    def start(stream, target, ck):
        return start_upsert(stream.select(*UPSERT_COLUMNS), target, ck, ENTRY_KEY, version_order())

    # Newest rows arrive first, so older versions of an entry come late and must not win.
    target = _run_in_two_sessions(spark, os.path.join(sf001, "results.parquet"), start, tmp, reverse=True)
    got = read_upserted(spark, target, ENTRY_KEY, version_order()).select(*UPSERT_COLUMNS).toPandas()
    want = jobs.results_current_version(spark, sf001).select(*UPSERT_COLUMNS).toPandas()
    assert frames_equal(got, want) is None


def test_lap_summary_stream_counts_repeats_once(spark, sf001):
    tmp = tempfile.mkdtemp(prefix="pitwall-stream-")
    target = _run_in_two_sessions(spark, os.path.join(sf001, "lap_times.parquet"), summaries.start_lap_summary, tmp)
    got = summaries.read_lap_summary(spark, target).toPandas()
    want = jobs.lap_summary(spark, sf001).toPandas()
    assert frames_equal(got, want, rel=1e-7) is None


def test_pit_summary_stream(spark, odd):
    tmp = tempfile.mkdtemp(prefix="pitwall-stream-")
    target = _run_in_two_sessions(spark, os.path.join(odd, "pit_stops.parquet"), summaries.start_pit_summary, tmp)
    got = summaries.read_pit_summary(spark, target).toPandas()
    want = jobs.pit_summary(spark, odd).toPandas()
    assert frames_equal(got, want) is None


JOBS = {
    "results_current_version": ("results", stream_jobs.results_current_version, jobs.results_current_version),
    "results_stream_upsert": ("results", stream_jobs.results_stream_upsert, lambda spark, root: jobs.results_current_version(spark, root).select(*UPSERT_COLUMNS)),
    "lap_stream_summary": ("lap_times", stream_jobs.lap_stream_summary, jobs.lap_summary),
    "pit_stream_summary": ("pit_stops", stream_jobs.pit_stream_summary, jobs.pit_summary),
}


@pytest.mark.parametrize("name", JOBS)
def test_job_goes_on_where_it_stopped(spark, tiny, tmp_path, name):
    """A run carries on the table of the one before; a rewritten file begins a new one."""
    table, run, batch = JOBS[name]
    staging, folder = tmp_path / "staging", tmp_path / f"{table}.parquet"
    staging.mkdir()
    folder.mkdir()
    files = _split_into(os.path.join(tiny, f"{table}.parquet"), staging, 3)
    shutil.copy(files[0], folder)
    same = lambda: frames_equal(run(spark, str(tmp_path)).toPandas(), batch(spark, str(tmp_path)).toPandas(), rel=1e-7)
    first = followed_path(spark, "test", str(folder))
    assert same() is None
    shutil.copy(files[1], folder)
    assert followed_path(spark, "test", str(folder)) == first
    assert same() is None
    shutil.copy(files[2], folder / "part-000.parquet")
    assert followed_path(spark, "test", str(folder)) != first
    assert same() is None


def test_compacted_table_reads_like_all_its_batches(spark, sf001, tmp_path, monkeypatch):
    monkeypatch.setattr(upsert, "COMPACT_EVERY", 2)

    def start(stream, target, ck):
        return start_upsert(stream.select(*UPSERT_COLUMNS), target, ck, ENTRY_KEY, version_order())

    target = _run_in_two_sessions(spark, os.path.join(sf001, "results.parquet"), start, str(tmp_path), parts=5, reverse=True)
    assert sorted(os.listdir(os.path.join(target, "_whole"))) == ["upto=1", "upto=3"]
    table = read_upserted(spark, target, ENTRY_KEY, version_order())
    assert len([f for f in table.inputFiles() if "_whole" in f]) > 0
    want = jobs.results_current_version(spark, sf001).select(*UPSERT_COLUMNS).toPandas()
    assert frames_equal(table.select(*UPSERT_COLUMNS).toPandas(), want) is None
