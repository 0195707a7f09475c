"""Streams fed file by file, out of order, with a replayed file and a restart, equal the batch jobs."""

import os
import re
import shutil
import tempfile
import time

import pyarrow.parquet as pq
import pytest

from tallyrow.plans import attempts, boards, console, games
from tallyrow.sources.tables import MAX_FILES_CONF, SCHEMAS
from tallyrow.streaming import attempts as attempt_streams
from tallyrow.streaming import boards as board_streams
from tallyrow.streaming import console as console_streams
from tallyrow.streaming import games as game_streams
from tallyrow.streaming import ingest
from tests.conftest import data_root


def _split(src_root, name, dest, order_key, chunks, reverse=False, replay=True):
    """Write table ``name`` as ``chunks`` files sorted by ``order_key`` (optionally reversed)."""
    t = pq.read_table(os.path.join(src_root, f"{name}.parquet"))
    t = t.sort_by([(k, "descending" if reverse else "ascending") for k in order_key])
    size = -(-t.num_rows // chunks)
    paths = []
    for i in range(chunks):
        p = os.path.join(dest, f"{name}-{i:03d}.parquet")
        pq.write_table(t.slice(i * size, size), p)
        paths.append(p)
    if replay:
        shutil.copy(paths[0], os.path.join(dest, f"{name}-{chunks:03d}.parquet"))
    return paths


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


LANDED = {}


def _run_twice(spark, job, name, order_key, reverse, chunks=4):
    """Run ``job`` on the first half of the files, then again after the rest land."""
    src = data_root("sf0.001")
    staging = tempfile.mkdtemp(prefix="tallyrow-stage-")
    landing = tempfile.mkdtemp(prefix="tallyrow-land-")
    base = tempfile.mkdtemp(prefix="tallyrow-stream-")
    _split(src, name, staging, order_key, chunks, reverse)
    files = sorted(os.listdir(staging))
    spark.conf.set(MAX_FILES_CONF, "1")
    try:
        if name == "cell_writes":
            shutil.copy(os.path.join(src, "board_cells.parquet"), landing)
        stamp = time.time() - 1000
        for i, f in enumerate(files):
            shutil.copy(os.path.join(staging, f), landing)
            # Distinct modification times fix the order in which the stream picks files up.
            os.utime(os.path.join(landing, f), (stamp + i, stamp + i))
            if i == len(files) // 2 - 1:
                job(spark, landing, base)
        LANDED[job.__name__] = landing
        return job(spark, landing, base)
    finally:
        spark.conf.unset(MAX_FILES_CONF)


CASES = [
    (attempt_streams.password_setup_stream, None, "pass_attempts", ["attempt_id"], True, True),
    (console_streams.echo_console_stream, None, "console_lines", ["line_no"], True, True),
    (game_streams.game_scoring_stream, games.session_scored_events, "play_events", ["received_at"], True, True),
    (game_streams.session_summary_stream, games.session_summary, "play_events", ["event_id"], True, True),
    (board_streams.writes_stream_merge, boards.board_snapshot_merge, "cell_writes", ["write_id"], True, True),
]


@pytest.mark.parametrize("job,batch,name,order_key,reverse,dedup", CASES, ids=[c[0].__name__ for c in CASES])
def test_stream_equals_batch(spark, job, batch, name, order_key, reverse, dedup):
    got = _run_twice(spark, job, name, order_key, reverse)
    root = data_root("sf0.001")
    if batch is None:
        if job is attempt_streams.password_setup_stream:
            want = attempts.password_setup_batch(spark, root).where("accepted_attempt_id IS NOT NULL")
        else:
            e = console.echo_console_batch(spark, root)
            want = e.join(console.lines(spark, root).select("line_id", "text").distinct(), "line_id").select(
                "session_id", "line_no", "line_id", "text")
    else:
        want = batch(spark, root)
    assert _rows(got.select(*want.columns)) == _rows(want)


def test_a_batch_scores_only_the_games_it_can_change(spark, tmp_path):
    """Rows arrive as game 2, then its end, then a late restart inside game 1."""
    now = "timestamp'2026-02-02'"
    first = [(i, 7, i, "restart" if i in (10, 20) else "lock", 1) for i in range(5, 25)] + [(90, 8, 1, "lock", 4)]
    batches = [first, [(25, 7, 25, "top_out", None), (26, 7, 26, "lock", 4)], [(15, 7, 15, "restart", None), (12, 7, 12, "lock", 1)]]
    landing, base, spans = tmp_path / "in", str(tmp_path / "out"), []
    for i, rows in enumerate(batches):
        df = spark.createDataFrame([r for r in rows if i or r[0] != 15], "event_id long, player_id long, seq long, kind string, lines_cleared int")
        df = df.selectExpr("event_id", "player_id", "seq", f"{now} ts", f"{now} received_at", "kind", "lines_cleared", "'I' piece", "'c' client", "'' detail")
        df.coalesce(1).write.parquet(str(landing / f"play_events-{i}.parquet"))
        got = game_streams.game_scoring_stream(spark, str(landing), base)
        done = spark.read.parquet(f"{base}/result").where(f"batch = {i} AND player_id = 7").agg({"seq": "min"}).first()[0]
        spans.append(done)
        everything = spark.read.schema(SCHEMAS["play_events"]).parquet(*(str(landing / f"play_events-{j}.parquet") for j in range(i + 1)))
        assert _rows(got) == _rows(games.scored_of(everything).select(*got.columns))
    assert spans == [5, 20, 10]


def test_game_streams_never_sort_events_by_player(spark, tmp_path):
    """A table of players too long to broadcast is still the small side of every join with events."""
    plans = []

    def build(scored):
        plans.append(scored._jdf.queryExecution().executedPlan().toString())
        return scored.select(*game_streams.SCORED)

    size = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        got = game_streams.run_games(spark, data_root("sf0.001"), str(tmp_path / "out"), build, "seq")
        plans.append(got._jdf.queryExecution().executedPlan().toString())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", size)
    for plan in plans:
        assert "ShuffledHashJoin [player_id" in plan
    # events meet that table per block of a player's log, so a busy player's events spread over tasks
    assert re.search(r"ShuffledHashJoin \[player_id#\d+L, _block#\d+L\]", plans[0])
    assert "SortMergeJoin" not in plans[-1]


def test_stateless_streams_count_every_row(spark):
    got = _run_twice(spark, ingest.validate_text_stream, "pass_attempts", ["attempt_id"], False)
    want = attempts.validate_text(spark, data_root("sf0.001"))
    first = pq.read_table(os.path.join(data_root("sf0.001"), "pass_attempts.parquet")).num_rows
    assert got.count() == want.count() + -(-first // 4)
    assert _rows(got.distinct()) == _rows(want.distinct())


def test_running_audit_counts_every_delivered_row(spark):
    from pyspark.sql import functions as F

    from tallyrow.operators.text import violation_summary
    got = _run_twice(spark, ingest.violation_summary_stream, "pass_attempts", ["attempt_id"], False)
    landed = spark.read.schema(SCHEMAS["pass_attempts"]).parquet(LANDED["violation_summary_stream"] + "/pass_attempts-*.parquet")
    want = violation_summary(landed, "candidate", by=["channel"])
    assert _rows(got.select(*want.columns)) == _rows(want)
    assert got.agg(F.sum("rows")).collect()[0][0] > attempts.attempts(spark, data_root("sf0.001")).count()


def test_credential_ingest_drops_replayed_copies(spark):
    got = _run_twice(spark, ingest.credential_ingest, "pass_attempts", ["attempt_id"], True)
    want = attempts.validate_text(spark, data_root("sf0.001")).distinct()
    assert got.count() == got.select("attempt_id").distinct().count() == want.select("attempt_id").distinct().count()
    assert _rows(got.select(*want.columns)) == _rows(want)


@pytest.mark.parametrize("job,batch,name", [
    (ingest.validate_text_stream, attempts.validate_text, "pass_attempts"),
    (console_streams.take_until_stream, None, "console_lines"),
])
def test_streams_read_tables_stored_as_folders(spark, tmp_path, job, batch, name):
    whole = spark.read.parquet(f"{data_root('sf0.001')}/{name}.parquet")
    whole.repartition(3).write.parquet(str(tmp_path / f"{name}.parquet"))
    want = (batch or (lambda s, root: console.take_until(s, root).distinct()))(spark, data_root("sf0.001"))
    assert want.count() and _rows(job(spark, str(tmp_path)).select(*want.columns)) == _rows(want)
