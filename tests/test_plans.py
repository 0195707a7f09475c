"""Physical plans: no Python on the batch path, no Cartesian products, pruned scans, one big shuffle."""

import importlib
import inspect

import pytest

from tallyrow.plans import attempts, games

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")
# Jobs whose per-row or per-board step has no built-in form.
NEEDS_PYTHON = {"stop_marker_near_misses", "sequential_placement"}
WRITES = {"dedup_attempts", "password_setup_batch", "echo_console_batch", "console_dedup", "game_scoring_batch",
          "event_dedup", "board_snapshot_merge", "board_lock_and_clear", "catalog_mask_check"}


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _batch_jobs():
    out = []
    for name in ("attempts", "console", "games", "boards"):
        mod = importlib.import_module(f"tallyrow.plans.{name}")
        for fname, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ != mod.__name__ or fname.startswith("_") or fname in WRITES:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "root"] and getattr(mod, f"{fname.upper()}_SQL", None) is not None:
                out.append(pytest.param(fn, id=f"{name}.{fname}"))
            elif fname in NEEDS_PYTHON:
                out.append(pytest.param(fn, id=f"{name}.{fname}"))
    return out


@pytest.mark.parametrize("fn", _batch_jobs())
def test_plan_shape(spark, sf001, fn):
    plan = _plan(fn(spark, sf001))
    assert "CartesianProduct" not in plan
    if fn.__name__ not in NEEDS_PYTHON:
        assert not any(node in plan for node in PYTHON_NODES), fn.__name__


def test_audit_reads_two_columns(spark, sf001):
    plan = _plan(attempts.violation_summary(spark, sf001))
    assert "ReadSchema: struct<candidate:string,channel:string>" in plan


def test_game_scan_shuffles_events_once_by_block_without_detail(spark, sf001):
    df = games.session_scored_events(spark, sf001)
    df.collect()
    final = _plan(df).split("== Initial Plan ==")[0]
    assert "isFinalPlan=true" in final
    big = [line for line in final.splitlines()
           if "Exchange hashpartitioning(player_id" in line and "_block" in line and "ReusedExchange" not in line]
    assert len(big) == 1, big
    assert "ReusedExchange" in final
    # Copies collapse in a map-side aggregate before the first shuffle.
    lines = final.splitlines()
    dedup = [i for i, line in enumerate(lines)
             if "Exchange hashpartitioning(" in line and "_block" not in line and "ENSURE_REQUIREMENTS" in line]
    assert dedup and all("HashAggregate" in lines[i + 1] for i in dedup)
    scans = [line for line in final.splitlines() if "play_events" in line and "ReadSchema" in line]
    assert scans and all("detail" not in line for line in scans)
