"""Each job (batch or stream) with a ``<NAME>_SQL`` constant equals that SQL run in DuckDB.

Runs on the sf0.01 tables and on the small table copy with nulls,
repeated rows and repeated keys.
"""

import importlib
import inspect
import os
import pkgutil

import pytest

import tallyrow.plans
import tallyrow.streaming
from tests.oracle import assert_same, duck


def _pairs():
    out = []
    mods = [(f"tallyrow.plans.{m.name}", m.name) for m in pkgutil.iter_modules(tallyrow.plans.__path__)]
    mods += [(f"tallyrow.streaming.{m.name}", f"streaming.{m.name}") for m in pkgutil.iter_modules(tallyrow.streaming.__path__)]
    for full, short in mods:
        mod = importlib.import_module(full)
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            sql = getattr(mod, f"{name.upper()}_SQL", None)
            if sql is not None and fn.__module__ == mod.__name__:
                out.append(pytest.param(fn, sql, id=f"{short}.{name}"))
    return out


PAIRS = _pairs()


@pytest.mark.parametrize("fn,sql", PAIRS)
def test_matches_sql_sf001(spark, sf001, fn, sql):
    assert_same(fn(spark, sf001), duck(sf001), sql)


@pytest.mark.parametrize("fn,sql", PAIRS)
def test_matches_sql_odd(spark, odd_root, fn, sql):
    if not os.path.isdir(odd_root):
        pytest.skip("no odd table copy")
    assert_same(fn(spark, odd_root), duck(odd_root), sql)
