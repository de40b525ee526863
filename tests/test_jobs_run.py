"""Every job of the plans package runs on the smallest tables and on the dirty copy."""

import importlib
import inspect
import pkgutil

import pytest

import funnelcast.plans as plans

SKIP_MODULES = {"reference_sql"}


def _jobs():
    out = []
    for mod in pkgutil.iter_modules(plans.__path__):
        if mod.name in SKIP_MODULES:
            continue
        module = importlib.import_module(f"funnelcast.plans.{mod.name}")
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "base_dir"]:
                out.append((mod.name, name, fn))
    return out


JOBS = _jobs()
SLOW = {"generate_event_log", "planted_effect_recovery"}


@pytest.mark.parametrize("module,name,job", JOBS, ids=[f"{m}.{n}" for m, n, _ in JOBS])
def test_job_runs(spark, tiny_dir, odd_dir, module, name, job):
    if name in SLOW:
        pytest.skip("generates a fixed 50,000-user log; covered by the planted-effect test")
    for base in (tiny_dir, odd_dir):
        df = job(spark, base)
        df.collect()
