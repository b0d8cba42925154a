"""Name-to-job lookup over the plan modules, for tests."""

from __future__ import annotations

import importlib

PLAN_MODULES = ["catalog", "mart", "registry", "history", "search", "forecast", "jobs", "monitoring"]


def job(name: str):
    for mod in PLAN_MODULES:
        try:
            m = importlib.import_module(f"pricepanel.plans.{mod}")
        except ModuleNotFoundError:
            continue
        fn = getattr(m, name, None)
        if callable(fn):
            return fn
    raise KeyError(name)
