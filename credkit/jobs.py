"""Catalog of the jobs by name, for the command line."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from credkit.plans import dataset, drift, features, history, ingest, models, profiling, quality, risk, scorecard, scoring
from credkit.streaming import feed

_MODULES = [dataset, features, scoring, models, profiling, quality, history, drift, risk, scorecard, ingest, feed]
# Building blocks with the job signature that other jobs compose; not listed as jobs.
_BUILDING_BLOCKS = {"applicants_with_outcomes", "assembled_features", "joined_table", "numeric_values", "prepared_features", "scored_rows", "split_joined_table", "split_records"}


def catalog() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every public job ``name(spark, data_dir) -> DataFrame`` of the plans and streaming modules."""
    jobs = {}
    for module in _MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not callable(fn) or getattr(fn, "__module__", None) != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters.values())
            names = [p.name for p in params[:2]]
            rest_optional = all(p.default is not inspect.Parameter.empty for p in params[2:])
            if names == ["spark", "data_dir"] and rest_optional and name not in _BUILDING_BLOCKS:
                jobs[name] = fn
    return jobs
