"""The list of jobs that the command line offers."""

from __future__ import annotations

import importlib
import pkgutil
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from takebook.session import prepare

Job = Callable[..., DataFrame]

_JOB_PACKAGES = ("takebook.plans", "takebook.streaming")
_JOBS: dict[str, Job] = {}


def job(function: Job) -> Job:
    """Offer a function of a session and a data folder under its own name, and let it run in any session."""

    @wraps(function)
    def in_prepared_session(spark: SparkSession, *arguments, **options) -> DataFrame:
        return function(prepare(spark), *arguments, **options)

    _JOBS[function.__name__] = in_prepared_session
    return in_prepared_session


def all_jobs() -> dict[str, Job]:
    """Every job, by name."""
    for package in map(importlib.import_module, _JOB_PACKAGES):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            importlib.import_module(module.name)
    return dict(sorted(_JOBS.items()))
