"""Job registry. A job is a function that takes a SparkSession and a data directory and returns a DataFrame."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from pathlib import Path
from typing import TypeVar

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]
SomeJob = TypeVar("SomeJob", bound=Job)

_JOB_PACKAGES = ("analytics", "models", "plans", "quality", "sources", "streaming")

_registered: dict[str, Job] = {}


def job(function: SomeJob) -> SomeJob:
    """Register the function by name for `blotter run`. The first line of its docstring is used as the summary."""
    _registered[function.__name__] = function
    return function


def all_jobs() -> dict[str, Job]:
    """Discover all jobs in the library and return them keyed by name, sorted by module."""
    for package in _JOB_PACKAGES:
        for module in pkgutil.iter_modules(
            [str(Path(__file__).parent / package)], f"{__package__}.{package}."
        ):
            importlib.import_module(module.name)
    return dict(sorted(_registered.items(), key=lambda entry: entry[1].__module__))


def summary(function: Job) -> str:
    return inspect.getdoc(function).splitlines()[0]


def writes_tables(function: Job) -> bool:
    """Return whether the job takes a `target` directory for writing tables in addition to its result."""
    return "target" in inspect.signature(function).parameters
