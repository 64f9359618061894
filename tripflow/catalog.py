"""Discover the package's jobs using the conventions described in ``tripflow.plans``."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame

from tripflow import plans, streaming

Job = Callable[..., DataFrame]


def discover_entry_points() -> dict[str, Job]:
    """Return all ``run_<job>`` functions, keyed by job name. Each reads and writes the paths passed to it."""
    return {
        name.removeprefix("run_"): job
        for name, job in _iter_public_functions()
        if name.startswith("run_")
    }


def discover_queries() -> dict[str, Job]:
    """Return all query functions whose signature starts with ``(spark, data_dir)``, keyed by name."""
    return {
        name: job
        for name, job in _iter_public_functions()
        if list(inspect.signature(job).parameters)[:2] == ["spark", "data_dir"]
    }


def _iter_public_functions() -> Iterator[tuple[str, Job]]:
    for package in (plans, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            for name, function in inspect.getmembers(module, inspect.isfunction):
                if function.__module__ == module.__name__ and not name.startswith("_"):
                    yield name, function
