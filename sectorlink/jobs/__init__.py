"""Runnable jobs. Each takes a SparkSession and an input directory, and returns a DataFrame.

Jobs that write tables also accept ``output_dir``. If it is omitted, they write to a temporary
directory under ``spark.checkpoint.dir`` that is deleted on application exit.
"""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

JOB_MODULES = (
    "sheets",
    "crosswalks",
    "files",
    "changes",
    "audits",
    "filings",
    "employment",
    "trade",
    "streams",
    "models",
    "steps",
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in ``JOB_MODULES``, keyed by name."""
    jobs = {}
    for module_name in JOB_MODULES:
        module = importlib.import_module(f"{__name__}.{module_name}")
        for name, member in vars(module).items():
            is_module_function = (
                inspect.isfunction(member) and member.__module__ == module.__name__
            )
            if is_module_function and not name.startswith("_"):
                jobs[name] = member
    return jobs
