"""Discovery of the jobs that run on a directory of exported tables."""

import inspect
from collections.abc import Callable
from importlib import import_module
from pkgutil import walk_packages

from pyspark.sql import DataFrame, SparkSession

from floodmark import plans, streaming

Job = Callable[[SparkSession, str], DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Return all public functions whose first parameters are ``(spark, data_dir)``, keyed by name."""
    jobs = {}
    for package in (plans, streaming):
        for module in walk_packages(package.__path__, f"{package.__name__}."):
            for name, function in inspect.getmembers(
                import_module(module.name), inspect.isfunction
            ):
                leading_params = list(inspect.signature(function).parameters)[:2]
                if leading_params == ["spark", "data_dir"] and not name.startswith("_"):
                    jobs[name] = function
    return jobs


def summary(job: Job) -> str:
    return inspect.getdoc(job).partition("\n")[0]
