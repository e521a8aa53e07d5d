"""Discover the jobs that run on a directory of Parquet exports.

A job is a public function in a package's `queries` module that takes (spark, data_dir) and returns
a DataFrame. Jobs are keyed by qualified name, such as 'reports.fleet_ranking'.
"""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

JOB_PACKAGES = (
    "plans",
    "ingest",
    "catalog",
    "quality",
    "reports",
    "history",
    "streaming",
    "linkage",
    "models",
)


def discover_jobs() -> dict[str, Job]:
    jobs = {}
    for package in JOB_PACKAGES:
        module = import_module(f"gridtriage.{package}.queries")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            is_public_in_module = (
                function.__module__ == module.__name__ and not name.startswith("_")
            )
            if (
                is_public_in_module
                and inspect.signature(function).return_annotation is DataFrame
            ):
                jobs[f"{package}.{name}"] = function
    return jobs


def get_job_description(job: Job) -> str:
    """Return the first line of the job's docstring."""
    return inspect.getdoc(job).splitlines()[0]


def accepts_option(job: Job, option: str) -> bool:
    return option in inspect.signature(job).parameters
