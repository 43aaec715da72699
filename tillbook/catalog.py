"""Discovery of jobs that can be run by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

JOB_PACKAGES = ("plans", "quality", "reports", "models", "streaming", "trace")

Job = Callable[..., DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Find public functions in the job packages whose first parameters are `spark, data_dir`."""
    jobs = {}
    for package_name in JOB_PACKAGES:
        package = importlib.import_module(f"tillbook.{package_name}")
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            jobs |= get_module_jobs(importlib.import_module(module_info.name))
    return jobs


def get_module_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the jobs defined in a module, keyed by name."""
    return {
        name: member
        for name, member in vars(module).items()
        if _is_job(name, member) and member.__module__ == module.__name__
    }


def writes_outputs(job: Job) -> bool:
    """Return whether the job writes outputs, as indicated by an `output_dir` parameter."""
    return "output_dir" in inspect.signature(job).parameters


def _is_job(name: str, member: object) -> bool:
    if name.startswith("_") or not inspect.isfunction(member):
        return False
    return list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
