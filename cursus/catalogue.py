"""Discovery of the library's queries and jobs."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

from cursus import jobs, learning, plans, streaming


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions whose signatures start with ``spark, source``, keyed by name."""
    queries = {}
    for package in (plans, jobs, streaming, learning):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            for name, func in inspect.getmembers(
                import_module(module.name), inspect.isfunction
            ):
                leading_params = list(inspect.signature(func).parameters)[:2]
                is_public_definition = (
                    func.__module__ == module.name and not name.startswith("_")
                )
                if is_public_definition and leading_params == ["spark", "source"]:
                    queries[name] = func
    return dict(sorted(queries.items()))
