"""Report discovery for the command-line interface."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame

from alertctl import jobs, plans


def _is_report(member: object) -> bool:
    if not inspect.isfunction(member) or member.__name__.startswith(("_", "read_")):
        return False
    parameters = inspect.signature(member).parameters.values()
    return [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ] == ["spark", "data_dir"]


@cache
def reports() -> dict[str, Callable[..., DataFrame]]:
    """Return the report functions in ``plans`` and ``jobs``, keyed by name.

    A report is a public function, other than a reader, whose only required parameters are ``spark`` and ``data_dir``.
    """
    registry = {}
    for package in (jobs, plans):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            registry.update(
                inspect.getmembers(importlib.import_module(module.name), _is_report)
            )
    return dict(sorted(registry.items()))


def get_docstring_summary(obj: object) -> str:
    """Return the first line of an object's docstring."""
    return inspect.getdoc(obj).splitlines()[0]
