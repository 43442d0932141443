"""The named queries: the public functions of each package's ``queries`` module."""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = (
    "layers",
    "plans",
    "quality",
    "history",
    "series",
    "climate",
    "spatial",
    "models",
    "streaming",
)


def get_named_queries() -> dict[str, Query]:
    """Every query by its name. Each takes a session and a data folder."""
    modules = (
        importlib.import_module(f"stratolake.{package}.queries") for package in PACKAGES
    )
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
