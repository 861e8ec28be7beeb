"""Every query by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from parcelmill import plans


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """The public functions of each subject's ``queries`` module.

    Each takes a session and a folder of source tables, and most take ``settings`` as well.
    """
    subjects = [package.name for package in pkgutil.iter_modules(plans.__path__)]
    modules = [
        importlib.import_module(f"{plans.__name__}.{name}.queries") for name in subjects
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
