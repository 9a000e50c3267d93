"""Helpers that control how and where expressions are evaluated."""

from __future__ import annotations

import sys

from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression in a generator so it is evaluated once per row.

    Spark inlines a projected expression into every downstream filter that references it, so a
    range filter on a parsed timestamp would parse each string three or four times. Generator
    outputs are not inlined.
    """
    return F.explode(F.array(expr))


def register_pickle_by_value(module_name: str) -> None:
    """Serialize a module's functions by value, so executors do not need it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
