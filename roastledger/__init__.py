"""Spark-based sales analytics for a coffee seller."""

from roastledger.analysis import SalesAnalysis
from roastledger.session import build_session
from roastledger.settings import DateWindow, ProductRules, Settings
from roastledger.sources.feeds import InputError

__all__ = [
    "DateWindow",
    "InputError",
    "ProductRules",
    "SalesAnalysis",
    "Settings",
    "build_session",
]
