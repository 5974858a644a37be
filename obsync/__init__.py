"""Sync water and climate station observations with a monitoring service using Spark."""

from obsync.runs import DayRange, Run
from obsync.specs import CLIMATE, GAUGE, LOGGER, SOURCES, Source

__all__ = ["CLIMATE", "GAUGE", "LOGGER", "SOURCES", "DayRange", "Run", "Source"]
