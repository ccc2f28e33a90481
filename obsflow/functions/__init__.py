"""Column expressions shared by the operators: line layouts, names and binary keys."""

from obsflow.functions import observation, station

__all__ = ["observation", "station"]
