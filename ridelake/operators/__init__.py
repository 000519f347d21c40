"""Schema-agnostic ``DataFrame -> DataFrame`` operators; column names are parameters."""

from ridelake.operators import aggregates, profiling, relational, sampling, windows

__all__ = ["aggregates", "profiling", "relational", "sampling", "windows"]
