"""Prepare large tables for analysis and machine learning with Spark."""

import sys

from pyspark import cloudpickle

from tabprep.roles import MissingColumnsError, Roles

__all__ = ["MissingColumnsError", "Roles"]

# Pickle the few NumPy helpers that run inside tasks by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
