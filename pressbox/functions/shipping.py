"""Make Python helpers used inside Spark tasks self-contained.

Functions that run in Python workers (pandas UDFs) are normally pickled by
reference, which requires this package to be installed on every executor.
Registering their module with cloudpickle ships the module's code by value
with the task instead, so a job also runs where only PySpark is installed.
Such modules must import nothing from this package at call time.
"""

from __future__ import annotations

import sys


def ship_by_value(module_name: str) -> None:
    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
