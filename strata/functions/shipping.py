"""Ship task code to executors with the task itself.

Functions run by ``mapInArrow`` / ``applyInPandas`` are pickled by
reference to their module by default, which would require this package to
be installed on every executor. Registering a module for pickling by value
sends its functions along with each task instead.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_with_tasks(module_name: str) -> None:
    """Pickle the functions of ``module_name`` by value when Spark sends them to workers."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
