"""Make Python code of this package travel with the tasks that need it.

Pandas UDFs and ``mapInPandas`` functions defined here are pickled by value, so
executors can run them even where the package is not installed.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle

_done = False


def ship_package_by_value() -> None:
    global _done
    if not _done:
        cloudpickle.register_pickle_by_value(sys.modules[__package__])
        _done = True
