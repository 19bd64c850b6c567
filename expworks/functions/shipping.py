"""Ship the code of Python UDFs to executors by value.

Executors may not have this package installed; registering a module with
cloudpickle sends the functions it defines along with each UDF instead of
importing them by name on the executor.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
