"""Making worker-side Python code available to executors.

Functions handed to ``mapInPandas`` / ``applyInPandasWithState`` are pickled; a function
defined in a module the executors cannot import would fail there.  The few modules
whose code runs inside Python workers are registered to travel by value with the
function, so jobs work without installing the package on every executor.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_with_functions(module_name: str) -> None:
    """Pickle the named module's functions and classes by value (with the config module)."""
    for name in (module_name, "cardsentry.config"):
        module = sys.modules.get(name)
        if module is not None:
            cloudpickle.register_pickle_by_value(module)
