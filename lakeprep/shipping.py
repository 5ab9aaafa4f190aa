"""Make Python code that runs inside Spark tasks independent of how executors are provisioned.

Functions passed to ``mapInPandas``/``mapInArrow`` are normally pickled by reference, so every
executor would need this package installed. Modules that define such functions register
themselves here to be pickled by value: their code travels with the task.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
