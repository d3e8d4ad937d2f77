"""Runnable jobs.

Every job takes a SparkSession and an input directory, and returns its main result. Jobs that also write
tables or models take an ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

JOBS: dict[str, Callable[..., DataFrame]] = {}


def job(
    function: Callable[..., DataFrame] | None = None, *, stores_result: bool = False
):
    """Register a function as a CLI job. Set ``stores_result`` if the job writes the DataFrame it returns."""
    if function is None:
        return partial(job, stores_result=stores_result)
    function.stores_result = stores_result
    JOBS[function.__name__] = function
    return function
