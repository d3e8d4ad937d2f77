"""Utilities for Python workers that run many short tasks."""

import gc

from daycast.session import register_pickle_by_value

register_pickle_by_value(__name__)

_GC_FREEZE_THRESHOLD = 20_000


def reduce_gc_overhead() -> None:
    """Freeze existing objects, such as imported modules, so the garbage collection after each task skips them."""
    if len(gc.get_objects()) > _GC_FREEZE_THRESHOLD:
        gc.freeze()
