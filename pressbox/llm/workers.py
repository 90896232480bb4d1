"""Objects that outlive a task in the Python worker that runs it."""

from __future__ import annotations

import sys
from collections.abc import Callable
from types import ModuleType
from typing import TypeVar

from pressbox.functions.shipping import ship_by_value

ship_by_value(__name__)

Kept = TypeVar("Kept")


def kept_by_worker(key: str, make: Callable[[], Kept]) -> Kept:
    """What ``make`` gives, or gave an earlier task of this Python worker under the same ``key``.

    Spark runs many tasks one after another in one worker process, and words that one task has encoded need no
    encoding in the next.  Code that travels with a task is rebuilt for each, so the object is held by a module of the
    process.  Only the latest object is kept, which bounds the memory; a new worker starts with none.
    """
    shelf = sys.modules.setdefault("pressbox_worker_shelf", ModuleType("pressbox_worker_shelf"))
    if getattr(shelf, "key", None) != key:
        shelf.key = shelf.value = None
        shelf.value = make()
        shelf.key = key
    return shelf.value
