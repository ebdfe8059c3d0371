"""Fault injection for simulating a failure partway through a job."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from types import ModuleType

import pytest

_MESSAGE = "stopped by the test"


@contextmanager
def stopped_at(
    module: ModuleType, name: str, call: int = 1, after: bool = False
) -> Iterator[None]:
    """Patch a function to raise on call number ``call``, and assert the block raises that error.

    If ``after`` is true, the original function runs before the error is raised.
    """
    original = getattr(module, name)
    call_counter = count(1)

    def inject_failure(*args, **kwargs):
        if next(call_counter) != call:
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise RuntimeError(_MESSAGE)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match=_MESSAGE
    ):
        patch.setattr(module, name, inject_failure)
        yield
