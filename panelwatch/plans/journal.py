"""Track the completed steps of a run so that a restart can skip them."""

from __future__ import annotations

import dataclasses
import hashlib
import logging
import re
from collections.abc import Callable, Iterator, Mapping, Set
from functools import partial
from types import CodeType, FunctionType, MethodType

from pyspark.sql import SparkSession

from panelwatch.sources.files import Files

_RUN_DIR_PATTERN = re.compile(r"[0-9]{10}-[0-9a-f]+")
_FINISHED_MARKER = "finished"

log = logging.getLogger(__name__)


class RunJournal:
    """Tracks progress in one numbered directory per run, with an empty marker file per completed step.

    The latest run is resumed if it is unfinished and was started with the same ``description``
    of its inputs and settings. Otherwise a new run is started.
    """

    def __init__(
        self, spark: SparkSession, runs_dir: str, description: str, resume: bool = True
    ):
        self._files = Files(spark)
        digest = hashlib.sha256(description.encode()).hexdigest()[:16]
        last_run = max(
            filter(_RUN_DIR_PATTERN.fullmatch, self._files.names(runs_dir)),
            default="0-",
        )
        last_number, last_digest = last_run.split("-")
        can_resume = (
            resume
            and last_digest == digest
            and not self._files.exists(f"{runs_dir}/{last_run}/{_FINISHED_MARKER}")
        )
        self._run = (
            f"{runs_dir}/{last_run}"
            if can_resume
            else f"{runs_dir}/{int(last_number) + 1:010d}-{digest}"
        )

    def is_done(self, step: str) -> bool:
        """Return whether this run has completed the step, including before a restart."""
        return self._files.exists(f"{self._run}/{step}")

    def step(self, name: str, action: Callable[[], object]) -> None:
        """Run the action unless it is marked done. It runs again if interrupted before the marker is written."""
        if self.is_done(name):
            log.info("skipping %s, which this run has already completed", name)
            return
        self._files.touch(f"{self._run}/{name}.started")
        action()
        self._files.touch(f"{self._run}/{name}")

    def finish(self) -> None:
        """Mark the run as finished so that the next one starts from scratch."""
        self._files.touch(f"{self._run}/{_FINISHED_MARKER}")


def describe(value: object, ancestors: tuple[FunctionType, ...] = ()) -> str:
    """Recursively serialize settings to a fingerprint string, including function bytecode and referenced values.

    Other objects fall back to ``repr``. If that includes a memory address, a run using them is never resumed.
    """
    if isinstance(value, FunctionType):
        if value in ancestors:
            return value.__qualname__
        ancestors, value = (*ancestors, value), _get_function_components(value)
    elif isinstance(value, CodeType):
        value = value.co_code, value.co_consts, value.co_names
    elif isinstance(value, MethodType):
        value = value.__func__, value.__self__
    elif isinstance(value, partial):
        value = value.func, value.args, value.keywords
    elif dataclasses.is_dataclass(type(value)):
        value = {
            field.name: getattr(value, field.name)
            for field in dataclasses.fields(value)
        }
    if not isinstance(value, list | tuple | Mapping | Set):
        return repr(value)
    parts = [
        describe(part, ancestors)
        for part in (value.items() if isinstance(value, Mapping) else value)
    ]
    return f"({', '.join(sorted(parts) if isinstance(value, Set) else parts)})"


def _get_function_components(function: FunctionType) -> tuple:
    """Return a function's code, defaults, closure values and referenced globals.

    Global functions from other modules are represented by their qualified name only.
    """

    def normalize_global(obj: object) -> object:
        is_external = (
            isinstance(obj, FunctionType) and obj.__module__ != function.__module__
        )
        return f"{obj.__module__}.{obj.__qualname__}" if is_external else obj

    closure_vars = [cell.cell_contents for cell in function.__closure__ or ()]
    global_vars = [
        normalize_global(function.__globals__.get(name))
        for name in _iter_referenced_names(function.__code__)
    ]
    return (
        function.__code__,
        function.__defaults__,
        function.__kwdefaults__,
        closure_vars,
        global_vars,
    )


def _iter_referenced_names(code: CodeType) -> Iterator[str]:
    yield from code.co_names
    for const in code.co_consts:
        if isinstance(const, CodeType):
            yield from _iter_referenced_names(const)
