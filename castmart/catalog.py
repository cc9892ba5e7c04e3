"""Discovery of named queries and streaming jobs, so the CLI and tests don't need a hardcoded registry."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame

from castmart import plans, streaming
from castmart.streaming.runner import Job

Query = Callable[..., DataFrame]


def named_queries() -> dict[str, Query]:
    """Return the public functions in `plans` and `streaming` that take `(spark, data_dir)`, keyed by name."""
    return {
        name: member
        for name, member in _iter_public_members()
        if inspect.isfunction(member)
        and member.__module__.startswith((plans.__name__, streaming.__name__))
        and list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
    }


def marts() -> dict[str, Query]:
    """Return the named queries that can persist their output table to a `target` warehouse."""
    return {
        name: query
        for name, query in named_queries().items()
        if "target" in inspect.signature(query).parameters
    }


def streaming_jobs() -> dict[str, Job]:
    """Return the streaming jobs, keyed by name."""
    return {
        member.name: member
        for _, member in _iter_public_members()
        if isinstance(member, Job)
    }


def _iter_public_members() -> Iterator[tuple[str, object]]:
    for package in (plans, streaming):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            members = vars(importlib.import_module(module.name))
            yield from (
                (name, member)
                for name, member in list(members.items())
                if not name.startswith("_")
            )
