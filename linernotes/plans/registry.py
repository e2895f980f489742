"""Registry for looking up plans by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from linernotes.plans import (
    audits,
    cleaning,
    exploration,
    hierarchy,
    learning,
    linking,
    loading,
    modeling,
    reconciliation,
    reports,
    streams,
    upkeep,
)

Plan = Callable[..., DataFrame]

_MODULES = (
    loading,
    cleaning,
    modeling,
    audits,
    hierarchy,
    reports,
    reconciliation,
    linking,
    learning,
    streams,
    upkeep,
    exploration,
)


def all_plans() -> dict[str, Plan]:
    """Return the plan modules' public functions by name, in topic and then definition order."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def topic_of(plan: Plan) -> str:
    """Return the unqualified name of the module that defines the plan."""
    return plan.__module__.rpartition(".")[2]
