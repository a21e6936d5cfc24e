"""Exceptions that callers are expected to handle, and argument validation helpers."""

from collections.abc import Collection


class TallymeansError(Exception):
    """Base class for errors caused by a job's data or environment."""


class BadInputError(TallymeansError):
    """The input contains an invalid record and the job is configured not to skip it."""


class TooFewPointsError(TallymeansError):
    """There are fewer points than initial centers to sample."""


class EmptyClusterError(TallymeansError):
    """A cluster became empty under the ``error`` policy."""


class ModelError(TallymeansError):
    """A model is missing, incomplete or too large to send to every task."""


def require_at_least(minimum: int, **values: int) -> None:
    """Raise ``ValueError`` unless every named value is an integer of at least ``minimum``."""
    for name, value in values.items():
        if isinstance(value, bool) or not isinstance(value, int) or value < minimum:
            raise ValueError(
                f"{name} must be an integer of at least {minimum}, not {value!r}"
            )


def require_choice(name: str, value: str, choices: Collection[str]) -> None:
    """Raise ``ValueError`` unless ``value`` is one of ``choices``."""
    if value not in choices:
        raise ValueError(f"{name} must be one of {', '.join(choices)}, not {value!r}")
