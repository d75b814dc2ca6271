"""Exceptions that fail a job. Individual bad records are dropped, nulled or quarantined instead."""


class InputError(RuntimeError):
    """An input is missing, lacks a required column or contains no usable data."""


class KeyViolationError(ValueError):
    """A batch was rejected because it contains null or duplicate keys."""


class ConcurrentWriteError(RuntimeError):
    """Another writer committed first. Nothing was changed, so the job is safe to retry."""


class ConvergenceError(RuntimeError):
    """An iterative fit reached its iteration limit without converging."""
