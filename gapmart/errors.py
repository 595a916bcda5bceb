"""Exceptions for expected job failures."""


class GapmartError(Exception):
    """Base class that lets callers distinguish expected failures from unexpected errors."""


class MissingInputError(GapmartError):
    """A required table, column, setting or upstream step is missing."""


class RejectedRowsError(GapmartError):
    """A strict-mode run found rows that would otherwise have been quarantined."""


class StaleKeysError(GapmartError):
    """A table references, or would end up referencing, dimension keys that were reassigned."""


class NotConvergedError(GapmartError):
    """An iterative fit reached its iteration limit before meeting the requested tolerance."""
