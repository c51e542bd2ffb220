"""Exceptions that a caller or a scheduler is expected to handle."""


class QuilateError(Exception):
    """Base class for all errors that the library raises explicitly."""


class ConfigurationError(QuilateError, ValueError):
    """A parameter, a thresholds file or a data contract is malformed."""


class MissingInputError(QuilateError, FileNotFoundError):
    """A file, table version or run that a job was asked to process doesn't exist."""


class ContractViolationError(QuilateError):
    """A table violates its data contract, so it was not published."""
