"""Custom exceptions raised by the library."""


class TillhouseError(Exception):
    """Base class for all Tillhouse exceptions."""


class ConfigError(TillhouseError, ValueError):
    """A setting or argument is unknown, is out of range or conflicts with another."""


class InputError(TillhouseError, ValueError):
    """An input is missing, is unreadable or lacks a required column."""


class DataCheckError(TillhouseError):
    """A result failed a data quality check and was not published."""


class ConcurrentWriteError(TillhouseError):
    """A concurrent writer modified the table first."""
