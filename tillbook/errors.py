"""Errors that stop a job before it has written anything."""


class InputError(Exception):
    """The job's input is missing or invalid."""


class MissingInputError(InputError, FileNotFoundError):
    """A required table, file or day is missing."""


class MalformedInputError(InputError, ValueError):
    """A required file exists but cannot be parsed."""
