"""Exceptions that abort a job before it modifies any output."""


class WiredeskError(Exception):
    """Base class for errors explicitly raised by jobs."""


class MissingInputError(WiredeskError):
    """A required folder, file or table is missing or empty."""


class BadInputError(WiredeskError):
    """An input exists but has an unsupported schema or format."""


class SetupError(WiredeskError):
    """The session or job configuration is invalid or unsafe."""
