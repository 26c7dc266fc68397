"""Exceptions that jobs raise instead of publishing an incorrect or empty table."""


class JobError(Exception):
    """Base class for fatal job errors. The message explains what to fix."""


class MissingInputError(JobError):
    """A required table, file or release is missing or empty."""


class SchemaError(JobError):
    """An input is missing a required column."""


class MalformedRecordError(JobError):
    """A record in a text file has the wrong number of fields, or a value of the wrong type."""


class WithheldOutputError(JobError):
    """A result was computed but failed validation, so nothing was written."""
