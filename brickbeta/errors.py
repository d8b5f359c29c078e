"""Exceptions for job failures that the user can fix."""


class JobError(Exception):
    """A job cannot proceed with the given input, output or configuration."""


class MissingInputError(JobError):
    """An input folder is absent, holds no data files or was not written to the end."""


class MissingBaseMonthError(JobError):
    """A series has no valid value in the base month used for rebasing."""


class UnrecognizedOutputError(JobError):
    """An output path contains something other than the output of a previous run."""
