"""Exceptions that abort a job.

By default, bad *data* does not raise: the line is quarantined or the portfolio-month is withheld,
and the job continues. These exceptions are for structural errors, where no result would be
trustworthy, and for runs in strict mode.
"""

from pyspark.sql import DataFrame


class WattledgerError(Exception):
    """Base class for all exceptions raised explicitly by this library."""


class ConfigurationError(WattledgerError, ValueError):
    """A job's parameters, Spark session or configuration files are invalid."""


class InputError(WattledgerError):
    """A table, a provider's files or a required column is missing."""


class IntegrityError(WattledgerError):
    """A result violates an invariant that should hold for any input, and must not be published."""


class WithheldError(WattledgerError):
    """A strict run published nothing because the portfolio-months in ``withheld`` were withheld."""

    def __init__(self, message: str, withheld: DataFrame) -> None:
        super().__init__(message)
        self.withheld = withheld
