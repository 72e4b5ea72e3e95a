"""Exceptions raised for missing or invalid job input."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import PySparkException


class LakeError(Exception):
    """Base class for errors raised by this library."""


class NoInputError(LakeError):
    """A required input folder is missing or contains no usable data."""


class LandingError(LakeError):
    """Some export files did not arrive in the raw zone."""


class InvalidDataError(LakeError):
    """The input data is invalid, so the failure is not retryable."""


@contextmanager
def reporting_bad_data() -> Iterator[None]:
    """Re-raise Spark task failures caused by invalid values as `InvalidDataError`."""
    try:
        yield
    except PySparkException as error:
        if error.getCondition() == "USER_RAISED_EXCEPTION":
            raise InvalidDataError(
                error.getMessageParameters()["errorMessage"]
            ) from error
        raise
