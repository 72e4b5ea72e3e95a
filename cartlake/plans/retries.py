"""Retry policies for batch job stages. Spark retries lost tasks itself; these cover longer outages."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass, replace
from time import sleep
from typing import TypeVar

from cartlake.errors import InvalidDataError

log = logging.getLogger(__name__)

Result = TypeVar("Result")


@dataclass(frozen=True)
class RetryPolicy:
    """The maximum number of retries after the first failure, and the delay before each retry."""

    retries: int = 0
    delay_seconds: float = 0

    def run(self, label: str, action: Callable[[], Result]) -> Result:
        """Run `action` with retries and return its result or raise its last error. Never retry `InvalidDataError`."""
        for _ in range(self.retries):
            try:
                return action()
            except InvalidDataError:
                raise
            except Exception as error:
                log.warning(
                    "%s failed, trying again in %g s: %s",
                    label,
                    self.delay_seconds,
                    format_error(error),
                )
                sleep(self.delay_seconds)
        return action()


@dataclass(frozen=True)
class StageRetryPolicies:
    """The retry policy for each stage. Stages that access storage use a delay to give it time to recover."""

    load: RetryPolicy = RetryPolicy(retries=2, delay_seconds=30)
    clean: RetryPolicy = RetryPolicy(retries=1)
    metrics: RetryPolicy = RetryPolicy(retries=1)
    write: RetryPolicy = RetryPolicy(retries=2, delay_seconds=45)

    def without_delays(self) -> StageRetryPolicies:
        """Return a copy with the same retry counts and no delays."""
        return StageRetryPolicies(
            **{
                stage: replace(policy, delay_seconds=0)
                for stage, policy in vars(self).items()
            }
        )


def format_error(error: BaseException) -> str:
    """Format an error as a single line, without the JVM stack trace."""
    message = str(error).partition("\n\tat ")[0].partition("JVM stacktrace")[0]
    return f"{type(error).__name__}: {' '.join(message.split())}"
