"""Progress callbacks for running jobs."""

import logging
from collections.abc import Callable

log = logging.getLogger(__name__)

# Called with the step name after each write commits. Raising an exception stops the job at that step.
StepListener = Callable[[str], None]


class Stopped(Exception):
    """Raised to deliberately stop a job between writes."""


def log_step(step: str) -> None:
    log.info("stored %s", step)


def stop_after(last_step: str) -> StepListener:
    """Return a listener that stops the job after ``last_step``, for testing failure recovery."""

    def listener(step: str) -> None:
        log_step(step)
        if step == last_step:
            raise Stopped(step)

    return listener
