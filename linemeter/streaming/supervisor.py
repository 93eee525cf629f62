"""Supervise streaming jobs: log batch progress, report failures and restart failed jobs.

Spark notifies a listener of every completed batch and terminated query. The listener only enqueues
these events, so it never blocks Spark. The supervisor handles them on its own thread.
"""

import logging
import threading
import time
from collections import Counter
from collections.abc import Mapping
from contextlib import suppress
from dataclasses import dataclass, field, replace
from datetime import timedelta
from queue import Empty, SimpleQueue
from typing import NamedTuple, Self

from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener
from pyspark.sql.streaming.listener import StreamingQueryProgress

from linemeter.streaming.progress import ProgressEntry, ObservedTopic, ProgressLog
from linemeter.streaming.runner import Run
from linemeter.streaming.suite import (
    CoreJobs,
    JobsFailedError,
    JobWithOutput,
    require_isolated_jobs,
)

log = logging.getLogger(__name__)

MAX_RESTARTS = 3
RESTART_DELAY = timedelta(seconds=10)

# A busy listener bus may drop events, so queries are also polled at this interval, in seconds.
_LOOK_EVERY = 5.0


class _QueryEvent(NamedTuple):
    """A progress, catch-up or termination event for one query run."""

    run_id: str
    progress: StreamingQueryProgress | None = None
    has_caught_up: bool = False
    has_ended: bool = False


class _QueryEventListener(StreamingQueryListener):
    def __init__(self, event_queue: SimpleQueue):
        self._news = event_queue

    def onQueryStarted(self, event) -> None:
        """Do nothing: the supervisor already tracks the queries that it starts."""

    def onQueryProgress(self, event) -> None:
        self._news.put(_QueryEvent(str(event.progress.runId), event.progress))

    def onQueryTerminated(self, event) -> None:
        self._news.put(_QueryEvent(str(event.runId), has_ended=True))


class Supervisor:
    """Context manager that runs named jobs concurrently and stops them on exit.

    Call ``watch`` or ``catch_up`` inside the ``with`` block. A job that fails, at startup or later,
    is logged immediately and restarted from its checkpoint with exponential backoff: the delay
    starts at ``pause`` and doubles with each failure. Other jobs keep running. If a job fails again
    after ``restarts`` restarts, ``JobsFailedError`` is raised. A new supervisor appends to the same
    log and starts with a fresh restart budget.
    """

    def __init__(
        self,
        jobs: Mapping[str, tuple[JobWithOutput, Run]],
        progress_log: ProgressLog,
        restarts: int = MAX_RESTARTS,
        pause: timedelta = RESTART_DELAY,
    ):
        require_isolated_jobs(progress_log.spark, jobs.values())
        self._jobs = jobs
        self._progress = progress_log
        self._restarts = restarts
        self._pause = pause
        self._news: SimpleQueue[_QueryEvent] = SimpleQueue()
        self._listener = _QueryEventListener(self._news)
        self._starts = Counter(progress_log.starts())
        self._deaths = Counter()
        self._running: dict[str, tuple[str, StreamingQuery]] = {}
        self._start_at = dict.fromkeys(jobs, time.monotonic())
        self._look_at = time.monotonic() + _LOOK_EVERY
        self._seen_inactive: set[str] = set()
        self._caught_up: set[str] = set()
        self._last_batch: dict[str, int] = {}
        self._unsaved: list[ProgressEntry] = []
        self._given_up: dict[str, Exception] = {}
        self._is_closing = False

    def __enter__(self) -> Self:
        self._progress.spark.streams.addListener(self._listener)
        return self

    def __exit__(self, exc_type: type[BaseException] | None, *_) -> None:
        self._is_closing = True
        try:
            for _, query in self._running.values():
                query.stop()
            while self._running:
                self._start_at.clear()
                self._take_news()
        finally:
            self._progress.spark.streams.removeListener(self._listener)
        self._save()
        if self._given_up and not exc_type:
            raise JobsFailedError(self._given_up)

    def watch(self) -> None:
        """Supervise until all jobs terminate. Unbounded jobs make this block indefinitely."""
        while self._running or self._start_at:
            self._step()

    def catch_up(self) -> None:
        """Supervise until every job has processed all available input and its progress is logged."""

        def await_catch_up(run_id: str, query: StreamingQuery) -> None:
            with suppress(StreamingQueryException):
                # The first call may return early because of a source poll that began just before it.
                query.processAllAvailable()
                query.processAllAvailable()
                # The listener may not have received the latest progress events yet.
                for progress in query.recentProgress:
                    self._news.put(_QueryEvent(run_id, progress))
                self._news.put(_QueryEvent(run_id, has_caught_up=query.isActive))

        awaited_run_ids, self._caught_up = set(), set()
        while self._start_at or not self._caught_up.issuperset(self._running):
            for run_id in self._running.keys() - awaited_run_ids:
                awaited_run_ids.add(run_id)
                query = self._running[run_id][1]
                threading.Thread(
                    target=await_catch_up, args=(run_id, query), daemon=True
                ).start()
            self._step()

    def _step(self) -> None:
        if due_jobs := [
            name
            for name, start_time in self._start_at.items()
            if start_time <= time.monotonic()
        ]:
            for name in due_jobs:
                self._start(name)
        else:
            self._take_news()
        if self._given_up:
            raise JobsFailedError(self._given_up)
        try:
            self._save()
        except Exception as error:
            log.error(
                "the progress log could not be written, and will be tried again: %s",
                error,
            )

    def _start(self, name: str) -> None:
        del self._start_at[name]
        self._starts[name] += 1
        self._unsaved.append(ProgressEntry(name, self._starts[name], "start"))
        job, run = self._jobs[name]
        try:
            query = job.start(run)
        except Exception as error:
            self._bury(name, error)
        else:
            self._running[query.runId] = (name, query)

    def _take_news(self) -> None:
        """Wait for an event or the next scheduled start or poll, then drain the event queue."""
        timeout = max(
            min([self._look_at, *self._start_at.values()]) - time.monotonic(), 0
        )
        with suppress(Empty):
            self._act_on(self._news.get(timeout=timeout))
            while True:
                self._act_on(self._news.get_nowait())
        if time.monotonic() >= self._look_at:
            # By the second poll, any pending events for an inactive query have had time to arrive.
            for run_id in self._seen_inactive:
                self._act_on(_QueryEvent(run_id, has_ended=True))
            self._seen_inactive = {
                run_id
                for run_id, (_, query) in self._running.items()
                if not query.isActive
            }
            self._look_at = time.monotonic() + _LOOK_EVERY

    def _act_on(self, event: _QueryEvent) -> None:
        if event.run_id not in self._running:
            return
        name, query = self._running[event.run_id]
        if event.progress is not None and self._is_new_batch(event.progress):
            self._last_batch[event.run_id] = event.progress.batchId
            self._unsaved.append(
                ProgressEntry.of_batch(name, self._starts[name], event.progress)
            )
        if event.has_caught_up:
            self._caught_up.add(event.run_id)
        if event.has_ended:
            del self._running[event.run_id]
            if error := query.exception():
                self._bury(name, error)
            elif self._jobs[name][1].every and not self._is_closing:
                self._bury(name, RuntimeError("it was stopped from outside"))

    def _is_new_batch(self, progress: StreamingQueryProgress) -> bool:
        """Return whether a new batch ran. Spark also reports progress for idle triggers."""
        is_new = progress.batchId > self._last_batch.get(str(progress.runId), -1)
        return is_new and "addBatch" in progress.durationMs

    def _bury(self, name: str, error: Exception) -> None:
        log.error("%s has died in its start %d: %s", name, self._starts[name], error)
        self._unsaved.append(
            ProgressEntry(name, self._starts[name], "death", error=str(error))
        )
        if self._deaths[name] < self._restarts:
            backoff = self._pause * 2 ** self._deaths[name]
            self._start_at[name] = time.monotonic() + backoff.total_seconds()
        else:
            self._given_up[name] = error
        self._deaths[name] += 1

    def _save(self) -> None:
        if self._unsaved:
            self._progress.append(self._unsaved)
            self._unsaved = []


@dataclass(frozen=True)
class SupervisedCoreJobs(CoreJobs):
    """Runs all six core jobs under a supervisor that logs progress and restarts failed jobs."""

    log_folder: str = field(kw_only=True)
    restarts: int = MAX_RESTARTS
    pause_seconds: float = RESTART_DELAY.total_seconds()

    @property
    def progress(self) -> ProgressLog:
        """The progress log for this run and all previous runs."""
        return ProgressLog(self.calls.spark, self.log_folder)

    def supervisor(self, run: Run) -> Supervisor:
        """Create a supervisor for the jobs, using the same checkpoints as an unsupervised run."""
        topics = {
            name: ObservedTopic(getattr(self, name))
            for name in ("calls", "charges", "churn")
        }
        jobs = replace(self, **topics).planned(run)
        restart_delay = timedelta(seconds=self.pause_seconds)
        return Supervisor(jobs, self.progress, self.restarts, restart_delay)

    def run(self, run: Run) -> None:
        """Run and supervise all jobs until they terminate or one exceeds its restart limit."""
        with self.supervisor(run) as supervisor:
            supervisor.watch()
