"""Run a job's streams, either until the backlog is processed or continuously."""

import time
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from functools import partial

from tierline.session import batched_listing, settings, run_concurrently
from tierline.streaming.runs import StreamRun
from tierline.streaming.sinks import Sinks
from tierline.streaming.triggers import Trigger, available_now, on_arrival
from tierline.tables.warehouse import Warehouse

# Starts streams one at a time, each reading the output of the previous one.
Chain = Callable[[Sinks], Iterator[StreamRun]]

# By default, an idle stream lists its source every 10 ms.
_SLOW_POLLING_CONF = {"spark.sql.streaming.pollingDelay": "1s"}


@dataclass(frozen=True)
class RunningJob:
    """A job's long-running streams in dependency order, upstream first."""

    runs: Sequence[StreamRun]

    def wait_until_idle(self) -> None:
        """Block until all currently available data has propagated to every table."""
        for run in self.runs:
            run.wait_until_idle()

    def wait(self) -> None:
        """Block until any stream terminates, raising its exception if it failed."""
        while not (
            terminated_runs := [run for run in self.runs if not run.query.isActive]
        ):
            time.sleep(1)
        terminated_runs[0].finish()


@dataclass(frozen=True)
class Job:
    """Independent chains of streams that write to one warehouse."""

    warehouse: Warehouse
    chains: Sequence[Chain]

    def run_backlog(self, trigger: Trigger = available_now) -> None:
        """Process the backlog through every stream, then stop. `trigger` must be self-terminating."""

        def run_chain(chain: Chain) -> None:
            for run in chain(Sinks(self.warehouse, trigger)):
                run.finish()

        with batched_listing(self.warehouse.spark):
            run_concurrently(
                self.warehouse.spark,
                [partial(run_chain, chain) for chain in self.chains],
            )

    @contextmanager
    def running(self, trigger: Trigger = on_arrival) -> Iterator[RunningJob]:
        """Keep all streams running until the context exits. `trigger` must not be self-terminating."""
        spark = self.warehouse.spark
        sinks = Sinks(self.warehouse, trigger)
        with batched_listing(spark), settings(
            spark, _SLOW_POLLING_CONF
        ), ExitStack() as stack:
            yield RunningJob(
                [
                    stack.enter_context(run)
                    for chain in self.chains
                    for run in chain(sinks)
                ]
            )
