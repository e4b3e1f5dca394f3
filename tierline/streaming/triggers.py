"""Triggers that control when micro-batches run. Every streaming job takes one as a parameter."""

from collections.abc import Callable

from pyspark.sql.streaming import DataStreamWriter

Trigger = Callable[[DataStreamWriter], DataStreamWriter]


def available_now(writer: DataStreamWriter) -> DataStreamWriter:
    """Process the backlog in as many batches as the source's rate limits require, then stop."""
    return writer.trigger(availableNow=True)


def once(writer: DataStreamWriter) -> DataStreamWriter:
    """Process the backlog in a single batch, ignoring the source's rate limits, then stop."""
    return writer.trigger(once=True)


def on_arrival(writer: DataStreamWriter) -> DataStreamWriter:
    """Run indefinitely, starting a batch as soon as data is available."""
    return writer


def every(interval: str) -> Trigger:
    """Return a trigger that runs indefinitely, starting a batch every `interval`, such as `10 seconds`."""
    return lambda writer: writer.trigger(processingTime=interval)
