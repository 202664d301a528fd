"""Replays stored tables through a streaming job, as in a backfill."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import datetime, time

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from barspark.functions.clock import date_of, time_literal
from barspark.functions.columns import named_columns
from barspark.schemas import SERIES_KEY
from barspark.session import new_scratch_path
from barspark.sources.files import HadoopFileStore

MIN_SLICES = 3


@dataclass(frozen=True)
class Replay:
    """A table staged in slices, with a ``stream`` that reads the slices delivered so far."""

    stream: DataFrame
    slices: int
    files: HadoopFileStore

    def deliver(self, slice_index: int) -> None:
        """Move a staged slice, if it exists, into the stream's input directory."""
        if any(self.files.find("staged", f"slice={slice_index}")):
            self.files.rename(f"staged/slice={slice_index}", f"inbox/{slice_index}")


def compute_quantile_boundaries(
    df: DataFrame, time_column: str, num_slices: int = MIN_SLICES
) -> list[datetime]:
    """Return the timestamps that split ``df`` into slices of approximately equal size."""
    quantiles = ", ".join(str(index / num_slices) for index in range(1, num_slices))
    return (
        df.selectExpr(
            f"percentile_approx({time_column}, array({quantiles}), {10 * num_slices})"
        ).first()[0]
        or []
    )


def compute_series_boundaries(bars: DataFrame, max_bars: int) -> list[datetime]:
    """Return midnight boundaries that limit each series to ``max_bars`` bars per slice.

    Days are never split, so a single day may exceed the limit. Only the row count of each day's
    largest series is collected to the driver.
    """
    daily_max_df = (
        bars.groupBy(*SERIES_KEY, *named_columns(day=date_of()))
        .count()
        .groupBy("day")
        .max("count")
    )
    boundaries, slice_size = [], 0
    for day, max_count in sorted(daily_max_df.collect()):
        if slice_size and slice_size + max_count > max_bars:
            boundaries.append(datetime.combine(day, time.min))
            slice_size = 0
        slice_size += max_count
    return boundaries


def stage_replay(
    df: DataFrame, time_column: str, boundaries: Iterable[datetime]
) -> Replay:
    """Stage ``df`` in the shared directory, sliced on ``time_column`` with a new slice starting at each boundary."""
    spark = df.sparkSession
    boundaries = set(boundaries)
    replay_dir = new_scratch_path(spark, "replay")
    slice_expr = f"size(filter(array({', '.join(map(time_literal, sorted(boundaries)))}), cut -> cut <= {time_column}))"
    df.selectExpr("*", f"{slice_expr} AS slice").write.partitionBy("slice").parquet(
        f"{replay_dir}/staged"
    )
    stream = spark.readStream.schema(df.schema).parquet(f"{replay_dir}/inbox/*")
    return Replay(stream, len(boundaries) + 1, HadoopFileStore(spark, replay_dir))


def run_available_now(writer: DataStreamWriter) -> None:
    """Start a streaming query from its checkpoint, process all available data and wait for termination."""
    writer.trigger(availableNow=True).start().awaitTermination()


def run_replays(writer: DataStreamWriter, replays: Sequence[Replay]) -> None:
    """Deliver the replays slice by slice, running the query to completion after each slice."""
    for slice_index in range(max(replay.slices for replay in replays)):
        for replay in replays:
            replay.deliver(slice_index)
        run_available_now(writer)
