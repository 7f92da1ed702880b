"""Watch a stream of station reports for stations that fall silent.

What is kept of a station are the stretches in which it reported without a long gap, not its
reports. A late report extends a stretch, joins two or starts a new one, so any order of
arrival leads to the same stretches, and the outages are what lies between them.
"""

from __future__ import annotations

import sys
import uuid
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from isobar.functions.scalars import canonical_timestamp
from isobar.operators.timeseries import epoch_seconds
from isobar.session import move_into_place, path_exists

cloudpickle.register_pickle_by_value(sys.modules[__name__])

LIMIT = 2 * 3600
"""Seconds between reports beyond which a station was out."""
_CHANGE = "STATION string, last bigint, next bigint, gone boolean"


def add_report(starts: list[int], ends: list[int], time: int, limit: int = LIMIT) -> None:
    """Add a report to the sorted stretches from ``starts`` to ``ends``, which lie more than ``limit`` apart."""
    first = bisect_left(ends, time - limit)  # the stretches from here to before ``last`` touch the report
    last = bisect_right(starts, time + limit)
    if first < last:
        starts[first:last] = [min(starts[first], time)]
        ends[first:last] = [max(ends[last - 1], time)]
    else:
        starts.insert(first, time)
        ends.insert(first, time)


def _silences(starts: list[int], ends: list[int]) -> dict[int, int | None]:
    """The last report of every stretch and the next report after it, none after the last."""
    return dict(zip(ends, [*starts[1:], None]))


def _changes(key: tuple, batches: Iterable[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    starts, ends = ([*x] for x in state.get) if state.exists else ([], [])
    before = _silences(starts, ends)
    for pdf in batches:
        for time in pdf["time"].drop_duplicates():
            add_report(starts, ends, int(time))
    state.update((starts, ends))
    after = _silences(starts, ends)
    rows = [(key[0], last, after.get(last), last not in after) for last in before.keys() | after.keys() if last not in before or last not in after or before[last] != after[last]]
    yield pd.DataFrame(rows, columns=["STATION", "last", "next", "gone"]).astype({"last": "int64", "next": "Int64", "gone": bool})


def watch_outages(reports: DataFrame, store: str, trigger: dict | None = None) -> StreamingQuery:
    """Start the stream that records in ``store`` how each batch of ``reports`` changes the outages.

    ``reports`` is a stream with ``STATION`` and ``DATE``. Rows whose DATE isn't a real
    ``yyyy-MM-ddTHH:mm:ss`` time are ignored, and repeated reports count once. A batch writes only what it
    changed, and a batch that is there already isn't written again. The stream's checkpoint is part of the
    store, so the next run goes on from there. Read the result with :func:`outages`.
    """
    time = epoch_seconds(canonical_timestamp("DATE")).cast("bigint")
    timed = reports.select("STATION", time.alias("time")).where("STATION IS NOT NULL AND time IS NOT NULL")
    changes = timed.groupBy("STATION").applyInPandasWithState(_changes, _CHANGE, "starts array<bigint>, ends array<bigint>", "update", "NoTimeout")

    def write(batch: DataFrame, batch_id: int) -> None:
        target, stage = f"{store}/changes/batch={batch_id}", f"{store}/staged/{batch_id}-{uuid.uuid4().hex}"
        if not path_exists(batch.sparkSession, target):
            batch.write.parquet(stage)
            move_into_place(batch.sparkSession, stage, target)

    writer = changes.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", f"{store}/checkpoint")
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def outages(spark: SparkSession, store: str) -> DataFrame:
    """All outages known so far: ``STATION, last_date, next_date, hours``.

    ``next_date`` is null while a station is silent; its ``hours`` then run to the newest report of any station.
    """
    log = spark.read.schema(_CHANGE + ", batch bigint").parquet(f"{store}/changes")
    known = log.groupBy("STATION", "last").agg(F.max_by(F.struct("next", "gone"), "batch").alias("r")).select("STATION", "last", "r.*").where("NOT gone")
    newest = known.agg(F.max("last")).first()[0]
    seconds = F.coalesce("next", F.lit(newest)) - F.col("last")

    def date(seconds: str) -> F.Column:
        start = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
        return F.date_format(start + F.make_dt_interval(secs=F.col(seconds)), "yyyy-MM-dd'T'HH:mm:ss")

    return known.where(seconds > LIMIT).select("STATION", date("last").alias("last_date"), date("next").alias("next_date"), (seconds / 3600).alias("hours"))
