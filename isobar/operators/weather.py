"""Weather over time: storms and monthly climate reports.

Reports are reduced to one per station and time before anything runs along a
station's time axis, so a window holds at most a station's distinct report
times, however often files repeat them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from isobar.functions.scalars import canonical_timestamp, to_number
from isobar.operators.timeseries import epoch_seconds


def timed_reports(obs: DataFrame, *types: str) -> DataFrame:
    """Records of the given report types (spaces trimmed) whose DATE is exactly a real ``yyyy-MM-ddTHH:mm:ss`` time."""
    return obs.where(F.trim("REPORT_TYPE").isin(*types) & canonical_timestamp("DATE").isNotNull())


def storm_events(obs: DataFrame, gap_hours: float = 6.0) -> DataFrame:
    """Each station's storms: wet hourly reports at most ``gap_hours`` apart from one to the next.

    Records with one STATION and DATE are one report, whose amount is the greatest
    numeric HourlyPrecipitation among them; trace and flagged cells are no amount.
    Returns ``STATION, first_date, last_date, wet_reports, total, peak``.
    """
    wet = (
        timed_reports(obs, "FM-15").groupBy("STATION", "DATE")
        .agg(F.max(to_number("HourlyPrecipitation")).alias("amount"))
        .where("amount > 0")
        .withColumn("_t", epoch_seconds(canonical_timestamp("DATE")))
    )
    order = Window.partitionBy("STATION").orderBy("_t")
    starts = F.coalesce(F.col("_t") - F.lag("_t").over(order) > int(gap_hours * 3600), F.lit(True))
    storms = wet.withColumn("_start", starts.cast("int")).withColumn("_storm", F.sum("_start").over(order))
    return storms.groupBy("STATION", "_storm").agg(
        F.min("DATE").alias("first_date"), F.max("DATE").alias("last_date"), F.count(F.lit(1)).alias("wet_reports"),
        F.sum("amount").alias("total"), F.max("amount").alias("peak"),
    ).drop("_storm")


def monthly_climate_report(obs: DataFrame) -> DataFrame:
    """Per station and month: highs, lows and rain from daily summaries, beside the reported monthly mean.

    Repeated summaries of a day are averaged and count as one day. Months without a
    daily summary give no row. One scan and two partial aggregates, without a join.
    """
    daily = F.trim("REPORT_TYPE") == "SOD"

    def of_day(field: str) -> F.Column:
        return F.avg(F.when(daily, to_number(field)))

    reported = F.when(~daily, to_number("MonthlyMeanTemperature"))
    days = timed_reports(obs, "SOD", "SOM").groupBy("STATION", F.substring("DATE", 1, 10).alias("day")).agg(
        F.max(daily).alias("has_day"),
        of_day("DailyMaximumDryBulbTemperature").alias("high"),
        of_day("DailyMinimumDryBulbTemperature").alias("low"),
        of_day("DailyPrecipitation").alias("rain"),
        F.sum(reported).alias("reported_sum"), F.count(reported).alias("reported_n"),
    )
    return days.groupBy("STATION", F.substring("day", 1, 7).alias("month")).agg(
        F.count_if("has_day").alias("days"),
        F.avg("high").alias("mean_high"), F.avg("low").alias("mean_low"),
        F.count_if(F.col("high") > 90).alias("days_above_90"), F.count_if(F.col("low") < 32).alias("days_below_32"),
        F.sum("rain").alias("precipitation"),
        (F.sum("reported_sum") / F.nullif(F.sum("reported_n"), F.lit(0))).alias("reported_mean"),
    ).where("days > 0")
