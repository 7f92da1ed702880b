"""Learned models over hourly observations, trained and applied with Spark ML.

Features are native column expressions; training uses MLlib estimators, whose
statistics are computed with distributed tree aggregation, so neither
training nor scoring collects the data. Per-station baselines are grouped
sketches (mergeable percentile summaries), which combine on the map side even
for a station holding a large share of the rows.
"""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Imputer, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from isobar.functions.scalars import canonical_timestamp, lat_key, lcd_timestamp, lon_key, to_number
from isobar.operators.readings import drop_header_rows
from isobar.operators.timeseries import epoch_seconds, time_buckets
from isobar.operators.weather import timed_reports
from isobar.schema import DRY_BULB


def holdout(key: Column, fraction: float = 0.2, seed: int = 7) -> Column:
    """Deterministic train/test split: true for the held-out share of keys."""
    return F.pmod(F.xxhash64(F.lit(seed), key), F.lit(10_000)) < int(fraction * 10_000)


def magnus_temperature_f(dew_point_f: Column, humidity_pct: Column) -> Column:
    """Air temperature (F) implied by dew point (F) and relative humidity (%), Magnus formula."""
    a, b = 17.62, 243.12
    td = (dew_point_f - 32.0) * 5.0 / 9.0
    alpha = F.lit(a) * td / (F.lit(b) + td) - F.log(humidity_pct / 100.0)
    t_c = F.lit(b) * alpha / (F.lit(a) - alpha)
    return F.when((humidity_pct > 0) & (humidity_pct <= 100), t_c * 9.0 / 5.0 + 32.0)


def is_hourly() -> Column:
    """Whether a record is a routine, special or synoptic report."""
    return F.coalesce(F.trim(F.col("REPORT_TYPE")).isin("FM-15", "FM-16", "FM-12"), F.lit(False))


def hourly_features(obs: DataFrame) -> DataFrame:
    """Routine and special hourly reports with numeric features and the time of day and year."""
    return _features(drop_header_rows(obs).where(is_hourly()), lcd_timestamp("DATE"))


def _features(rows: DataFrame, ts: Column) -> DataFrame:
    hour = F.hour(ts) + F.minute(ts) / 60.0
    doy = F.dayofyear(ts)
    return rows.select(
        "STATION",
        "DATE",
        lat_key().alias("lat"),
        lon_key().alias("lon"),
        ts.alias("ts"),
        to_number(DRY_BULB).alias("temperature"),
        to_number("HourlyDewPointTemperature").alias("dew_point"),
        to_number("HourlyRelativeHumidity").alias("humidity"),
        to_number("HourlyStationPressure").alias("pressure"),
        F.sin(F.lit(2 * math.pi) * hour / 24.0).alias("hour_sin"),
        F.cos(F.lit(2 * math.pi) * hour / 24.0).alias("hour_cos"),
        F.sin(F.lit(2 * math.pi) * doy / 365.25).alias("doy_sin"),
        F.cos(F.lit(2 * math.pi) * doy / 365.25).alias("doy_cos"),
    ).where(F.col("ts").isNotNull())


IMPUTATION_INPUTS = ["dew_point", "humidity", "pressure", "magnus", "hour_sin", "hour_cos", "doy_sin", "doy_cos"]


def _imputation_model(known: DataFrame):
    """Mean imputation of absent inputs and a linear model of temperature, fitted to ``known`` readings.

    An input that no known reading has is left out.
    """
    given = known.select(*(F.count(c).alias(c) for c in IMPUTATION_INPUTS)).first()
    inputs = [c for c in IMPUTATION_INPUTS if given[c]]
    stages = [
        Imputer(inputCols=inputs, outputCols=[f"{c}_known" for c in inputs]),
        VectorAssembler(inputCols=[f"{c}_known" for c in inputs], outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="temperature", regParam=1e-4, solver="normal"),
    ]
    return Pipeline(stages=stages).fit(known)


def _imputation_features(obs: DataFrame) -> DataFrame:
    """Features of hourly reports and of any others with a dry-bulb reading, if DATE is a real ``yyyy-MM-ddTHH:mm:ss`` time."""
    rows = drop_header_rows(obs).where(is_hourly() | to_number(DRY_BULB).isNotNull())
    return _features(rows, canonical_timestamp("DATE")).withColumn("magnus", magnus_temperature_f(F.col("dew_point"), F.col("humidity")))


def temperature_imputation(obs: DataFrame) -> DataFrame:
    """Fit a linear model of dry-bulb temperature and fill missing readings.

    Features: dew point, relative humidity, station pressure, the Magnus
    temperature implied by dew point and humidity, and the time of day and
    year as sine/cosine pairs; an absent one counts as its mean. All known
    readings train the model. Returns one row per report: ``STATION, DATE, lat,
    lon, observed, predicted, filled, imputed``.
    """
    # The feature table is small (a few numbers per report) and is read for
    # fitting and scoring, so it is kept in memory and spilled under pressure.
    feats = _imputation_features(obs).persist(StorageLevel.MEMORY_AND_DISK)
    scored = _imputation_model(feats.where(F.col("temperature").isNotNull())).transform(feats)
    return scored.select(
        "STATION", "DATE", "lat", "lon", F.col("temperature").alias("observed"), F.col("prediction").alias("predicted"),
        F.coalesce("temperature", "prediction").alias("filled"), F.col("temperature").isNull().alias("imputed"),
    )


def temperature_imputation_metrics(obs: DataFrame) -> DataFrame:
    """Held-out error of the imputation model, beside that of predicting the training mean.

    Readings of every fifth day of the month are held out; the others train.
    Returns one row: ``train``, ``held_out``, ``model_rmse``, ``baseline_rmse``,
    the errors null if either side is empty.
    """
    feats = _imputation_features(obs).where(F.col("temperature").isNotNull()).withColumn("held", F.dayofmonth("ts") % 5 == 0)
    feats = feats.persist(StorageLevel.MEMORY_AND_DISK)
    train, test = feats.where(~F.col("held")), feats.where("held")
    counts = feats.agg(F.count_if(~F.col("held")).alias("train"), F.count_if("held").alias("held_out"))
    n = counts.first()
    if not n["train"] or not n["held_out"]:
        return counts.select("train", "held_out", F.lit(None).cast("double").alias("model_rmse"), F.lit(None).cast("double").alias("baseline_rmse"))
    mean = train.agg(F.avg("temperature")).first()[0]

    def error(guess: Column) -> Column:
        return F.sqrt(F.avg(F.pow(F.col("temperature") - guess, 2)))

    return _imputation_model(train).transform(test).agg(
        F.lit(n["train"]).alias("train"), F.count(F.lit(1)).alias("held_out"),
        error(F.col("prediction")).alias("model_rmse"), error(F.lit(mean)).alias("baseline_rmse"),
    )


def season_of(ts: Column) -> Column:
    """Meteorological season of a timestamp: DJF, MAM, JJA or SON."""
    m = F.month(ts)
    return (
        F.when(m.isin(12, 1, 2), "DJF").when(m.isin(3, 4, 5), "MAM").when(m.isin(6, 7, 8), "JJA").otherwise("SON")
    )


def reading_anomalies(obs: DataFrame, threshold: float = 3.5, min_readings: int = 20) -> DataFrame:
    """Flag dry-bulb readings unusual for their station, season and hour of day.

    The model of a group of readings is the median and the median absolute
    deviation, from mergeable percentile sketches. A reading is held against
    the narrowest group with ``min_readings`` readings or more: its station,
    season and hour; its station and season; its season and hour at all
    stations; or all readings. Its robust score is ``0.6745 * (x - median) / MAD``,
    and it is an anomaly when the score's magnitude exceeds ``threshold``.
    """
    feats = hourly_features(obs).where(F.col("temperature").isNotNull())
    feats = feats.withColumn("season", season_of(F.col("ts"))).withColumn("hour", F.hour("ts")).withColumn("every", F.lit(1))
    # The features are read for each group's centre and spread and for scoring; keep them.
    feats = feats.persist(StorageLevel.MEMORY_AND_DISK)
    scored, found = feats, []
    for k, keys in enumerate((["STATION", "season", "hour"], ["STATION", "season"], ["season", "hour"], ["every"])):
        centre = feats.groupBy(*keys).agg(F.percentile_approx("temperature", 0.5, 10000).alias("median"), F.count(F.lit(1)).alias("readings"))
        if keys != ["every"]:
            centre = centre.where(F.col("readings") >= min_readings)
        # There are as many groups as stations ask for, so these must not be sent whole to every executor.
        near = (lambda df: df.hint("merge")) if "STATION" in keys else F.broadcast
        off = feats.join(near(centre), keys).withColumn("_ad", F.abs(F.col("temperature") - F.col("median")))
        model = off.groupBy(*keys, "median", "readings").agg(F.percentile_approx("_ad", 0.5, 10000).alias("mad"))
        model = model.select(*keys, F.struct(F.lit(" ".join(keys)).alias("group"), "median", "mad", "readings").alias(f"_m{k}"))
        scored = scored.join(near(model), keys, "left")
        found.append(F.col(f"_m{k}"))
    scored = scored.withColumn("_m", F.coalesce(*found))
    score = F.lit(0.6745) * (F.col("temperature") - F.col("_m.median")) / F.nullif(F.col("_m.mad"), F.lit(0.0))
    return scored.select(
        "STATION", "DATE", "lat", "lon", "season", "hour", F.col("temperature").alias("value"),
        F.col("_m.median").alias("expected"), F.col("_m.mad").alias("mad"), F.col("_m.readings").alias("readings"),
        score.alias("score"), F.coalesce(F.abs(score) > threshold, F.col("temperature") != F.col("_m.median")).alias("anomaly"), F.col("_m.group").alias("model"),
    )


NOWCAST_INPUTS = ["precip_now", "wet_now", "wet_recent", "humidity", "pressure_change", "visibility", "wind_speed", "cover"]


def nowcast_features(obs: DataFrame, lookback_hours: float = 6.0) -> DataFrame:
    """Per hourly report: recent-precipitation features and whether the next report is wet.

    ``label`` is 1.0 when the station's next report, however much later, shows
    measurable precipitation (a number above zero; trace is not measurable),
    0.0 when it is dry, NULL for a station's last report. Windows run over (station, day) buckets that carry a halo of the
    neighbouring hours, so a station with a large share of the rows is spread
    over many tasks.
    """
    rows = drop_header_rows(obs).where(F.trim(F.col("REPORT_TYPE")).isin("FM-15", "FM-16"))
    ts = lcd_timestamp("DATE")
    precip = to_number("HourlyPrecipitation")
    cover = F.aggregate(
        F.transform(F.regexp_extract_all(F.coalesce(F.col("HourlySkyConditions"), F.lit("")), F.lit(r":([0-9]{2})"), 1),
                    lambda x: x.cast("int")),
        F.lit(0), lambda acc, x: F.greatest(acc, x),
    )
    base = rows.select(
        "STATION", "DATE", lat_key().alias("lat"), lon_key().alias("lon"),
        epoch_seconds(ts).alias("_t"),
        F.coalesce(precip, F.lit(0.0)).alias("precip_now"),
        (F.coalesce(precip, F.lit(0.0)) > 0).cast("double").alias("_wet"),
        to_number("HourlyRelativeHumidity").alias("humidity"),
        F.coalesce(to_number("HourlyPressureChange"), F.lit(0.0)).alias("pressure_change"),
        to_number("HourlyVisibility").alias("visibility"),
        F.coalesce(to_number("HourlyWindSpeed"), F.lit(0.0)).alias("wind_speed"),
        cover.cast("double").alias("cover"),
    ).where(F.col("_t").isNotNull())
    back, day = int(lookback_hours * 3600), 86400
    spread = time_buckets(base, "_t", width=day, before=back, after=0).repartition("STATION", "_b")
    w = Window.partitionBy("STATION", "_b").orderBy("_t")
    recent = F.max("_wet").over(w.rangeBetween(-back, -1))
    nxt = F.first(F.struct("_t", "_wet"), ignorenulls=True).over(w.rangeBetween(1, day))
    # The last report of a day is followed by the first of the next day that has any.
    days = base.groupBy("STATION", F.floor(F.col("_t") / day).alias("_day")).agg(F.min(F.struct("_t", "_wet")).alias("_first"))
    later = days.select("STATION", "_day", F.lead("_first").over(Window.partitionBy("STATION").orderBy("_day")).alias("_later"))
    return (
        spread.select("*", recent.alias("wet_recent"), nxt.alias("_n"))
        .where(~F.col("_halo"))
        .withColumn("_day", F.floor(F.col("_t") / day))
        .join(later, ["STATION", "_day"], "left")
        .select(
            "STATION", "DATE", "lat", "lon", "_t",
            "precip_now", F.col("_wet").alias("wet_now"), F.coalesce("wet_recent", F.lit(0.0)).alias("wet_recent"),
            "humidity", "pressure_change", "visibility", "wind_speed", "cover",
            F.coalesce(F.col("_n._wet"), F.col("_later._wet")).alias("label"),
        )
    )


def ranking_auc(scored: DataFrame, score: str, label: str = "label") -> DataFrame:
    """The chance that a row labelled 1 scores above one labelled 0, ties counting half: one row, ``auc``.

    Exact, and never sorts all rows in one task: equal scores are counted first, and only
    the totals of 1,025 steps of the score (0 to 1) run through one window. Null scores
    are left out; without rows of both labels the result is null.
    """
    counts = scored.where(F.col(score).isNotNull() & F.col(label).isNotNull()).groupBy(F.col(score).alias("_s")).agg(
        F.sum(label).alias("_pos"), F.sum(1 - F.col(label)).alias("_neg")
    ).withColumn("_step", F.floor(F.col("_s") * 1024))
    before = (Window.unboundedPreceding, -1)
    steps = counts.groupBy("_step").agg(F.sum("_neg").alias("_n"))
    steps = steps.select("_step", F.coalesce(F.sum("_n").over(Window.partitionBy(F.lit(0)).orderBy("_step").rowsBetween(*before)), F.lit(0.0)).alias("_below"))
    inside = F.coalesce(F.sum("_neg").over(Window.partitionBy("_step").orderBy("_s").rowsBetween(*before)), F.lit(0.0))
    wins = F.col("_pos") * (F.col("_below") + F.col("_inside") + F.col("_neg") / 2)
    return counts.withColumn("_inside", inside).join(F.broadcast(steps), "_step").agg(
        (F.sum(wins) / F.nullif(F.sum("_pos") * F.sum("_neg"), F.lit(0.0))).alias("auc")
    )


def _score_nowcast(feats: DataFrame) -> DataFrame:
    """Add ``probability`` and ``predicted`` from a logistic regression on the labelled rows not ``held_out``; null if there are none."""
    feats = feats.fillna({"humidity": 0.0, "visibility": 10.0}).persist(StorageLevel.MEMORY_AND_DISK)
    train = feats.where(F.col("label").isNotNull() & ~F.col("held_out"))
    if train.isEmpty():
        return feats.withColumns({"probability": F.lit(None).cast("double"), "predicted": F.lit(None).cast("double")})
    model = Pipeline(
        stages=[
            VectorAssembler(inputCols=NOWCAST_INPUTS, outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", regParam=1e-3, probabilityCol="_p", predictionCol="predicted"),
        ]
    ).fit(train)
    return model.transform(feats).withColumn("probability", vector_to_array("_p")[1])


def precipitation_nowcast(obs: DataFrame, holdout_fraction: float = 0.2):
    """Logistic-regression nowcast of measurable precipitation in the next report.

    A deterministic hash of station and date holds out ``holdout_fraction``
    of the labelled reports for evaluation, so every station is represented
    on both sides. Returns ``(scored, metrics)``: ``STATION, DATE, lat, lon, probability,
    predicted, label, held_out`` and a one-row frame with held-out area under
    the ROC curve, accuracy, the base rate and row counts, computed only if it is read.
    """
    feats = nowcast_features(obs).withColumn("held_out", holdout(F.concat_ws("|", "STATION", "DATE"), holdout_fraction))
    scored = _score_nowcast(feats).select("STATION", "DATE", "lat", "lon", "probability", "predicted", "label", "held_out")
    test = scored.where("held_out AND label IS NOT NULL")
    stats = test.agg(
        F.avg((F.col("predicted") == F.col("label")).cast("double")).alias("accuracy"),
        F.avg("label").alias("base_rate"),
        F.count(F.lit(1)).alias("held_out_rows"),
    )
    return scored, stats.withColumn("auc", ranking_auc(test, "probability").scalar())


def one_report_each(obs: DataFrame) -> DataFrame:
    """One hourly record per STATION and DATE: the greatest precipitation and the greatest text of each other cell."""
    rain = F.col("HourlyPrecipitation")
    others = ["LATITUDE", "LONGITUDE", "HourlyRelativeHumidity", "HourlyPressureChange", "HourlyVisibility", "HourlyWindSpeed", "HourlySkyConditions"]
    return timed_reports(obs, "FM-15").groupBy("STATION", "DATE").agg(
        F.lit("FM-15").alias("REPORT_TYPE"), F.max_by(rain, to_number(rain)).alias("HourlyPrecipitation"), *(F.max(c).alias(c) for c in others)
    )


def precipitation_nowcast_metrics(obs: DataFrame, since: str) -> DataFrame:
    """Quality of the nowcast on the reports from the time ``since`` on, trained on all earlier ones.

    One row: ``train`` and ``held_out`` count labelled reports; ``base_rate``, ``accuracy``
    and ``auc`` are over those held out, and ``persistence_auc`` is that of expecting no
    change. Figures without the rows they need are null.
    """
    feats = nowcast_features(one_report_each(obs)).withColumn("held_out", F.col("DATE") >= since)
    scored = _score_nowcast(feats).where("label IS NOT NULL")
    test = scored.where("held_out")
    stats = scored.agg(
        F.count_if(~F.col("held_out")).alias("train"), F.count_if("held_out").alias("held_out"),
        F.avg(F.when(F.col("held_out"), F.col("label"))).alias("base_rate"),
        F.avg(F.when(F.col("held_out"), (F.col("predicted") == F.col("label")).cast("double"))).alias("accuracy"),
    )
    return stats.withColumns({"auc": ranking_auc(test, "probability").scalar(), "persistence_auc": ranking_auc(test, "wet_now").scalar()})


FORECAST_INPUTS = ["from_yesterday", "from_day_mean", "from_week_mean", "trend", "hour_sin", "hour_cos"]


def day_ahead_forecast(obs: DataFrame, since: str) -> DataFrame:
    """Forecast each station's dry-bulb temperature 24 hours ahead, for its readings from ``since`` on.

    A linear model predicts the change from how far the reading lies from those of the
    last day and week and from the hour. It learns from readings whose outcome was known
    before ``since``; without any, no change is forecast. Several readings at one time
    are averaged. Windows run over station and week, each with the week before it, so a
    station's history is spread over many tasks. Returns ``STATION, DATE, current,
    observed, forecast`` for readings with one exactly 24 hours later.
    """
    day, week = 86400, 7 * 86400
    readings = timed_reports(obs, "FM-15").groupBy("STATION", "DATE").agg(F.avg(to_number("HourlyDryBulbTemperature")).alias("current"))
    readings = readings.where("current IS NOT NULL").withColumn("_t", epoch_seconds(lcd_timestamp("DATE")))
    order = Window.partitionBy("STATION", "_b").orderBy("_t")

    def past(function, start: int, stop: int = 0) -> F.Column:
        return function("current").over(order.rangeBetween(-start, -stop))

    now, angle = F.col("current"), F.col("_t") % day * (2 * math.pi / day)
    rows = time_buckets(readings, "_t", width=week, before=week, after=day).select(
        "STATION", "DATE", "_t", "_halo", "current",
        F.first("current").over(order.rangeBetween(day, day)).alias("observed"),
        F.coalesce(now - past(F.avg, day, day), F.lit(0.0)).alias("from_yesterday"),
        (now - past(F.avg, day - 1)).alias("from_day_mean"), (now - past(F.avg, week)).alias("from_week_mean"),
        (past(F.avg, day - 1) - past(F.avg, week)).alias("trend"),
        F.sin(angle).alias("hour_sin"), F.cos(angle).alias("hour_cos"),
    ).where("NOT _halo AND observed IS NOT NULL").persist(StorageLevel.MEMORY_AND_DISK)
    cut = epoch_seconds(lcd_timestamp(F.lit(since)))
    train = rows.where(F.col("_t") + day < cut).withColumn("change", F.col("observed") - now)
    wanted = rows.where(F.col("_t") >= cut)
    if train.isEmpty():
        return wanted.select("STATION", "DATE", "current", "observed", now.alias("forecast"))
    assembler = VectorAssembler(inputCols=FORECAST_INPUTS, outputCol="features")
    model = LinearRegression(featuresCol="features", labelCol="change", regParam=1e-3, predictionCol="expected").fit(assembler.transform(train))
    return model.transform(assembler.transform(wanted)).select("STATION", "DATE", "current", "observed", (now + F.col("expected")).alias("forecast"))


def climate_clusters(profiles: DataFrame, k: int = 4, seed: int = 1) -> DataFrame:
    """Cluster locations by their 12 calendar-month mean temperature profiles with k-means.

    ``profiles`` holds ``lat, lon, calendar_month, value``. Each location's
    profile is its 12 monthly values, missing months filled with the
    location's own mean; locations with no value at all are left out. The
    profile is standardised before clustering. Output: ``lat, lon, cluster,
    profile, annual_mean, distance`` (to the cluster centre, standardised).
    """
    valued = profiles.where(F.col("value").isNotNull())
    wide = valued.groupBy("lat", "lon").agg(
        F.map_from_entries(F.collect_list(F.struct("calendar_month", "value"))).alias("_m"),
        F.avg("value").alias("annual_mean"),
    )
    profile = F.array(*[F.coalesce(F.col("_m")[m], F.col("annual_mean")) for m in range(1, 13)])
    wide = wide.select("lat", "lon", "annual_mean", profile.alias("profile"))
    cols = [f"m{m:02d}" for m in range(1, 13)]
    # k-means makes one pass per iteration; checkpointing the (one row per
    # location) profile table keeps those passes off the raw observations.
    flat = wide.select("*", *[F.col("profile")[i].alias(c) for i, c in enumerate(cols)]).checkpoint()
    n = flat.count()
    k = max(1, min(k, n))
    model = Pipeline(
        stages=[
            VectorAssembler(inputCols=cols, outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            KMeans(featuresCol="features", predictionCol="cluster", k=k, seed=seed),
        ]
    ).fit(flat)
    out = model.transform(flat)
    centres = model.stages[-1].clusterCenters()
    spark = profiles.sparkSession
    centre_df = spark.createDataFrame([(i, [float(x) for x in c]) for i, c in enumerate(centres)], "cluster int, centre array<double>")
    dist = F.sqrt(F.aggregate(F.zip_with(vector_to_array("features"), F.col("centre"), lambda a, b: (a - b) * (a - b)),
                              F.lit(0.0), lambda acc, x: acc + x))
    return out.join(F.broadcast(centre_df), "cluster").select(
        "lat", "lon", F.col("cluster").cast("int"), "profile", "annual_mean", dist.alias("distance")
    )
