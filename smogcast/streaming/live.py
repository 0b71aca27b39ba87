"""Live sync: landed polls become readings, and views of the stations they touch are refreshed.

Landed poll responses are read as a file stream with a declared schema.  Each
micro-batch, inside ``foreachBatch``:

1. quarantines bodies that are not valid JSON;
2. takes each poll's newest PM2.5 record;
3. adds those whose station and time no stored reading has.  Of several polls
   with the same station and time the one fetched first counts, also if it
   lands last: live rows keep when they were fetched, so an earlier fetch
   replaces a later one;
4. computes the hours, or all views of the stations, that changed.

The result therefore depends neither on the order in which polls land nor on
where batches begin.  Every table is written batch by batch (see ``parts``), and
the query keeps its source offsets under the same root, so a stopped job goes on
where it was and a repeated batch replaces its own rows.
"""

from __future__ import annotations

import datetime as dt
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from smogcast import schemas
from smogcast.functions.timeutil import hour_floor
from smogcast.operators.readings import serving_hourly
from smogcast.plans.diagnostics import audit_report
from smogcast.plans.forecasting import current_forecast
from smogcast.plans.payloads import newest_of_parsed
from smogcast.plans.serving import DEFAULT_AS_OF, latest_hour_status, latest_valid_hour, serving_series
from smogcast.sources import payloads as PL
from smogcast.streaming.parts import latest_batch, merge_batches, read_batches, write_batch

SEED_BATCH = -1
#: Batches after which their small files are merged: a day of half-hourly polls.
MERGE_EVERY = 48
#: Stations whose stored readings share a folder, so that a refresh opens only the folders it needs.
STATIONS_PER_FOLDER = 1000

KEY = ["location_id", "captured_at_utc"]
READINGS_COLUMNS = [f.name for f in schemas.READINGS_TABLE.fields]
LIVE = T.StructType([*schemas.READINGS_TABLE.fields, T.StructField("fetched_at", T.TimestampType()), T.StructField("poll_id", T.LongType())])

#: The views: columns, and the key whose rows a batch replaces together.
VIEWS = {
    "hourly": ("location_id bigint, hour_utc timestamp, mean double, n bigint", ["location_id", "hour_utc"]),
    "serving": ("location_id bigint, hour_utc timestamp, pm25 double", ["location_id"]),
    "audit": ("location_id bigint, hours bigint, adf_p_value double, stationary boolean, seasonal_strength double, "
              "strong_daily boolean, volatility double, gaps_before bigint, missing_after bigint", ["location_id"]),
    "status": ("location_id bigint, hour_utc timestamp, pm25 double, status string, freshness string", ["location_id"]),
    "forecast": ("location_id bigint, step int, ts timestamp, mean double, vol double, lower double, upper double", ["location_id"]),
}


class LiveTables:
    """Where a live sync keeps its tables, and which of ``VIEWS`` it maintains.

    The forecast view needs ``models``, a table like the model registry.
    """

    def __init__(self, root: str, views: tuple[str, ...] = ("hourly", "serving", "audit", "status"), models: DataFrame | None = None,
                 as_of: dt.datetime = DEFAULT_AS_OF, merge_every: int = MERGE_EVERY):
        if unknown := set(views) - set(VIEWS):
            raise ValueError(f"unknown views: {sorted(unknown)}")
        if "forecast" in views and models is None:
            raise ValueError("the forecast view needs models")
        self.root, self.views, self.models, self.as_of, self.merge_every = root.rstrip("/"), tuple(views), models, as_of, merge_every
        self.stored, self.live, self.quarantine, self.checkpoint = (f"{self.root}/{n}" for n in ("stored", "live", "quarantine", "_checkpoint"))

    def view(self, name: str) -> str:
        return f"{self.root}/{name}"


def first_fetched(rows: DataFrame) -> DataFrame:
    """Of live rows with the same station and time, the one fetched first (then the smallest poll_id)."""
    rest = [c for c in rows.columns if c not in KEY]
    return rows.groupBy(*KEY).agg(F.min_by(F.struct(*rest), F.struct("fetched_at", "poll_id")).alias("_r")).select(*KEY, "_r.*")


def stored_rows(spark: SparkSession, t: LiveTables, stations: DataFrame | None = None) -> DataFrame:
    """The readings that the sync started from; with ``stations`` only theirs, read from their folders alone."""
    numbers = [T.StructField(name, T.IntegerType()) for name in ("folders", "folder")]
    rows = spark.read.schema(T.StructType([*schemas.READINGS_TABLE.fields, *numbers])).parquet(t.stored)
    if stations is not None:
        folders = rows.select("folders").first()  # one value, from the folders' name
        own = station_folder(folders[0]) if folders else F.lit(0)
        rows = rows.where(F.col("folder").isin([r[0] for r in stations.select(own).distinct().collect()])).join(stations, "location_id", "left_semi")
    return rows.select(*READINGS_COLUMNS)


def station_folder(folders: int) -> F.Column:
    return F.pmod(F.xxhash64("location_id"), F.lit(folders)).cast("int")


def readings(spark: SparkSession, t: LiveTables, batch: int | None = None, stations: DataFrame | None = None) -> DataFrame:
    """The readings table: stored rows and live ones (up to ``batch``), each station and time once."""
    live = read_batches(spark, t.live, LIVE, None if batch is None else batch + 1)
    if stations is not None:
        live = live.join(stations, "location_id", "left_semi")
    return stored_rows(spark, t, stations).unionByName(first_fetched(live).select(*READINGS_COLUMNS))


def hourly_means(rows: DataFrame) -> DataFrame:
    return serving_hourly(rows).select("location_id", "hour_utc", F.col("pm25").alias("mean"), F.col("n_readings").alias("n"))


def station_status(rows: DataFrame, as_of: dt.datetime) -> DataFrame:
    fresh = latest_valid_hour(rows, as_of).select("location_id", F.col("status").alias("freshness"))
    return latest_hour_status(rows).join(fresh, "location_id")


def refresh_views(spark: SparkSession, t: LiveTables, batch: int, changed: DataFrame | None) -> None:
    """Write this batch's rows of every view: for the stations and hours in ``changed``, or for all.

    A station or hour that has no result any more is written with ``present``
    false, so that its earlier rows no longer count.
    """
    stations = changed.select("location_id").distinct() if changed is not None else None
    rows = readings(spark, t, batch, stations)
    hours = changed.select("location_id", hour_floor("captured_at_utc").alias("hour_utc")).distinct() if changed is not None else None
    touched = rows if hours is None else rows.withColumn("hour_utc", hour_floor("captured_at_utc")).join(hours, ["location_id", "hour_utc"], "left_semi")
    compute = {"hourly": lambda: hourly_means(touched), "serving": lambda: serving_series(rows), "audit": lambda: audit_report(rows),
               "status": lambda: station_status(rows, t.as_of), "forecast": lambda: current_forecast(rows, t.models)}
    for name in t.views:
        result, keys = compute[name]().withColumn("present", F.lit(True)), VIEWS[name][1]
        if changed is not None:
            result = (hours if name == "hourly" else stations).join(result, keys, "left")
        write_batch(result, t.view(name), batch)


def seed(spark: SparkSession, t: LiveTables, stored: DataFrame) -> None:
    """Start a readings table from stored readings and compute every view once."""
    folders = 1 + stored.agg(F.approx_count_distinct("location_id")).first()[0] // STATIONS_PER_FOLDER
    (stored.select(*READINGS_COLUMNS).withColumns({"folders": F.lit(folders), "folder": station_folder(folders)})
     .write.mode("overwrite").partitionBy("folders", "folder").parquet(t.stored))
    refresh_views(spark, t, SEED_BATCH, None)


def sync_batch(spark: SparkSession, t: LiveTables, payloads: DataFrame, batch: int) -> None:
    """Process one micro-batch of landed payloads; repeating it changes nothing.

    Stored and live readings are looked up only within the batch's time range
    and stations, and reduced to the batch's own keys before anything is joined.
    """
    polls = PL.unique_polls(PL.with_parsed(payloads)).persist()
    try:
        write_batch(polls.where(~F.coalesce("valid_json", F.lit(False))).select("poll_id", "location_id", "fetched_at", "body"), t.quarantine, batch)
        best = first_fetched(newest_of_parsed(polls).select(*LIVE.names)).persist()
        first, last = best.agg(F.min("captured_at_utc"), F.max("captured_at_utc")).first()
        known = lambda rows: rows.where(F.col("captured_at_utc").between(first, last)).join(best.select(*KEY), KEY, "left_semi")
        stored = known(stored_rows(spark, t, best.select("location_id").distinct()))
        earlier = first_fetched(known(read_batches(spark, t.live, LIVE, batch).drop("batch"))).select(*KEY, F.struct("fetched_at", "poll_id").alias("_first"))
        new = (best.join(stored, KEY, "left_anti").join(earlier, KEY, "left")
               .where(F.col("_first").isNull() | (F.struct("fetched_at", "poll_id") < F.col("_first"))).select(*LIVE.names))
        write_batch(new, t.live, batch)
        best.unpersist()
    finally:
        polls.unpersist()
    changed = read_batches(spark, t.live, LIVE).where(F.col("batch") == batch)
    if t.views and not changed.isEmpty():
        refresh_views(spark, t, batch, changed)
    merge = partial(merge_batches, spark, batch=batch, merge_every=t.merge_every)
    merge(t.live, LIVE, valid=first_fetched)
    for name in t.views:
        merge(t.view(name), view_schema(name), valid=partial(latest_batch, keys=VIEWS[name][1]))


def payload_stream(spark: SparkSession, landing_dir: str, glob: str = "*.parquet",
                   max_files_per_trigger: int | None = None, recursive: bool = False) -> DataFrame:
    """Landed payload files as a stream, read with the declared schema.

    ``recursive`` also picks up files landed in sub-folders of the landing folder.
    """
    reader = spark.readStream.schema(schemas.LIVE_PAYLOADS).option("pathGlobFilter", glob)
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def run_live_sync(spark: SparkSession, t: LiveTables, landing_dir: str, glob: str = "*.parquet",
                  available_now: bool = True, processing_time: str | None = None,
                  max_files_per_trigger: int | None = None, recursive: bool = False):
    """Start the live sync stream; with ``available_now`` it processes what has landed and stops."""
    stream = payload_stream(spark, landing_dir, glob, max_files_per_trigger, recursive)
    writer = stream.writeStream.option("checkpointLocation", t.checkpoint).foreachBatch(
        lambda df, epoch: sync_batch(spark, t, df, int(epoch)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time or "30 minutes")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def inserted_rows(spark: SparkSession, t: LiveTables) -> DataFrame:
    """The readings that live polls added."""
    return first_fetched(read_batches(spark, t.live, LIVE)).select(*READINGS_COLUMNS)


def view_schema(name: str) -> T.StructType:
    return T.StructType.fromDDL(VIEWS[name][0] + ", present boolean")


def current_view(spark: SparkSession, t: LiveTables, name: str) -> DataFrame:
    """A view as of the last batch."""
    schema = view_schema(name)
    rows = latest_batch(read_batches(spark, t.view(name), schema), VIEWS[name][1])
    return rows.where("present").select(*[f for f in schema.names if f != "present"])
