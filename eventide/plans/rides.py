"""Taxi ride points delivered as broker messages.

A ride message is ``message_id, publish_time, event_time, payload``; the
payload is a JSON ride point judged by the same rule as log payloads, with
``point_idx`` and ``passenger_count`` as longs.  A **pickup** is an accepted
point whose ``ride_status`` is exactly ``pickup``.

For the streaming counts the watermark of a micro-batch (arrival hour) is the
largest ``event_time`` of *all* messages in earlier batches, pickups or not,
malformed or not.  Windows are one minute; the allowed lateness defaults to
60 seconds.  See :mod:`eventide.operators.panes` for the rules.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions.json_records import MALFORMED, decode_json_records
from eventide.functions.times import add_seconds, utc_instants, window_start
from eventide.operators.panes import (
    assign_batches,
    batch_watermarks,
    classify_cells,
    classify_lateness,
    fire_panes,
    window_cells,
)
from eventide.schemas import RIDE_FIELDS
from eventide.session import cut_lineage
from eventide.sinks.text import write_text_sharded
from eventide.sources.tables import read_table

RIDE_COLUMNS = [name for name, _ in RIDE_FIELDS]
HOUR = 3600


def decode_ride_messages(messages: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Every delivery with decoded ride fields (or those in ``columns``) and ``is_malformed``."""
    keep = ["message_id", "publish_time", "event_time", "payload"]
    return decode_json_records(messages, "payload", RIDE_FIELDS, keep=keep, columns=columns)


def ride_records(messages: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Accepted deliveries (repeats included) as typed ride points, or those of their fields in ``columns``."""
    return decode_ride_messages(messages, columns).where(~F.col(MALFORMED)).select(
        "message_id", "publish_time", "event_time", *(RIDE_COLUMNS if columns is None else columns)
    )


def ride_bad_messages(messages: DataFrame) -> DataFrame:
    """Deliveries whose payload is malformed, unchanged."""
    bad = decode_ride_messages(messages, []).where(F.col(MALFORMED))
    return bad.select("message_id", "publish_time", F.col("payload").alias("value"))


def taxi_pickups_batch(messages: DataFrame) -> DataFrame:
    """Pickups per one-minute window of event time over the whole table."""
    pickups = ride_records(messages, ["ride_status"]).where(F.col("ride_status") == "pickup")
    pickups = pickups.withColumn("window_start", window_start(F.col("event_time"), 60))
    return pickups.where(F.col("window_start").isNotNull()).groupBy("window_start").agg(
        F.count(F.lit(1)).alias("pickups")
    )


def ride_status_minute_counts(messages: DataFrame) -> DataFrame:
    """Points and passengers per one-minute window and exact ride status (null is a group)."""
    rows = ride_records(messages, ["ride_status", "passenger_count"]).withColumn("window_start", window_start(F.col("event_time"), 60))
    return rows.where(F.col("window_start").isNotNull()).groupBy("window_start", "ride_status").agg(
        F.count(F.lit(1)).alias("points"), F.sum("passenger_count").alias("passengers")
    )


def ride_summary(messages: DataFrame) -> DataFrame:
    """Per ride: points, distinct points, first and last event, meter maximum,
    passengers and whether a pickup and a dropoff were seen."""
    rows = ride_records(messages).where(F.col("ride_id").isNotNull())
    status = F.col("ride_status")
    return rows.groupBy("ride_id").agg(
        F.count(F.lit(1)).alias("points"),
        F.count_distinct("point_idx").alias("distinct_points"),
        F.min("event_time").alias("first_event"),
        F.max("event_time").alias("last_event"),
        F.max("meter_reading").alias("max_meter"),
        F.max("passenger_count").alias("passengers"),
        F.coalesce(F.max(status == "pickup"), F.lit(False)).alias("has_pickup"),
        F.coalesce(F.max(status == "dropoff"), F.lit(False)).alias("has_dropoff"),
    )


def hundredths(degrees: Column) -> Column:
    """A coordinate in whole hundredths of a degree, rounded down from the decimal number, not from its double."""
    return F.floor(degrees.cast("decimal(20,14)") * 100).cast("bigint")


def taxi_trip_flows(messages: DataFrame) -> DataFrame:
    """Trips between pickup and dropoff areas of a hundredth of a degree, with passengers, duration and meter.

    A ride's pickup is its earliest such point and its dropoff the latest (of equal times,
    the one with the smaller latitude, then longitude).  Rides without both, or with the
    dropoff first, are no trips.  Points without a ride or a place on earth are left out.
    """
    rows = ride_records(messages).where(
        F.col("ride_id").isNotNull() & F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)
    )
    at = F.unix_micros("event_time")

    def point(status: str, order: Column) -> Column:
        found = F.struct(order.alias("order"), F.col("latitude").alias("lat"), F.col("longitude").alias("lng"))
        return F.min(F.when((F.col("ride_status") == status) & at.isNotNull(), found))

    rides = rows.groupBy("ride_id").agg(
        point("pickup", at).alias("pickup"),
        point("dropoff", -at).alias("dropoff"),
        F.max("passenger_count").alias("passengers"),
        F.max("meter_reading").alias("meter"),
    )
    micros = -F.col("dropoff.order") - F.col("pickup.order")
    trips = rides.withColumn("micros", micros).where(F.col("micros") >= 0)
    areas = [
        hundredths(F.col(f"{end}.{axis}")).alias(f"{name}_{axis}")
        for end, name in (("pickup", "from"), ("dropoff", "to"))
        for axis in ("lat", "lng")
    ]
    return trips.groupBy(*areas).agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("passengers").alias("passengers"),
        (F.avg("micros") / 1_000_000).alias("mean_seconds"),
        F.avg("meter").alias("mean_meter"),
    )


def taxi_fleet_load(messages: DataFrame) -> DataFrame:
    """Per minute with a ride under way: rides and passengers in it, the most rides at one moment, starts and ends.

    A ride is under way from its first to its last event time, both included, and counts
    with its largest passenger number.

    Running totals are taken over days first and then within each day, so no task holds
    the whole time line.
    """
    minute, day = 60_000_000, 86_400_000_000
    rows = ride_records(messages, ["ride_id", "passenger_count"]).where("ride_id IS NOT NULL AND event_time IS NOT NULL")
    rides = rows.groupBy("ride_id").agg(
        F.unix_micros(F.min("event_time")).alias("first"),
        F.unix_micros(F.max("event_time")).alias("last"),
        F.max("passenger_count").alias("passengers"),
    )
    known = F.when(F.col("passengers").isNotNull(), 1).otherwise(0).alias("known")
    ends = [
        F.struct(F.col(at).alias("at"), F.lit(s).alias("starts"), F.lit(1 - s).alias("ends"), "passengers", known)
        for at, s in (("first", 1), ("last", 0))
    ]
    counts = ["started", "ended", "passengers_in", "passengers_out", "known_in", "known_out"]
    times = rides.select(F.inline(F.array(*ends))).groupBy("at").agg(
        F.sum("starts").alias("started"),
        F.sum("ends").alias("ended"),
        *[
            F.coalesce(F.sum(F.when(F.col(side) == 1, F.col(value))), F.lit(0)).alias(f"{value}_{name}")
            for value in ("passengers", "known")
            for side, name in (("starts", "in"), ("ends", "out"))
        ],
    )
    times = times.withColumn("minute", F.col("at") - F.pmod("at", F.lit(minute)))
    so_far = Window.partitionBy("minute").orderBy("at")
    rise = F.sum(F.col("started") - F.col("ended")).over(so_far) + F.col("ended")
    minutes = times.withColumn("rise", rise).groupBy("minute").agg(F.max("rise").alias("rise"), *[F.sum(c).alias(c) for c in counts])
    minutes = cut_lineage(minutes.withColumn("day", F.col("minute") - F.pmod("minute", F.lit(day))))

    # Rides, passengers and known passenger numbers that go on from before a minute or day.
    net = {"rides": ("started", "ended"), "passengers": ("passengers_in", "passengers_out"), "known": ("known_in", "known_out")}
    days = minutes.groupBy("day").agg(*[F.sum(F.col(a) - F.col(b)).alias(c) for c, (a, b) in net.items()])
    by_day = Window.orderBy("day")
    open_days = days.select(
        "day",
        F.lead("day").over(by_day).alias("next_day"),
        *[F.sum(c).over(by_day).alias(f"{c}_after") for c in net],
        *[(F.sum(c).over(by_day) - F.col(c)).alias(f"{c}_before") for c in net],
    )
    last_day = F.when(F.col("rides_after") > 0, F.col("next_day") - day).otherwise(F.col("day"))
    every_day = open_days.withColumn("each", F.explode(F.sequence("day", last_day, F.lit(day)))).select(
        F.col("each").alias("day"),
        *[F.when(F.col("each") == F.col("day"), F.col(f"{c}_before")).otherwise(F.col(f"{c}_after")).alias(f"{c}_before") for c in net],
    )
    every_minute = every_day.withColumn("minute", F.explode(F.sequence("day", F.col("day") + day - minute, F.lit(minute))))
    filled = every_minute.join(minutes.drop("day"), "minute", "left").fillna(0, ["rise", *counts])
    in_day = Window.partitionBy("day").orderBy("minute")
    before = {c: F.col(f"{c}_before") + F.sum(F.col(a) - F.col(b)).over(in_day) - F.col(a) + F.col(b) for c, (a, b) in net.items()}
    load = filled.select("minute", "rise", *counts, *[e.alias(c) for c, e in before.items()])
    return load.where(F.col("rides") + F.col("started") > 0).select(
        F.timestamp_micros("minute").alias("minute"),
        (F.col("rides") + F.col("started")).alias("rides"),
        (F.col("rides") + F.greatest("rise", F.lit(0))).alias("peak_rides"),
        F.when(F.col("known") + F.col("known_in") > 0, F.col("passengers") + F.col("passengers_in")).alias("passengers"),
        "started",
        "ended",
    )


def ride_silence_alerts(messages: DataFrame, silence_minutes: float = 10) -> DataFrame:
    """Rides not heard for ``silence_minutes`` before their dropoff is known, with their last position.

    Points count in order of ``publish_time``.  The position is that of the latest event time so
    far (of equal times, the smaller latitude, then longitude).  Silences that run at the end
    of the input are reported too.

    Points are combined in blocks as long as the silence, which can't hold one, so a busy
    ride is a few rows.
    """
    seconds = silence_minutes * 60
    rows = ride_records(messages, ["ride_id", "ride_status", "latitude", "longitude"]).where(F.col("ride_id").isNotNull())
    placed = F.col("latitude").isNotNull() & F.col("longitude").isNotNull() & F.col("event_time").isNotNull()
    place = F.struct((-F.unix_micros("event_time")).alias("before"), "latitude", "longitude")
    blocks = rows.groupBy("ride_id", window_start(F.col("publish_time"), seconds).alias("block")).agg(
        F.min("publish_time").alias("first_heard"),
        F.max("publish_time").alias("last_heard"),
        F.count(F.lit(1)).alias("points"),
        F.count_if(F.col("ride_status") == "dropoff").alias("dropoffs"),
        F.min(F.when(placed, place)).alias("place"),
    )
    by_time = Window.partitionBy("ride_id").orderBy("block")
    alerted_at = add_seconds(F.col("last_heard"), seconds)
    heard = blocks.select(
        "ride_id",
        "last_heard",
        alerted_at.alias("alerted_at"),
        F.lead("first_heard").over(by_time).alias("next_heard"),
        F.sum("points").over(by_time).alias("rows_seen"),
        F.sum("dropoffs").over(by_time).alias("dropoffs"),
        F.min("place").over(by_time).alias("place"),
    )
    silent = F.col("next_heard").isNull() | (F.col("next_heard") >= F.col("alerted_at"))
    return heard.where(silent & (F.col("dropoffs") == 0)).select(
        "ride_id", "last_heard", "alerted_at", "rows_seen", "place.latitude", "place.longitude"
    )


def ride_watermarks(messages: DataFrame, batch_seconds: float = HOUR) -> DataFrame:
    """``(batch, watermark)`` from the raw arrival and event times; no payload is decoded."""
    timed = assign_batches(messages.select("publish_time", "event_time"), "publish_time", batch_seconds)
    return batch_watermarks(timed, "batch", "event_time")


def pickup_rows(messages: DataFrame, batch_seconds: float = HOUR) -> DataFrame:
    """Accepted pickups with their ``batch``."""
    decoded = decode_ride_messages(messages, ["ride_id", "ride_status", "passenger_count"])
    pickups = decoded.where(~F.col(MALFORMED) & (F.col("ride_status") == "pickup") & F.col("event_time").isNotNull())
    return assign_batches(pickups, "publish_time", batch_seconds)


def classified_pickups(
    messages: DataFrame, lateness_seconds: float = 60, window_seconds: float = 60, batch_seconds: float = HOUR
) -> DataFrame:
    """Every pickup delivery with ``batch``, ``watermark``, window bounds and ``status``."""
    rows = pickup_rows(messages, batch_seconds).join(ride_watermarks(messages, batch_seconds), "batch", "left")
    return classify_lateness(rows, "event_time", "watermark", window_seconds, lateness_seconds)


def pickup_cells(
    messages: DataFrame, lateness_seconds: float = 60, window_seconds: float = 60, batch_seconds: float = HOUR
) -> DataFrame:
    """Pickups pre-aggregated per ``(batch, window)`` (``n`` and ``passenger_count``) with their status."""
    rows = pickup_rows(messages, batch_seconds)
    cells = window_cells(rows, "batch", "event_time", window_seconds, sums=["passenger_count"])
    return classify_cells(cells, window_seconds, lateness_seconds, marks=ride_watermarks(messages, batch_seconds))


def taxi_pickup_counts(messages: DataFrame, lateness_seconds: float = 60, batch_seconds: float = HOUR) -> DataFrame:
    """Per minute with an accepted pickup: the on-time count and the final count after late rides."""
    c = pickup_cells(messages, lateness_seconds, batch_seconds=batch_seconds)
    s = F.col("status")
    return c.where(s != "dropped").groupBy("window_start").agg(
        F.coalesce(F.sum(F.when(s == "on_time", F.col("n"))), F.lit(0)).cast("bigint").alias("on_time_pickups"),
        F.sum("n").cast("bigint").alias("final_pickups"),
    )


def taxi_pickup_panes(messages: DataFrame, lateness_seconds: float = 60, batch_seconds: float = HOUR) -> DataFrame:
    """Pickups per minute as panes: the on-time firing, then one cumulative pane per late batch."""
    cells = pickup_cells(messages, lateness_seconds, batch_seconds=batch_seconds)
    panes = fire_panes(cells, ["window_start"], measure="n")
    pickups = F.col("value").cast("bigint").alias("pickups")
    return panes.select("window_start", "pane_index", "timing", "is_final", pickups)


def taxi_late_pickups(messages: DataFrame, lateness_seconds: float = 60) -> DataFrame:
    """Pickups dropped because they arrived after the window end plus the lateness."""
    c = classified_pickups(messages, lateness_seconds).where(F.col("status") == "dropped")
    return c.select("message_id", "ride_id", "event_time", "publish_time", "window_start", "watermark")


def taxi_passengers_per_window(
    messages: DataFrame, lateness_seconds: float = 60, batch_seconds: float = HOUR
) -> DataFrame:
    """Per minute: accepted pickups (on time or late) and their passengers."""
    c = pickup_cells(messages, lateness_seconds, batch_seconds=batch_seconds).where(F.col("status") != "dropped")
    return c.groupBy("window_start").agg(
        F.sum("n").cast("bigint").alias("pickups"), F.sum("passenger_count").cast("bigint").alias("passengers")
    )


def ride_messages(spark: SparkSession, folder: str) -> DataFrame:
    table = read_table(spark, folder, "ride_messages")
    return utc_instants(table, "publish_time", "event_time")


def ride_records_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return ride_records(ride_messages(spark, folder))


def ride_bad_messages_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return ride_bad_messages(ride_messages(spark, folder))


def stream_ride_ingest_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return ride_records(ride_messages(spark, folder))


def taxi_pickups_batch_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return taxi_pickups_batch(ride_messages(spark, folder))


def ride_status_minute_counts_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return ride_status_minute_counts(ride_messages(spark, folder))


def ride_summary_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return ride_summary(ride_messages(spark, folder))


def taxi_trip_flows_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return taxi_trip_flows(ride_messages(spark, folder))


def taxi_fleet_load_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return taxi_fleet_load(ride_messages(spark, folder))


def ride_silence_alerts_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return ride_silence_alerts(ride_messages(spark, folder))


def taxi_pickup_counts_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return taxi_pickup_counts(ride_messages(spark, folder))


def taxi_pickup_panes_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return taxi_pickup_panes(ride_messages(spark, folder))


def taxi_late_pickups_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return taxi_late_pickups(ride_messages(spark, folder))


def taxi_passengers_per_window_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return taxi_passengers_per_window(ride_messages(spark, folder))


def run_ride_bad_messages(messages: DataFrame, path: str, shards: int = 1, mode: str = "errorifexists") -> None:
    """Write rejected payloads, unchanged, as text files."""
    write_text_sharded(ride_bad_messages(messages).select("value"), path, shards, col="value", mode=mode)


def late_ride_summary(messages: DataFrame, lateness_seconds: float = 60, batch_seconds: float = HOUR) -> DataFrame:
    """Per minute of event time: pickups on time, late within the allowance, and dropped.

    The ride counterpart of the message lateness summary, for choosing the
    allowed lateness of the pickup counts: ``on_time + late`` is the final
    count and ``dropped`` what a longer allowance would recover.
    """
    c = pickup_cells(messages, lateness_seconds, batch_seconds=batch_seconds)
    s = F.col("status")

    def total(status: str):
        return F.coalesce(F.sum(F.when(s == status, F.col("n"))), F.lit(0)).cast("bigint").alias(status)

    return c.groupBy("window_start").agg(total("on_time"), total("late"), total("dropped"))


def late_ride_summary_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return late_ride_summary(ride_messages(spark, folder))
