"""Interpolation, resampling and as-of snapshots of ship position and motion."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.analytics.legs import (
    LEG,
    MAX_FIX_GAP,
    Move,
    build_ship_tracks,
    with_previous_fix,
)
from wakeline.functions.geo import angle_change, wrap_longitude
from wakeline.functions.times import (
    HOUR,
    MINUTE,
    ceil_to,
    epoch_micros,
    from_epoch_micros,
)
from wakeline.operators.keys import latest_per_key
from wakeline.operators.scans import LastKnown, NextKnown
from wakeline.schemas import MEASURES


def interpolate_missing_motion(
    fixes: DataFrame, max_gap: int = MAX_FIX_GAP
) -> DataFrame:
    """Return the fixes with a null speed or course, interpolated from the surrounding readings.

    A value stays null unless both readings are within `max_gap`. Interpolated values are never reused as inputs.
    """

    def build_reading(column: str) -> Column:
        return F.when(
            F.isnotnull(column), F.struct("micros", F.col(column).alias("value"))
        )

    def get_weight(column: str) -> Column:
        gap_before = Move(start=f"{column}_before").micros
        gap_after = Move(end=f"{column}_after").micros
        return F.when(
            (gap_before <= max_gap) & (gap_after <= max_gap),
            gap_before / (gap_before + gap_after),
        )

    timed_fixes, tracks = build_ship_tracks(fixes)
    with_neighbours = tracks.scan(
        timed_fixes,
        sog_before=LastKnown(build_reading("sog")),
        sog_after=NextKnown(build_reading("sog")),
        cog_before=LastKnown(build_reading("cog")),
        cog_after=NextKnown(build_reading("cog")),
    )
    sog = F.col("sog_before.value") + F.expr(
        "sog_after.value - sog_before.value"
    ) * get_weight("sog")
    course_change = angle_change("cog_before.value", "cog_after.value")
    cog = F.pmod(F.col("cog_before.value") + course_change * get_weight("cog"), 360.0)
    return with_neighbours.filter("sog IS NULL OR cog IS NULL").select(
        "ship_name",
        "time_ts",
        F.coalesce("sog", sog).alias("sog"),
        F.coalesce("cog", cog).alias("cog"),
        (F.isnull("sog") & sog.isNotNull()).alias("sog_filled"),
        (F.isnull("cog") & cog.isNotNull()).alias("cog_filled"),
    )


def resample_positions(
    fixes: DataFrame, step: int = 10 * MINUTE, max_gap: int = MAX_FIX_GAP
) -> DataFrame:
    """Interpolate each ship's position at every multiple of `step`, skipping gaps longer than `max_gap`."""
    interval_start = F.when(
        LEG.micros <= max_gap, F.col("previous.micros") + 1
    ).otherwise(F.col("micros"))
    samples = (
        with_previous_fix(fixes, "lat", "lon")
        .withColumn("first_tick", ceil_to(interval_start, step))
        .filter("first_tick <= micros")
        .withColumn("tick", F.explode(F.sequence("first_tick", "micros", F.lit(step))))
    )
    is_at_fix = F.expr("tick = micros")
    weight = F.expr("tick - previous.micros") / LEG.micros
    lat = F.col("previous.lat") + F.expr("lat - previous.lat") * weight
    lon = F.col("previous.lon") + angle_change("previous.lon", "lon") * weight
    positions = samples.select(
        "ship_name",
        from_epoch_micros("tick").alias("grid_ts"),
        F.when(is_at_fix, F.col("lat")).otherwise(lat).alias("lat"),
        F.when(is_at_fix, F.col("lon")).otherwise(lon).alias("lon"),
    )
    return positions.withColumn("lon", wrap_longitude("lon"))


def build_hourly_snapshots(fixes: DataFrame, max_age_hours: int = 6) -> DataFrame:
    """Return each ship's latest fix as of every hour boundary, provided it is less than `max_age_hours` old."""
    keys = ["hour", "ship_name"]
    hour = ceil_to(epoch_micros("time_ts"), HOUR).alias("hour")
    latest_per_hour = latest_per_key(
        fixes.select(hour, "ship_name", "time_ts", *MEASURES), keys, "time_ts"
    )
    snapshot_hours = F.sequence(
        "hour", F.col("hour") + (max_age_hours - 1) * HOUR, F.lit(HOUR)
    )
    return latest_per_key(
        latest_per_hour.withColumn("hour", F.explode(snapshot_hours)), keys, "time_ts"
    ).select(
        "ship_name",
        from_epoch_micros("hour").alias("snapshot_ts"),
        F.col("time_ts").alias("fix_ts"),
        *MEASURES,
    )
