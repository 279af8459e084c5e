"""Distance, speed and turn rate metrics for ships."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wakeline.analytics.legs import (
    LEG,
    MAX_FIX_GAP,
    is_under_way,
    build_ship_tracks,
    with_previous_fix,
)
from wakeline.functions.geo import angle_change
from wakeline.functions.times import HOUR, MINUTE, floor_to, from_epoch_micros
from wakeline.functions.values import sum_or_zero
from wakeline.operators.keys import top_per_key
from wakeline.operators.scans import RunningMax, RunningSum
from wakeline.operators.sequences import Sequences


def summarise_fleet(fixes: DataFrame) -> DataFrame:
    """Aggregate distance, speed and turning by ship and day, with ship, day and fleet totals."""
    daily_stats = fixes.groupBy("ship_name", F.to_date("time_ts").alias("fix_day")).agg(
        F.count("*").alias("n_fixes"),
        F.sum("distance_traveled").alias("miles"),
        F.sum(F.abs("rot")).alias("turned"),
        F.sum("sog").alias("sog_sum"),
        F.count("sog").alias("sog_count"),
        F.max("sog").alias("max_sog"),
        F.max(F.abs("acceleration")).alias("max_change"),
    )
    level = F.lit(["ship_day", "ship", "day", "fleet"])[F.grouping_id().cast("int")]
    totals = daily_stats.cube("ship_name", "fix_day").agg(
        level.alias("level"),
        F.sum("n_fixes").alias("n_fixes"),
        F.count_distinct("ship_name").alias("n_ships"),
        sum_or_zero("miles").alias("miles"),
        sum_or_zero("turned").alias("degrees_turned"),
        F.try_divide(F.sum("sog_sum"), F.sum("sog_count")).alias("mean_sog"),
        F.max("max_sog").alias("max_sog"),
        F.max("max_change").alias("max_speed_change"),
    )
    return totals.select("level", *[name for name in totals.columns if name != "level"])


def compute_running_metrics(fixes: DataFrame) -> DataFrame:
    """Return each fix's cumulative distance and trailing one-hour fix count, mean and max speed.

    A sliding window frame would re-aggregate a full hour of fixes for every row. The trailing hour
    is the start of the current clock hour plus the end of the previous one, so each fix is instead
    duplicated one hour later. Within each clock hour, the original rows are accumulated forwards
    and the shifted copies backwards.
    """

    def with_shifted_copies(df: DataFrame) -> DataFrame:
        return (
            df.withColumn("echo", F.explode(F.lit([0, 1])))
            .withColumn("micros", F.col("micros") + F.col("echo") * HOUR)
            .withColumns(
                {"clock_hour": floor_to("micros", HOUR), "own": F.col("echo") == 0}
            )
        )

    timed_fixes, tracks = build_ship_tracks(fixes)
    with_odometer = tracks.scan(
        timed_fixes, odometer_miles=RunningSum("distance_traveled")
    )
    is_original = F.col("own")
    is_shifted = ~F.col("own")
    hourly_sequences = Sequences(
        with_shifted_copies(timed_fixes), ["clock_hour", "ship_name"], ["micros"]
    )
    partial_aggs = hourly_sequences.scan(
        with_shifted_copies(
            with_odometer.select("ship_name", "micros", "sog", "odometer_miles")
        ),
        ties=["own"],
        n_now=RunningSum(is_original.cast("long")),
        n_before=RunningSum(is_shifted.cast("long"), backward=True),
        known_now=RunningSum((is_original & F.isnotnull("sog")).cast("long")),
        known_before=RunningSum(
            (is_shifted & F.isnotnull("sog")).cast("long"), backward=True
        ),
        sum_now=RunningSum(F.when(is_original, F.col("sog"))),
        sum_before=RunningSum(F.when(is_shifted, F.col("sog")), backward=True),
        max_now=RunningMax(F.when(is_original, F.col("sog"))),
        max_before=RunningMax(F.when(is_shifted, F.col("sog")), backward=True),
    )
    return partial_aggs.filter(is_original).select(
        "ship_name",
        from_epoch_micros("micros").alias("time_ts"),
        "odometer_miles",
        F.expr("n_now + n_before").alias("hour_fixes"),
        F.expr("try_divide(sum_now + sum_before, known_now + known_before)").alias(
            "hour_mean_sog"
        ),
        F.greatest("max_now", "max_before").alias("hour_max_sog"),
    )


def find_sharpest_turns(
    fixes: DataFrame, n: int = 5, max_leg_duration: int = 10 * MINUTE
) -> DataFrame:
    """Return each ship's top `n` legs under way by absolute rate of turn, in degrees per minute."""
    turns = (
        with_previous_fix(fixes, "sog", "cog")
        .filter(
            (LEG.micros <= max_leg_duration)
            & is_under_way()
            & is_under_way("previous.sog")
        )
        .select(
            "ship_name",
            "time_ts",
            (angle_change("previous.cog", "cog") * MINUTE / LEG.micros).alias(
                "degrees_per_minute"
            ),
            (F.expr("sog - previous.sog") * MINUTE / LEG.micros).alias(
                "knots_per_minute"
            ),
        )
        .filter("degrees_per_minute IS NOT NULL")
    )
    order_by = [F.abs("degrees_per_minute").desc(), F.asc("time_ts")]
    top_turns = top_per_key(turns, ["ship_name"], order_by, n)
    return top_turns.select("ship_name", "place", *turns.columns[1:])


def compute_hours_per_speed_band(fixes: DataFrame, band_knots: int = 5) -> DataFrame:
    """Compute each ship's time in each speed band. A fix's speed applies until the next fix."""
    band = (F.floor(F.col("previous.sog") / band_knots) * band_knots).cast("int")
    band_stats = (
        with_previous_fix(fixes, "sog")
        .filter(LEG.micros <= MAX_FIX_GAP)
        .groupBy("ship_name", band.alias("band_from"))
        .agg(F.count("*").alias("n_fixes"), (F.sum(LEG.micros) / HOUR).alias("hours"))
    )
    total_hours = F.sum("hours").over(Window.partitionBy("ship_name"))
    return band_stats.withColumn("time_share", F.col("hours") / total_hours)
