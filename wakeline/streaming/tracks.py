"""Live tables over a stream of published fixes, which may arrive out of order."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wakeline.analytics.coverage import merge_sessions, spans
from wakeline.analytics.legs import LEG, Move, with_previous_fix
from wakeline.functions.times import DAY, epoch_micros, floor_to, from_epoch_micros
from wakeline.functions.values import sum_or_zero
from wakeline.sources.scratch import checkpoint
from wakeline.streaming.live import LiveTable

SHIP_DAY_KEYS = ["ship_name", "fix_day"]
POSITION_TYPE = "STRUCT<lat: DOUBLE, lon: DOUBLE>"


class TrackSessions(LiveTable):
    """Sessions of continuous coverage per ship. Only the sessions are stored, not the fixes.

    Sessions are split at midnight on write and merged on read, so a batch updates only the days
    it contains, regardless of when a session started.
    """

    schemas = {
        "sessions": "ship_name STRING, fix_day DATE, start BIGINT, end BIGINT, n_fixes BIGINT, max_sog DOUBLE"
    }
    times = {"sessions": "fix_day"}

    def prepare(self, stream_df):
        return stream_df.select(
            "ship_name", epoch_micros("time_ts").alias("micros"), "sog"
        )

    def apply(self, run, batch_df):
        spans_df = spans(
            batch_df, F.count("*").alias("n_fixes"), F.max("sog").alias("max_sog")
        )
        spans_df = checkpoint(
            spans_df.withColumn("fix_day", F.to_date(from_epoch_micros("start")))
        )
        day_counts = run.count_days("sessions", spans_df)
        existing_df = run.read("sessions", day_counts.days).join(
            spans_df, SHIP_DAY_KEYS, "semi"
        )
        run.upsert(
            "sessions",
            merge_sessions(existing_df.unionByName(spans_df), SHIP_DAY_KEYS),
            SHIP_DAY_KEYS,
            day_counts,
        )

    def read(self):
        return merge_sessions(self.target.read("sessions"), ["ship_name"]).select(
            "ship_name",
            from_epoch_micros("start").alias("start_ts"),
            from_epoch_micros("end").alias("end_ts"),
            "n_fixes",
            "max_sog",
        )


class DailyDistances(LiveTable):
    """Daily distance in miles per ship. Each leg is attributed to the day of its later fix.

    A late fix affects only its own day, which is recomputed from the stored fixes. Legs that cross
    a day boundary are added on read, using each day's stored first and last positions.
    """

    schemas = {
        "fixes": "ship_name STRING, time_ts TIMESTAMP_NTZ, fix_day DATE, lat DOUBLE, lon DOUBLE",
        "days": "ship_name STRING, fix_day DATE, n_fixes BIGINT, miles_within DOUBLE, "
        f"first {POSITION_TYPE}, last {POSITION_TYPE}",
    }
    times = {"fixes": "time_ts", "days": "fix_day"}

    def prepare(self, stream_df):
        return stream_df.selectExpr(
            "ship_name", "time_ts", "date(time_ts) AS fix_day", "lat", "lon"
        )

    def apply(self, run, batch_df):
        day_counts = run.count_days("fixes", batch_df)
        has_new_days_only = run.is_unwritten("fixes", day_counts.days)
        affected_df = run.append("fixes", batch_df, day_counts)
        if not has_new_days_only:
            affected_df = run.read("fixes", day_counts.days).join(
                affected_df.select(*SHIP_DAY_KEYS).distinct(), SHIP_DAY_KEYS, "semi"
            )
        run.upsert(
            "days", _aggregate_daily_tracks(affected_df), SHIP_DAY_KEYS, day_counts
        )

    def read(self):
        # Each ship's window partition holds only one row per day.
        previous_position = F.lag("last").over(
            Window.partitionBy("ship_name").orderBy("fix_day")
        )
        miles = F.col("miles_within") + F.zeroifnull(Move("before", "first").miles)
        daily_df = self.target.read("days").withColumn("before", previous_position)
        return daily_df.select(*SHIP_DAY_KEYS, "n_fixes", miles.alias("miles"))


def _aggregate_daily_tracks(fixes_df: DataFrame) -> DataFrame:
    """Compute the fix count, intraday miles, and first and last positions per ship and day."""
    is_same_day = F.col("previous.micros") >= floor_to("micros", DAY)
    first_position, last_position = (
        F.struct(
            agg_fn("lat", "micros").alias("lat"), agg_fn("lon", "micros").alias("lon")
        )
        for agg_fn in (F.min_by, F.max_by)
    )
    return (
        with_previous_fix(fixes_df, "lat", "lon")
        .groupBy(*SHIP_DAY_KEYS)
        .agg(
            F.count("*").alias("n_fixes"),
            sum_or_zero(F.when(is_same_day, LEG.miles)).alias("miles_within"),
            first_position.alias("first"),
            last_position.alias("last"),
        )
    )
