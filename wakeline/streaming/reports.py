"""Live tables over a stream of raw reports."""

import operator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline import schemas
from wakeline.analytics.legs import is_under_way
from wakeline.functions.times import (
    HOUR,
    MINUTE,
    epoch_micros,
    floor_to,
    from_epoch_micros,
    is_usable_time,
    nearest_micros,
)
from wakeline.load.vessels import (
    normalize_reports,
    get_timestamped_reports,
    position_rules,
    cast_reports,
)
from wakeline.operators.joins import Lookup
from wakeline.operators.keys import most_complete_first, top_per_key
from wakeline.operators.merging import append_new_rows, upsert_by_rank, merge_aggregates
from wakeline.operators.quantiles import QUARTILES, exact_quantiles, tukey_fences
from wakeline.operators.rules import Rule, apply_rules, reason_codes, reason_text
from wakeline.schemas import MEASURES, REPORT_COLUMNS, REPORT_KEY
from wakeline.settings import STANDARD_LIMITS
from wakeline.streaming.live import LiveTable

READINGS_SCHEMA = "ship_name STRING, time_ts TIMESTAMP_NTZ, sog DOUBLE"


class BestReports(LiveTable):
    """Deduplicated reports, keeping the most complete record seen for each key."""

    schemas = {"best": schemas.REPORTS}
    times = {"best": "time"}

    def prepare(self, stream_df):
        return cast_reports(stream_df).select(*REPORT_COLUMNS)

    def apply(self, run, batch_df):
        deduped_df = top_per_key(
            batch_df, ["time", "ship_name"], most_complete_first(MEASURES, MEASURES)
        )
        null_flags = [F.isnull(name).alias(f"no_{name}") for name in MEASURES]
        upsert_by_rank(
            run, "best", deduped_df, REPORT_KEY, rank=F.struct(*null_flags, *MEASURES)
        )

    def read(self):
        return self.target.read("best")


class LatestPositions(LiveTable):
    """The latest valid position per ship. A late report never overwrites a newer one."""

    schemas = {
        "latest": "ship_name STRING, time_ts TIMESTAMP_NTZ, "
        "lat DOUBLE, lon DOUBLE, sog DOUBLE, cog DOUBLE"
    }
    output_mode = "update"

    def prepare(self, stream_df):
        valid_df = apply_rules(
            normalize_reports(stream_df), get_single_report_rules()
        ).filter("NOT rejected")
        rank = F.expr(
            "struct(-micros, lat, lon, sog IS NULL, sog, cog IS NULL, cog, micros)"
        )
        return (
            valid_df.withColumn("micros", nearest_micros("time"))
            .groupBy("ship_name")
            .agg(F.min(rank).alias("best"))
            .select(
                "ship_name", from_epoch_micros("best.micros").alias("time_ts"), "best.*"
            )
        )

    def apply(self, run, batch_df):
        run.upsert("latest", batch_df, ["ship_name"])

    def read(self):
        return self.target.read("latest")


class RuleCounts(LiveTable):
    """Hourly violation counts per validation rule. `ok` counts the reports with no violations."""

    schemas = {"counts": "hour_start TIMESTAMP_NTZ, code STRING, n_rows BIGINT"}
    times = {"counts": "hour_start"}
    output_mode = "update"

    def prepare(self, stream_df):
        hour = F.when(is_usable_time("time"), floor_to(nearest_micros("time"), HOUR))
        codes = reason_codes(reason_text(get_single_report_rules()))
        return (
            normalize_reports(stream_df)
            .select(hour.alias("hour"), F.explode_outer(codes).alias("code"))
            .groupBy("hour", "code")
            .agg(F.count("*").alias("n_rows"))
            .withColumn("hour_start", from_epoch_micros("hour"))
            .fillna({"code": "ok"})
        )

    def apply(self, run, batch_df):
        run.upsert("counts", batch_df, ["hour_start", "code"])

    def read(self):
        return self.target.read("counts")


class SlidingSpeeds(LiveTable):
    """Speed per ship over one-hour windows sliding every 15 minutes. Retransmissions are deduplicated."""

    schemas = {
        "readings": READINGS_SCHEMA,
        "windows": "ship_name STRING, window_start TIMESTAMP_NTZ, "
        "n_readings BIGINT, sog_sum DOUBLE, max_sog DOUBLE",
    }
    times = {"readings": "time_ts", "windows": "window_start"}
    length, slide = HOUR, 15 * MINUTE

    def prepare(self, stream_df):
        return extract_speed_readings(stream_df)

    def apply(self, run, batch_df):
        def build_aggregates(
            n_readings: Column, sum_col: str, max_col: str
        ) -> list[Column]:
            return [
                F.sum(n_readings).alias("n_readings"),
                F.sum(sum_col).alias("sog_sum"),
                F.max(max_col).alias("max_sog"),
            ]

        # Pre-aggregate per slide interval so that only partial aggregates are exploded into windows.
        window_starts = F.sequence(
            F.col("slide") - (self.length - self.slide), "slide", F.lit(self.slide)
        )
        partial_agg_df = (
            append_new_rows(run, "readings", batch_df)
            .groupBy(
                "ship_name",
                floor_to(epoch_micros("time_ts"), self.slide).alias("slide"),
            )
            .agg(*build_aggregates(F.lit(1), "sog", "sog"))
            .withColumn("start", F.explode(window_starts))
            .groupBy("ship_name", from_epoch_micros("start").alias("window_start"))
            .agg(*build_aggregates(F.col("n_readings"), "sog_sum", "max_sog"))
        )
        merge_fns = {
            "n_readings": operator.add,
            "sog_sum": operator.add,
            "max_sog": F.greatest,
        }
        merge_aggregates(
            run, "windows", partial_agg_df, ["ship_name", "window_start"], merge_fns
        )

    def read(self):
        return self.target.read("windows").selectExpr(
            "ship_name",
            "window_start",
            "n_readings",
            "sog_sum / n_readings AS mean_sog",
            "max_sog",
        )


class SpeedAlerts(LiveTable):
    """One alert for each reading that exceeds its ship's speed threshold.

    Thresholds are computed from `history` when the table is created and persisted with it, so
    they stay the same across restarts.
    """

    schemas = {
        "limits": "ship_name STRING, speed_limit DOUBLE",
        "alerts": f"{READINGS_SCHEMA}, speed_limit DOUBLE",
    }
    times = {"alerts": "time_ts"}

    def __init__(self, spark: SparkSession, location: str, history: DataFrame):
        super().__init__(spark, location)
        run = self.target.begin()
        if run.is_unwritten("limits"):
            run.append("limits", compute_speed_thresholds(history))
            run.commit()
        self._limits = Lookup(self.target.read("limits"), ["ship_name"])

    def prepare(self, stream_df):
        return extract_speed_readings(stream_df)

    def apply(self, run, batch_df):
        append_new_rows(
            run, "alerts", self._limits.join(batch_df).filter("sog > speed_limit")
        )

    def read(self):
        return self.target.read("alerts")


def get_single_report_rules() -> list[Rule]:
    """Return the standard validation rules that do not depend on a previous report."""
    return [rule for rule in position_rules(STANDARD_LIMITS) if not rule.needs_previous]


def extract_speed_readings(raw_df: DataFrame) -> DataFrame:
    """Select the ship, timestamp and speed from reports where all three are valid."""
    is_valid_speed = F.col("sog").between(
        STANDARD_LIMITS.sog_min, STANDARD_LIMITS.sog_max
    )
    time_ts = from_epoch_micros("micros").alias("time_ts")
    return (
        get_timestamped_reports(raw_df)
        .filter(is_valid_speed)
        .select("ship_name", time_ts, "sog")
    )


def compute_speed_thresholds(fixes_df: DataFrame, min_fixes: int = 20) -> DataFrame:
    """Compute the upper Tukey fence of under-way speeds for each ship with at least `min_fixes` of them."""
    quartiles_df = exact_quantiles(
        fixes_df.filter(is_under_way()), ["ship_name"], ["sog"], QUARTILES
    )
    _, upper_fence = tukey_fences()
    return quartiles_df.filter(F.col("n_values") >= min_fixes).select(
        "ship_name", upper_fence.alias("speed_limit")
    )
