"""The vessel position feed: schema, data quality rules and derived features."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline import schemas
from wakeline.functions.geo import angle_change, great_circle_miles
from wakeline.functions.text import parse_number, trim_name
from wakeline.functions.times import (
    CALENDAR_END,
    epoch_seconds,
    from_epoch_seconds,
    is_usable_time,
    nearest_micros,
)
from wakeline.functions.values import nan_to_null
from wakeline.load.feed import Feed, StoredTime
from wakeline.operators.rules import Rule
from wakeline.schemas import MEASURES
from wakeline.settings import STANDARD_LIMITS, Limits

NUMERIC_COLUMNS = ("time", *MEASURES)


def vessel_feed(limits: Limits = STANDARD_LIMITS) -> Feed:
    """Define the position report feed, enriched with course change, speed change and distance traveled."""
    return Feed(
        columns={"ship_name": "STRING", **dict.fromkeys(NUMERIC_COLUMNS, "DOUBLE")},
        entity="ship_name",
        time="time",
        stored_time=StoredTime("time_ts", from_epoch_seconds, epoch_seconds),
        prefer_present=MEASURES,
        rules=position_rules(limits),
        features=motion_features(),
        tracked=MEASURES,
        clean_entity=trim_name,
        clean_measures={name: nan_to_null(name) for name in MEASURES},
    )


def position_rules(limits: Limits) -> list[Rule]:
    """Build the data quality rules for position reports. The limits may be numbers or columns.

    Ship name, time and position are required, so an invalid value in any of them rejects the report.
    An invalid speed or course is only set to null, which preserves the position.
    """

    def build_measure_rules(
        name: str, low: float, high: float, column_to_null: str | None = None
    ) -> list[Rule]:
        return [
            Rule(f"{name}_missing", F.isnull(name), column_to_null),
            Rule(
                f"{name}_out_of_range", ~F.col(name).between(low, high), column_to_null
            ),
        ]

    def build_sequence_rule(code: str, is_violation: Column) -> Rule:
        is_comparable = F.expr("ship_name <> '' AND previous.time IS NOT NULL")
        return Rule(code, is_comparable & is_violation, needs_previous=True)

    # Subtracting two infinite speeds gives NaN, which must not count as an extreme speed change.
    speed_diff = nan_to_null(F.expr("abs(sog - previous.sog)"))
    return [
        Rule("ship_name_missing", F.expr("ship_name IS NULL OR ship_name = ''")),
        Rule("time_missing", F.isnull("time")),
        Rule("time_non_positive", F.expr("time <= 0")),
        *build_measure_rules("lat", limits.lat_min, limits.lat_max),
        *build_measure_rules("lon", limits.lon_min, limits.lon_max),
        Rule("gps_zero_coordinates", F.expr("lat = 0 AND lon = 0")),
        *build_measure_rules(
            "sog", limits.sog_min, limits.sog_max, column_to_null="sog"
        ),
        *build_measure_rules(
            "cog", limits.cog_min, limits.cog_max, column_to_null="cog"
        ),
        build_sequence_rule("time_not_increasing", F.expr("time <= previous.time")),
        build_sequence_rule("sog_extreme_diff", speed_diff > limits.max_sog_diff),
        Rule("time_out_of_range", F.col("time") >= CALENDAR_END),
    ]


def motion_features() -> dict[str, Column]:
    """Return course change (degrees), speed change (knots) and miles since `previous`, as deltas rather than rates."""
    return {
        "rot": angle_change("previous.cog", "cog"),
        "acceleration": F.expr("sog - previous.sog"),
        "distance_traveled": great_circle_miles(
            "previous.lat", "previous.lon", "lat", "lon"
        ),
    }


def cast_reports(raw_reports: DataFrame) -> DataFrame:
    """Cast the numeric columns to double from strings or narrower numeric types.

    Unparseable strings and NaN times become null. Ship names and any extra columns are unchanged.
    """
    dtypes = dict(raw_reports.dtypes)
    numeric_exprs = {
        name: (
            parse_number(name)
            if dtypes[name] == "string"
            else F.col(name).cast("double")
        )
        for name in NUMERIC_COLUMNS
    }
    return raw_reports.withColumns(
        {**numeric_exprs, "time": nan_to_null(numeric_exprs["time"])}
    )


def read_reports(
    spark: SparkSession, location: str, source_format: str = "parquet"
) -> DataFrame:
    """Read typed reports from Parquet, ORC, CSV (with a header) or JSON Lines files.

    Text formats are read as strings first, so a malformed number affects one value, not the whole row.
    """
    if source_format in ("csv", "json"):
        reader = spark.read.schema(schemas.TEXT_REPORTS)
        reader = reader.options(header=True, enforceSchema=False, escape='"')
    else:
        reader = spark.read.schema(schemas.REPORTS)
    return cast_reports(reader.format(source_format).load(location))


def normalize_reports(raw_reports: DataFrame) -> DataFrame:
    """Trim ship names and convert already numeric columns to doubles, replacing NaN with null."""
    numeric_exprs = {name: nan_to_null(name) for name in NUMERIC_COLUMNS}
    return raw_reports.withColumns(
        {"ship_name": trim_name("ship_name"), **numeric_exprs}
    )


def get_timestamped_reports(raw_reports: DataFrame) -> DataFrame:
    """Return normalized reports that have a ship name and a valid time, adding the time as `micros`."""
    valid_reports = normalize_reports(
        raw_reports.filter(is_usable_time("time"))
    ).filter("ship_name <> ''")
    return valid_reports.withColumn("micros", nearest_micros("time"))
