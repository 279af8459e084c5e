"""DuckDB reference queries for the enrichment jobs."""

from wakeline.plans.inputs_sql import (
    LEGS,
    REPORT_COLUMNS_SQL,
    best,
    enriched,
    build_initial_load_query,
    lookback,
    turn,
    validate_reports,
    with_lookback,
    with_previous_values,
)

_VALIDATED_UPDATES = validate_reports(best("position_updates"))
_CLEAN_FEED = f"({build_initial_load_query('position_feed')})"

PREVIOUS_OBSERVATION = (
    f"SELECT * EXCLUDE (raw_name) FROM {with_previous_values(best('position_feed'))}"
)

SEQUENTIAL_DELTAS = f"""
SELECT ship_name, time, time - prev_time AS time_diff_sec, abs(sog - prev_sog) AS sog_diff
FROM ({PREVIOUS_OBSERVATION})"""

RATE_OF_TURN = f"SELECT ship_name, time_ts, cog, rot FROM {_CLEAN_FEED}"

ACCELERATION = f"SELECT ship_name, time_ts, sog, acceleration FROM {_CLEAN_FEED}"

DISTANCE_TRAVELED = (
    f"SELECT ship_name, time_ts, lat, lon, distance_traveled FROM {_CLEAN_FEED}"
)

LEG_TURNS = f"SELECT ship_name, time_ts, {turn('prev_cog', 'cog')} AS turn FROM {LEGS}"

LEG_MILES = f"SELECT ship_name, time_ts, leg_miles AS miles FROM {LEGS}"

LATEST_PER_SHIP = f"FROM {lookback('silver_positions')}"

UNION_LOOKBACK = f"""
SELECT *, true AS is_lookback FROM {lookback("silver_positions")}
UNION ALL
SELECT {REPORT_COLUMNS_SQL}, false FROM {_VALIDATED_UPDATES} WHERE NOT rejected"""

LOOKBACK_PRECEDENCE = f"FROM {with_lookback(_VALIDATED_UPDATES, 'silver_positions')}"

ENRICH_TRACKS = f"FROM {enriched(_VALIDATED_UPDATES, 'silver_positions')}"
