"""Vessel load settings and configuration file parsing."""

import json
import math
import posixpath
import tomllib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field, fields, replace
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

from wakeline.sources import files


class SettingsError(ValueError):
    """Raised when settings cannot be parsed or are invalid."""


@dataclass(frozen=True)
class Limits:
    """Validation thresholds: inclusive valid ranges and the maximum plausible speed change in knots."""

    lat_min: float = -90.0
    lat_max: float = 90.0
    lon_min: float = -180.0
    lon_max: float = 180.0
    sog_min: float = 0.0
    sog_max: float = 60.0
    max_sog_diff: float = 40.0
    cog_min: float = 0.0
    cog_max: float = 360.0

    @classmethod
    def over_defaults(cls, overrides: Mapping[str, object]) -> "Limits":
        """Build limits from `overrides`, using the default for any missing, null or NaN value."""
        _require_known_keys(overrides, [limit.name for limit in fields(cls)], "limit")
        non_null_overrides = {
            name: value for name, value in overrides.items() if value is not None
        }
        for name, value in non_null_overrides.items():
            if isinstance(value, bool) or not isinstance(value, int | float):
                raise SettingsError(f"The limit {name} must be a number, not {value!r}")
        return cls(
            **{
                name: float(v)
                for name, v in non_null_overrides.items()
                if not math.isnan(v)
            }
        )


# The standard jobs use a higher speed limit so that high-speed craft pass validation.
STANDARD_LIMITS = Limits(sog_max=100.0)


@dataclass(frozen=True)
class Settings:
    """Source, target and validation settings for a load run."""

    source: str = "data/raw"
    source_format: str = "parquet"
    target: str = "data/silver"
    remember_rejects: bool = False
    limits: Limits = field(default_factory=Limits)


def read_settings(spark: SparkSession, location: str) -> Settings:
    """Merge a TOML, JSON or YAML file with the defaults, resolving relative paths against its directory."""
    config = _parse(
        files.read_text(spark, location), posixpath.splitext(location)[1].lower()
    )
    expected_types = {setting.name: setting.type for setting in fields(Settings)} | {
        "limits": dict
    }
    _require_known_keys(config, list(expected_types), "setting")
    for name, value in config.items():
        if not isinstance(value, expected_types[name]):
            raise SettingsError(
                f"The setting {name} must be a {expected_types[name].__name__}: {value!r}"
            )
    settings = Settings(
        **{**config, "limits": Limits.over_defaults(config.get("limits", {}))}
    )
    config_dir = posixpath.dirname(files.qualify_path(spark, location))
    return replace(
        settings,
        source=_anchored(config_dir, settings.source),
        target=_anchored(config_dir, settings.target),
    )


def read_profiles(profiles_df: DataFrame) -> Iterator[tuple[str, Limits]]:
    """Yield a (profile name, limits) pair for each row, using defaults for missing limits."""
    for row in profiles_df.toLocalIterator():
        profile = row.asDict()
        yield profile.pop("profile_name"), Limits.over_defaults(profile)


def _parse(text: str, extension: str) -> dict:
    parsers = {
        ".toml": tomllib.loads,
        ".json": json.loads,
        ".yaml": _yaml,
        ".yml": _yaml,
    }
    if extension not in parsers:
        raise SettingsError(f"A settings file must end in one of {', '.join(parsers)}")
    try:
        parsed = parsers[extension](text)
    except ValueError as error:
        raise SettingsError(f"The settings file cannot be read: {error}") from error
    if not isinstance(parsed, dict):
        raise SettingsError("A settings file must map names to values")
    return parsed


def _yaml(text: str) -> object:
    try:
        import yaml
    except ImportError as error:
        raise ValueError("YAML needs the PyYAML package") from error
    try:
        parsed = yaml.safe_load(text)
    except yaml.YAMLError as error:
        raise ValueError(error) from error
    return {} if parsed is None else parsed


def _require_known_keys(
    config: Mapping[str, object], known_keys: list[str], kind: str
) -> None:
    for name in config:
        if name not in known_keys:
            raise SettingsError(
                f"Unknown {kind} {name!r}; expected one of {', '.join(known_keys)}"
            )


def _anchored(base_dir: str, path: str) -> str:
    return path if urlparse(path).scheme else posixpath.join(base_dir, path)
