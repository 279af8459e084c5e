"""Feed definitions, which hold all the feed-specific configuration that the load stages need."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

from wakeline.operators.rules import Rule

SILVER = "silver"
REJECTS = "rejects"
LOOKBACK = "lookback"


@dataclass(frozen=True)
class StoredTime:
    """The published time column and its conversions from and to source time, which must preserve the date."""

    name: str
    from_reported: Callable[[str], Column] = F.col
    to_reported: Callable[[str], Column] = F.col


@dataclass(frozen=True, eq=False)
class Feed:
    """Configuration for a time series with one record per entity and timestamp.

    Attributes:
        columns: Source column names mapped to SQL types, including `entity` and `time`.
            The other columns act as deduplication tiebreakers, in this order.
        entity: The column that identifies the entity a record belongs to.
        time: The column that orders an entity's records: a timestamp, or epoch seconds as a double.
        stored_time: The published representation of `time`.
        prefer_present: Columns where non-null values are preferred when deduplicating, highest priority first.
        rules: Data quality rules, in the order in which their codes are reported.
        features: Derived double columns by name. They may reference the `previous` struct, which
            holds the entity's previous valid record.
        tracked: The columns available in `previous`, in addition to `time`.
        clean_entity: Normalizes the source `entity` value for publishing.
        clean_measures: Replacement expressions for other columns, applied just before the rules.
    """

    columns: Mapping[str, str]
    entity: str
    time: str
    stored_time: StoredTime
    prefer_present: Sequence[str]
    rules: Sequence[Rule]
    features: Mapping[str, Column]
    tracked: Sequence[str]
    clean_entity: Callable[[str], Column] = F.col
    clean_measures: Mapping[str, Column] = field(default_factory=dict)

    @property
    def measures(self) -> list[str]:
        """The non-key source columns."""
        return [name for name in self.columns if name not in (self.entity, self.time)]

    @property
    def stored_key(self) -> list[str]:
        """The primary key columns of the published table."""
        return [self.entity, self.stored_time.name]

    @property
    def published_columns(self) -> list[str]:
        """The columns of the published table, excluding the run timestamp."""
        return [*self.stored_key, *self.measures, *self.features]

    @property
    def table_schemas(self) -> dict[str, str]:
        """The DDL schema of each target table.

        In the rejects table, `received` holds the raw record before cleaning. It is null unless the
        run had `remember_rejects` enabled.
        """
        column_ddl = {
            name: f"`{name}` {sql_type}" for name, sql_type in self.columns.items()
        }
        entity = column_ddl[self.entity]
        measures = [column_ddl[name] for name in self.measures]
        silver = [
            entity,
            f"`{self.stored_time.name}` TIMESTAMP_NTZ",
            *measures,
            *[f"`{name}` DOUBLE" for name in self.features],
            "elt_published_at TIMESTAMP_NTZ",
        ]
        rejects = [
            entity,
            f"raw_time {self.columns[self.time]}",
            *measures,
            "dq_reason STRING",
            "elt_rejected_at TIMESTAMP_NTZ",
            f"received STRUCT<{', '.join(column_ddl.values())}>",
        ]
        return {
            SILVER: ", ".join(silver),
            REJECTS: ", ".join(rejects),
            LOOKBACK: ", ".join(silver),
        }

    @property
    def table_times(self) -> dict[str, str]:
        """The time columns used to partition the target tables by day."""
        return {SILVER: self.stored_time.name, REJECTS: "raw_time"}
