"""Detecting new dimension members and resolving natural keys to surrogate keys."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ladderflow.functions.times import calendar_attributes, start_of_year
from ladderflow.operators.frames import with_derived_columns, aliased_columns
from ladderflow.operators.lookup import join_lookup
from ladderflow.schema import COUNTRIES, DATES, TABLE_ID_COLUMNS


@dataclass(frozen=True)
class Dimension:
    """A dimension table with immutable members (SCD type 0).

    ``natural_key`` identifies a member, ``from_event`` is the SQL expression that derives that key
    from a scored event, and ``attributes`` derives the remaining columns from the key.
    """

    table: str
    natural_key: str
    from_event: str
    attributes: Mapping[str, str] = field(default_factory=dict)

    def unseen_members(
        self,
        events: DataFrame,
        dim_df: DataFrame,
        order_cols: Sequence[str],
        time_col: str,
    ) -> DataFrame:
        """Return members missing from ``dim_df``, with the ``order_cols`` and ``time_col`` values of their first event."""
        sort_key = (
            order_cols[0]
            if len(order_cols) == 1
            else f"struct({', '.join(order_cols)})"
        )
        first_event_aggs = {
            name: f"min_by({name}, {sort_key})" for name in order_cols
        } | {"created_at": f"min_by({time_col}, {sort_key})"}
        members = (
            self._keyed(events)
            .groupBy(self.natural_key)
            .agg(*aliased_columns(first_event_aggs))
        )
        return with_derived_columns(
            members.join(dim_df, self.natural_key, "left_anti"), self.attributes
        )

    def resolve(
        self, events: DataFrame, dim_df: DataFrame, dim_row_count: int
    ) -> DataFrame:
        """Add the dimension's surrogate key to each event. Duplicate members resolve to the lowest key."""
        surrogate_key = TABLE_ID_COLUMNS[self.table]
        key_lookup = dim_df.groupBy(self.natural_key).agg(
            F.min(surrogate_key).alias(surrogate_key)
        )
        return join_lookup(
            self._keyed(events),
            key_lookup,
            [self.natural_key],
            lookup_rows=dim_row_count,
            spread_by="raw_event_id",
        )

    def _keyed(self, events: DataFrame) -> DataFrame:
        return with_derived_columns(events, {self.natural_key: self.from_event})


COUNTRY_DIMENSION = Dimension(COUNTRIES, "country_name", "country")
DATE_DIMENSION = Dimension(
    DATES, "full_date", start_of_year("source_year"), calendar_attributes("full_date")
)
DIMENSIONS = (COUNTRY_DIMENSION, DATE_DIMENSION)
