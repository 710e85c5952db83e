"""Per-table load settings: business keys, ordering, tracked columns, rule lists and history column names."""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame

END_OF_TIME = "9999-12-31 23:59:59"


@dataclass(frozen=True)
class LoadSettings:
    """How one target table is checked and merged.

    ``tracked`` None means every attribute except the ``order_by`` columns;
    ``not_null`` / ``unique`` None means rules derived from the data.
    """

    table_name: str
    business_keys: list[str]
    order_by: list[str]
    tracked: list[str] | None = None
    not_null: list[str] | None = None
    unique: list[str] | None = None
    missing_threshold: float = 0.3
    sample_rows: int = 100
    valid_from_col: str = "valid_from"
    valid_to_col: str = "valid_to"
    is_current_col: str = "is_current"
    end_of_time: str = END_OF_TIME
    staging_db: str = "staging"
    target_db: str = "target"
    tie_break: list[str] | None = field(default=None)

    @property
    def history_cols(self) -> list[str]:
        return [self.valid_from_col, self.valid_to_col, self.is_current_col]

    def attributes(self, columns: list[str]) -> list[str]:
        """Non-key, non-history columns in table order."""
        skip = set(self.business_keys) | set(self.history_cols)
        return [c for c in columns if c not in skip]

    def tracked_columns(self, columns: list[str]) -> list[str]:
        if self.tracked is not None:
            return list(self.tracked)
        return [c for c in self.attributes(columns) if c not in set(self.order_by)]

    def with_(self, **changes) -> "LoadSettings":
        return replace(self, **changes)


def read_settings(settings_df: DataFrame) -> dict[str, LoadSettings]:
    """Read a settings table (one row per target table; it does not grow) into driver-side objects."""
    out = {}
    for row in settings_df.collect():
        d = row.asDict()
        out[d["table_name"]] = LoadSettings(
            table_name=d["table_name"],
            business_keys=list(d["business_keys"]),
            order_by=list(d["order_by"]),
            tracked=None if d.get("tracked") is None else list(d["tracked"]),
            not_null=None if d.get("not_null") is None else list(d["not_null"]),
            unique=None if d.get("unique") is None else list(d["unique"]),
            missing_threshold=float(d["missing_threshold"]),
            sample_rows=int(d["sample_rows"]),
            valid_from_col=d["valid_from_col"],
            valid_to_col=d["valid_to_col"],
            is_current_col=d["is_current_col"],
            end_of_time=d["end_of_time"],
            staging_db=d["staging_db"],
            target_db=d["target_db"],
        )
    return out
