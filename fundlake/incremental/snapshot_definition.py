"""DuckDB SQL definition of the snapshots for the default dates; see ``fundlake.definitions``."""

from fundlake.definitions import build_definition_sql
from fundlake.incremental.snapshots import DEFAULT_DATES

SNAPSHOTS_SQL = "\nUNION ALL\n".join(
    f"SELECT DATE '{day}' AS snapshot_date, * FROM ({build_definition_sql('fund_indicators', str(day))})"
    for day in DEFAULT_DATES
)
