"""Profiling of raw sources: schema drift, parse failures and freshness."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake.functions import payload
from fundlake.functions.dates import seconds_between
from fundlake.operators.frames import from_rows, union_all
from fundlake.operators.order_statistics import percentile, with_cumulative_weight
from fundlake.plans.lineage import RawInput
from fundlake.sources import fields
from fundlake.sources.raw import RAW_TABLES, RawTables
from fundlake.storage.scratch import Scratch, materialize

LATE_AFTER_SECONDS = 24 * 60 * 60

_NUMERIC_SOURCES = (
    "raw_quotes",
    "raw_distributions",
    "raw_fii_monthly_reports",
    "raw_fiagro_monthly_reports",
)
_OUTCOMES = ("absent", "json_null", "invalid", "parsed")

_LEVELS_PER_PASS = 6
_JSON_OBJECT_TYPE = "map<string, variant>"
_JSON_TYPE_EXPR = f"""CASE
    WHEN try_cast(value AS {_JSON_OBJECT_TYPE}) IS NOT NULL THEN 'object'
    WHEN try_cast(value AS array<variant>) IS NOT NULL THEN 'array'
    ELSE coalesce(
        map('STRING', 'string', 'BOOLEAN', 'boolean', 'VOID', 'null')[schema_of_variant(value)],
        'number')
END"""


def union_sources(raw: RawInput) -> DataFrame:
    """Union all raw tables, adding the table name as a ``source`` column."""
    return union_all(
        raw[table].selectExpr(f"'{table}' AS source", "*") for table in RAW_TABLES
    )


def profile_key_paths(df: DataFrame) -> DataFrame:
    """Return occurrence counts and first and last load times per source, key path and JSON type.

    Objects are traversed to any depth; arrays are not expanded. Payloads are scanned once and
    flattened several levels deep. Only objects nested deeper than that need another pass.
    """
    scratch = Scratch(df.sparkSession)
    nodes_df = payload.parse_records(
        df, _JSON_OBJECT_TYPE, keep=["source", "loaded_at"]
    ).selectExpr(
        "source",
        "1L AS occurrences",
        "loaded_at AS first_loaded_at",
        "loaded_at AS last_loaded_at",
        "string(NULL) AS path",
        "record AS children",
    )
    stats_dfs = []
    while True:
        nodes_df = nodes_df.selectExpr("*", "cast(NULL AS variant) AS value")
        for _ in range(_LEVELS_PER_PASS):
            nodes_df = _expand_objects(nodes_df)
        typed_df = nodes_df.where("value IS NOT NULL").selectExpr(
            "*",
            f"{_JSON_TYPE_EXPR} AS json_type",
            "nvl2(children, string(value), NULL) AS unopened",
        )
        stats_dfs.append(
            scratch.materialize(_aggregate_path_stats(typed_df, "unopened"))
        )
        unexpanded_df = stats_dfs[-1].where("unopened IS NOT NULL")
        if unexpanded_df.isEmpty():
            return _aggregate_path_stats(union_all(stats_dfs))
        nodes_df = unexpanded_df.selectExpr(
            "* EXCEPT (json_type, unopened)",
            f"cast(parse_json(unopened) AS {_JSON_OBJECT_TYPE}) AS children",
        )


def _expand_objects(nodes_df: DataFrame) -> DataFrame:
    """Explode ``children`` by one level, keeping each parent row with its ``children`` cleared."""
    parent_expr = "array(struct(string(NULL) AS key, value))"
    entries_expr = (
        f"nvl2(children, concat({parent_expr}, map_entries(children)), {parent_expr})"
    )
    return nodes_df.selectExpr(
        "* EXCEPT (value, children)", f"inline({entries_expr})"
    ).selectExpr(
        "* EXCEPT (path, key)",
        "coalesce(concat(path, '.', key), path, key) AS path",
        f"nvl2(key, try_cast(value AS {_JSON_OBJECT_TYPE}), NULL) AS children",
    )


def _aggregate_path_stats(nodes_df: DataFrame, *extra_keys: str) -> DataFrame:
    return nodes_df.groupBy("source", "path", "json_type", *extra_keys).agg(
        F.expr("sum(occurrences) AS occurrences"),
        F.expr("min(first_loaded_at) AS first_loaded_at"),
        F.expr("max(last_loaded_at) AS last_loaded_at"),
    )


def profile_numeric_fields(df: DataFrame, source: str) -> DataFrame:
    """Count the parse outcomes of each numeric field across a raw table's readable payloads.

    ``recoverable`` counts the unparsed values for which a fallback key holds a valid number.
    """
    field_exprs, summary_exprs = {}, []
    for name, field in fields.FIELDS_BY_TABLE[source].items():
        if field.kind == "number":
            field_exprs[name] = payload.number_outcome(*field.keys)
            field_exprs[f"{name}_fallback"] = payload.first_number(*field.keys[1:])
            count_exprs = ", ".join(
                f"count_if({name} = '{outcome}') AS {outcome}" for outcome in _OUTCOMES
            )
            recoverable_expr = (
                f"count_if({name} != 'parsed' AND {name}_fallback IS NOT NULL)"
            )
            summary_exprs.append(
                f"struct('{name}' AS field, {count_exprs}, {recoverable_expr} AS recoverable)"
            )
    return (
        payload.read_fields(df, field_exprs)
        .where("readable")
        .selectExpr(f"array({', '.join(summary_exprs)}) AS summaries")
        .selectExpr(f"'{source}' AS source", "inline_outer(summaries)")
    )


def profile_freshness(df: DataFrame) -> DataFrame:
    """Return each raw table's last load time and exact ingestion lag statistics, in seconds.

    Lag is the time from the source's ``updated_at`` to ``loaded_at``. Freshness is measured against
    the most recently loaded table, not the current time.
    """
    timestamp_fields = {"updated_at": fields.SOURCE_TIMESTAMPS["updated_at"]}
    lags_df = materialize(
        payload.read_fields(df, timestamp_fields, keep=["source", "loaded_at"])
        .groupBy(
            "source", F.expr(f"{seconds_between('updated_at', 'loaded_at')} AS lag")
        )
        .agg(
            F.expr("count(*) AS row_count"), F.expr("max(loaded_at) AS last_loaded_at")
        )
    )
    # Add placeholder rows so that empty tables still appear in the result.
    placeholders_df = from_rows(df.sparkSession, zip(RAW_TABLES), "source string")
    return (
        with_cumulative_weight(
            lags_df, ["source"], "lag", weight="if(lag IS NULL, 0, row_count)"
        )
        .unionByName(placeholders_df, allowMissingColumns=True)
        .groupBy("source")
        .agg(
            F.expr("zeroifnull(sum(row_count)) AS row_count"),
            F.expr("max(last_loaded_at) AS last_loaded_at"),
            F.expr("zeroifnull(max(group_weight)) AS timed_rows"),
            F.expr(f"sum(if(lag > {LATE_AFTER_SECONDS}, row_count, 0)) AS late_rows"),
            F.expr(f"{percentile('lag', 50)} AS median_lag"),
            F.expr(f"{percentile('lag', 99)} AS p99_lag"),
            F.expr("max(lag) AS max_lag"),
        )
        .withColumn("newest_load", lags_df.selectExpr("max(last_loaded_at)").scalar())
        .selectExpr(
            "source",
            "row_count",
            "last_loaded_at",
            f"{seconds_between('last_loaded_at', 'newest_load')} AS seconds_behind",
            "* EXCEPT (source, row_count, last_loaded_at, newest_load)",
        )
    )


def payload_schema_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the keys and JSON types in source payloads, with when each was first and last seen.

    This exposes renamed keys and type changes before they appear as missing values in a model.
    """
    return profile_key_paths(union_sources(RawTables(spark, source_dir)))


def lost_numeric_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the values per numeric field that were present in the payload but parsed to null.

    Parsing never raises, so these failures are only visible here.
    """
    raw = RawTables(spark, source_dir)
    return union_all(
        profile_numeric_fields(raw[source], source) for source in _NUMERIC_SOURCES
    )


def source_freshness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the freshness and ingestion lag of each source."""
    return profile_freshness(union_sources(RawTables(spark, source_dir)))
