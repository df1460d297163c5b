"""Type 2 slowly changing dimension (SCD2) for fund attributes."""

from pyspark.sql import DataFrame, SparkSession

from fundlake.models.funds import RECORD_ORDER
from fundlake.operators.ranking import first_per_key
from fundlake.operators.versions import build_scd2_history
from fundlake.plans.warehouse import Warehouse, open_models

TRACKED_COLUMNS = (
    "ticker",
    "fund_name",
    "administrator",
    "manager",
    "segment",
    "is_active",
)

# Tie-break order for deduplicating a fund's records with the same effective timestamp.
EFFECTIVE_ORDER = (*RECORD_ORDER, "is_active DESC")


def get_records_with_effective_at(records: DataFrame) -> DataFrame:
    """Add ``effective_at`` to the master records and drop those where it is null."""
    timestamped_df = records.selectExpr(
        "*", "coalesce(updated_at, created_at) AS effective_at"
    )
    return timestamped_df.where("effective_at IS NOT NULL")


def build_attribute_history(records: DataFrame) -> DataFrame:
    """Build each fund's SCD2 history, with no gaps or overlaps between validity periods."""
    deduplicated_df = first_per_key(
        get_records_with_effective_at(records),
        ["cnpj", "effective_at"],
        EFFECTIVE_ORDER,
    )
    return build_scd2_history(deduplicated_df, "cnpj", "effective_at", TRACKED_COLUMNS)


def fund_attribute_history(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Publish fund attributes as an SCD2 table with version numbers and validity periods.

    This allows historical metrics to be grouped by a fund's point-in-time attributes.
    """
    history = build_attribute_history(open_models(spark, source_dir)["stage_funds"])
    return (
        Warehouse(spark, target_dir)
        .table("history", "fund_attributes")
        .overwrite(history)
    )
