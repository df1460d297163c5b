"""Warehouse storage: one table per model, grouped by layer, plus report and quarantine tables."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from fundlake.functions.text import quote_identifier
from fundlake.plans.lineage import GOLD, LAYERS, MODELS, Models, get_raw_sources
from fundlake.sources.raw import RawInput, RawTables, get_load_markers
from fundlake.storage import files
from fundlake.storage.scratch import Scratch
from fundlake.storage.table import Table

# Partition fact tables by year so that date filters skip the files of other years.
_PARTITIONS = {
    "fact_daily_quotes": "year(date)",
    "fact_distributions": "year(base_date)",
}


class Warehouse:
    """The tables under ``location``, which defaults to a temporary folder in scratch storage.

    If ``database_prefix`` is set (even to an empty string), publishing also updates the catalog
    view ``<prefix><layer>.<model>``, so that other sessions and BI tools can query the new rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str | None = None,
        database_prefix: str | None = None,
    ):
        self.spark = spark
        self.location = location or Scratch(spark).folder
        self.database_prefix = database_prefix

    def table(self, namespace: str, name: str) -> Table:
        """Return a table in a layer or another namespace, such as ``reports`` or ``quarantine``."""
        return Table(self.spark, f"{self.location}/{namespace}/{name}")

    def model_table(self, model: str) -> Table:
        return self.table(MODELS[model].layer, model)

    def read(self, model: str) -> DataFrame:
        return self.model_table(model).read()

    def publish(self, model: str, df: DataFrame, **tags) -> DataFrame:
        """Overwrite a model's table and return a DataFrame that reads the stored data.

        Also registers the temporary view ``<layer>_<model>`` in this session.
        """
        table = self.model_table(model)
        published_df = table.overwrite(df, partition_by=_PARTITIONS.get(model), **tags)
        published_df.createOrReplaceTempView(view_name(model))
        if self.database_prefix is not None:
            self._expose_in_catalog(model)
        return published_df

    def begin(self, raw: RawInput, models: Iterable[str]) -> dict[str, dict[str, str]]:
        """Record the location of the raw tables and return the ``loads`` tag for each model.

        Load markers are captured before the build, so rows arriving during it count as unprocessed.
        """
        folder = (
            files.to_absolute_uri(self.spark, raw.folder)
            if isinstance(raw, RawTables)
            else None
        )
        state_table = self.table("runs", "source")
        if state_table.tags().get("folder") != folder:
            state_table.note(folder=folder)
        return _loads(raw, models)

    def source(self) -> RawTables | None:
        """Return the raw tables used by the last build, or None if no folder was recorded."""
        folder = self.table("runs", "source").tags().get("folder")
        return RawTables(self.spark, folder) if folder else None

    def published(self) -> dict[str, DataFrame]:
        """Read all published models from storage."""
        return {
            model: table.read() for model, table in self._published_tables().items()
        }

    def out_of_date(self, loads: dict[str, dict[str, str]] | None = None) -> set[str]:
        """Return the published models that have not processed ``loads`` (default: all loads)."""
        tables = self._published_tables()
        if loads is None:
            loads = _loads(self.source() or {}, tables)
        return {
            model
            for model, table in tables.items()
            if not loads[model].items() <= table.tags().get("loads", {}).items()
        }

    def readable(self, out_of_date: set[str] | None = None) -> dict[str, DataFrame]:
        """Return the published models that can be read directly from storage.

        Gold tables are served as stored until rebuilt. Bronze and silver tables must reflect the
        current raw rows, so stale ones are excluded and have to be recomputed.
        """
        stale_models = self.out_of_date() if out_of_date is None else out_of_date
        return {
            model: df
            for model, df in self.published().items()
            if model not in stale_models or MODELS[model].layer == GOLD
        }

    def register_views(self) -> None:
        """Register each published model as the temporary view ``<layer>_<model>``."""
        models = open_models(self.spark, self.location)
        for model in self._published_tables():
            models[model].createOrReplaceTempView(view_name(model))

    def _published_tables(self) -> dict[str, Table]:
        table_paths = files.matching(
            self.spark, f"{self.location}/{{{','.join(LAYERS)}}}/*"
        )
        names = {path.rpartition("/")[2] for path in table_paths}
        tables = {model: self.model_table(model) for model in MODELS if model in names}
        return {model: table for model, table in tables.items() if table.last_commit()}

    def _expose_in_catalog(self, model: str) -> None:
        database = quote_identifier(f"{self.database_prefix}{MODELS[model].layer}")
        query = " UNION ALL ".join(
            f"SELECT * FROM parquet.{quote_identifier(files.to_absolute_uri(self.spark, folder))}"
            for folder in self.model_table(model).locations()
        )
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
        self.spark.sql(f"CREATE OR REPLACE VIEW {database}.{model} AS {query}")


def view_name(model: str) -> str:
    return f"{MODELS[model].layer}_{model}"


def open_models(spark: SparkSession, folder: str) -> Models:
    """Load models from a folder of raw tables or from a warehouse.

    The warehouse's ``readable`` models are read; the others are derived from the raw tables.
    """
    warehouse = Warehouse(spark, folder)
    return Models(
        warehouse.source() or RawTables(spark, folder), **warehouse.readable()
    )


def _loads(raw: RawInput, models: Iterable[str]) -> dict[str, dict[str, str]]:
    sources = {model: get_raw_sources(model) for model in models}
    load_markers = get_load_markers(raw, set().union(*sources.values()))
    return {
        model: {table: load_markers[table] for table in tables & load_markers.keys()}
        for model, tables in sources.items()
    }
