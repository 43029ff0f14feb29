"""The four main warehouse tables, registered in the catalog so they can be queried with SQL."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytrace.sources import catalog, layouts
from skytrace.sources.tables import TableLayout, Table


@dataclass(frozen=True)
class Warehouse:
    transponder: Table
    transponder_v2: Table
    registry: Table
    types: Table

    @classmethod
    def create(
        cls,
        spark: SparkSession,
        namespace: str,
        root: str,
        labels: Mapping[str, str] | None = None,
    ) -> "Warehouse":
        """Create the namespace and its tables under ``root``, preserving any existing data."""
        description = "Aircraft transponder data"
        catalog.create_namespace(
            spark, catalog.identifier(namespace), root, description
        )

        def register_table(name: str, layout: TableLayout) -> Table:
            return Table.named(spark, namespace, name, layout, f"{root}/{name}", labels)

        return cls(
            register_table("transponder", layouts.FLAT),
            register_table("transponder_v2", layouts.NESTED),
            register_table("registry", layouts.REGISTRY),
            register_table("types", layouts.AIRCRAFT_TYPES),
        )

    def contents(self) -> DataFrame:
        """Count rows and distinct keys for each lookup table and each day of the flat table."""

        def count_rows_and_keys(
            name: str, table: Table, key_col: str, *group_cols: str
        ) -> DataFrame:
            return (
                table.read()
                .groupBy(*group_cols)
                .agg(
                    F.lit(name).alias("table_name"),
                    F.count("*").alias("row_count"),
                    F.count_distinct(key_col).alias("key_count"),
                )
            )

        lookup_counts_df = count_rows_and_keys("types", self.types, "designator").union(
            count_rows_and_keys("registry", self.registry, "icao24")
        )
        daily_counts_df = count_rows_and_keys(
            "transponder", self.transponder, "sessionid", "dmg"
        )
        counts_df = daily_counts_df.unionByName(
            lookup_counts_df, allowMissingColumns=True
        )
        return counts_df.select("table_name", "dmg", "row_count", "key_count")
