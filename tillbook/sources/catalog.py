"""Register the five shop tables in a Spark catalog so analysts can query them with SQL."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillbook.files import HadoopFiles
from tillbook.operators.constraints import with_generated_ids
from tillbook.schemas import SHOP_TABLES, Table
from tillbook.sources.tables import Shop


class ShopCatalog:
    """A catalog namespace containing the five shop tables with their declared schemas."""

    def __init__(self, spark: SparkSession, namespace: str):
        self._spark = spark
        self.namespace = namespace

    def create_tables(self, base_path: str) -> None:
        """Create the namespace if it is missing, and replace its tables with empty ones.

        The tables are external and get a new location under ``base_path``, so the previous
        tables' files stay readable. Managed tables are rejected because dropping one deletes data.
        """
        catalog = self._spark.catalog
        for name in map(self._name, SHOP_TABLES):
            if (
                catalog.tableExists(name)
                and catalog.getTable(name).tableType != "EXTERNAL"
            ):
                raise ValueError(f"{name} exists and is not an external table")

        self._spark.sql(
            "CREATE NAMESPACE IF NOT EXISTS IDENTIFIER(?)", [self.namespace]
        )
        version_path = f"{base_path}/{self.namespace}-{uuid.uuid4().hex[:12]}"
        for table in SHOP_TABLES:
            location = HadoopFiles(self._spark).make_folder(
                f"{version_path}/{table.name}"
            )
            self._spark.sql("DROP TABLE IF EXISTS IDENTIFIER(?)", [self._name(table)])
            schema = StructType.fromDDL(table.schema)
            catalog.createTable(
                self._name(table), location, "parquet", schema, compression="zstd"
            )

    def load_rows(self, df: DataFrame, table: Table) -> None:
        """Append rows. Missing columns use their defaults; a missing bigint key auto-increments."""
        if table.key not in df.columns:
            if table.fields[0].type != "bigint":
                raise ValueError(f"{table.name} does not generate its {table.key}")
            df = with_generated_ids(df, self.read(table), table.key, df.columns)
        columns = [
            (F.col(field.name) if field.name in df.columns else F.lit(field.default))
            .cast(field.type)
            .alias(field.name)
            for field in table.fields
        ]
        df.select(*columns).write.insertInto(self._name(table))

    def read(self, table: Table) -> DataFrame:
        return self._spark.table(self._name(table))

    def read_shop(self) -> Shop:
        return Shop(*map(self.read, SHOP_TABLES))

    def _name(self, table: Table) -> str:
        return f"{self.namespace}.{table.name}"
