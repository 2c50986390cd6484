"""Access to a data lake: zone folders under a root path, and their catalog database."""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession

from stridebeat import storage
from stridebeat.functions.sql_text import identifier
from stridebeat.lake.consent import exclude_withdrawn_customers
from stridebeat.lake.model import LANDING_TABLES, TABLES, ZoneTable
from stridebeat.lake.transforms import trusted_customers
from stridebeat.quality.rules import STANDARD_RULES, Rule, WriteAudit
from stridebeat.sinks import tables
from stridebeat.sources.external import register_json_table
from stridebeat.sources.files import FileSet


@dataclass(frozen=True)
class Lake:
    """Reads and publishes zone tables. Every write logs the results of `rules` under `run_id`.

    If `omits_withdrawn` is set, builds and sensor streams exclude customers whose latest record
    lacks consent, so purged data is never reintroduced.
    """

    spark: SparkSession
    root: str
    database: str
    rules: Sequence[Rule] = STANDARD_RULES
    omits_withdrawn: bool = False
    run_id: str = field(default_factory=lambda: uuid.uuid4().hex)

    def __post_init__(self):
        tables.create_database(self.spark, self.database)

    def folder(self, table: ZoneTable) -> str:
        """Return the path of the folder containing a table's files."""
        return storage.join(self.root, table.folder)

    def files(self, table: ZoneTable) -> FileSet:
        """Return a landing table's files, with paths relative to the lake root."""
        return FileSet(self.root, f"{table.folder}/")

    def name(self, table: ZoneTable) -> str:
        """Return a table's quoted, database-qualified name."""
        return identifier(self.database, table.name)

    def has(self, table: ZoneTable) -> bool:
        """Return whether a landing table's input exists, or a non-landing table was written successfully."""
        spark = self.spark
        name = self.name(table)
        is_registered = self._is_registered(table)
        if table in LANDING_TABLES:
            has_folder = storage.exists(spark, self.folder(table))
            return has_folder or (is_registered and not tables.is_view(spark, name))
        if is_registered:
            return tables.has_files(spark, name)
        location = tables.Layout.in_folder(self.folder(table), table.spec).location
        return storage.first_entry(spark, location) is not None

    def register(self, table: ZoneTable) -> str:
        """Register a table in the catalog over any existing files in its folder, and return its name."""
        if table in LANDING_TABLES:
            return register_json_table(
                self.spark, self.database, table.name, self.folder(table), table.schema
            )
        return tables.create_table(
            self.spark, self.database, table.spec, self.folder(table)
        )

    def register_all(self) -> None:
        """Register every table found under the lake root in the catalog."""
        for table in TABLES.values():
            if storage.exists(self.spark, self.folder(table)) and self.has(table):
                self.register(table)

    def admitted(self, customers: DataFrame) -> DataFrame:
        """Return the customer records eligible for this lake's trusted zone."""
        if self.omits_withdrawn:
            customers = exclude_withdrawn_customers(customers)
        return trusted_customers(customers)

    def read(self, table: ZoneTable) -> DataFrame:
        """Refresh and read a catalog table. Raise `FileNotFoundError` if it was never built."""
        if not self.has(table):
            raise FileNotFoundError(
                f"{table.name} is missing: nothing in {self.folder(table)}"
            )
        if not self._is_registered(table):
            self.register(table)
        self.spark.catalog.refreshTable(self.name(table))
        return self.spark.table(self.name(table))

    def read_named(self, name: str) -> DataFrame:
        """Read a zone table or any other table in the lake's database by name. The table must exist."""
        if name in TABLES:
            return self.read(TABLES[name])
        table = identifier(self.database, name)
        if not self.spark.catalog.tableExists(table):
            raise FileNotFoundError(f"the database {self.database} has no table {name}")
        self.spark.catalog.refreshTable(table)
        return self.spark.table(table)

    def publish(self, table: ZoneTable, df: DataFrame) -> DataFrame:
        """Overwrite a table's data and schema, log the data quality results, and return the new table.

        A failed write preserves the existing data, and does not create the table if it did not exist.
        """
        audit = WriteAudit(df, table.name, self.rules)
        spec = replace(table.spec, schema=df.schema)
        name = tables.replace_table(audit.rows, self.database, spec, self.folder(table))
        audit.publish(self.spark.table(name), self.database, table.folder, self.run_id)
        return self.spark.table(name)

    def _is_registered(self, table: ZoneTable) -> bool:
        return self.spark.catalog.tableExists(self.name(table))
