"""Table definitions, schemas and zone folders for the data lake."""

from dataclasses import dataclass

from pyspark.sql.types import StructType

from stridebeat import schemas
from stridebeat.sinks.tables import TableSpec

# Customer columns joined onto each trusted trainer reading.
OWNER_COLUMNS = (
    "customername",
    "email",
    "birthday",
    "sharewithpublicasofdate",
    "sharewithresearchasofdate",
    "sharewithfriendsasofdate",
    "lastupdatedate",
    "phone",
)

OWNED_TRAINER_READING_SCHEMA = schemas.merge_schemas(
    schemas.select_fields(
        schemas.TRAINER_READING,
        "serialnumber",
        "sensorreadingtime",
        "distancefromobject",
    ),
    schemas.select_fields(schemas.CUSTOMER, *OWNER_COLUMNS),
)

TRAINING_ROW_SCHEMA = schemas.merge_schemas(
    OWNED_TRAINER_READING_SCHEMA, schemas.PHONE_READING
)

# A trainer reading and a phone reading from the same customer at the same millisecond.
SENSOR_PAIR_SCHEMA = schemas.select_fields(
    TRAINING_ROW_SCHEMA,
    "email",
    "serialnumber",
    "sensorreadingtime",
    "distancefromobject",
    "x",
    "y",
    "z",
)

CLEANSED_CUSTOMER_SCHEMA = schemas.merge_schemas(
    schemas.select_fields(schemas.CUSTOMER, "email", "customername", "phone"),
    schemas.columns(birthday=schemas.DATE),
    schemas.select_fields(schemas.CUSTOMER, "serialnumber", "lastupdatedate"),
    schemas.columns(research_consent=schemas.BOOLEAN, n_records=schemas.BIGINT),
)

# Preserve microseconds; by default Spark writes timestamps with millisecond precision.
_TIME_FORMATS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


@dataclass(frozen=True)
class ZoneTable:
    """A JSON Lines table stored under `<entity>/<zone>` in the lake."""

    name: str
    folder: str
    schema: StructType
    compression: str = "none"

    @property
    def spec(self) -> TableSpec:
        """The storage spec used to publish the table."""
        options = {"compression": self.compression, **_TIME_FORMATS}
        return TableSpec(self.name, self.schema, file_format="json", options=options)

    @property
    def zone(self) -> str:
        """The zone name: landing, cleansed, trusted or curated."""
        return self.folder.rpartition("/")[2]


CUSTOMER_LANDING = ZoneTable("customer_landing", "customer/landing", schemas.CUSTOMER)
PHONE_LANDING = ZoneTable(
    "accelerometer_landing", "accelerometer/landing", schemas.PHONE_READING
)
TRAINER_LANDING = ZoneTable(
    "step_trainer_landing", "step_trainer/landing", schemas.TRAINER_READING
)
CUSTOMER_CLEANSED = ZoneTable(
    "customer_cleansed", "customer/cleansed", CLEANSED_CUSTOMER_SCHEMA
)
CUSTOMER_TRUSTED = ZoneTable(
    "customer_trusted", "customer/trusted", schemas.CUSTOMER, "gzip"
)
PHONE_TRUSTED = ZoneTable(
    "accelerometer_trusted", "accelerometer/trusted", schemas.PHONE_READING
)
TRAINER_TRUSTED = ZoneTable(
    "step_trainer_trusted", "step_trainer/trusted", OWNED_TRAINER_READING_SCHEMA
)
CUSTOMER_CURATED = ZoneTable("customer_curated", "customer/curated", schemas.CUSTOMER)
TRAINING_CURATED = ZoneTable(
    "machine_learning_curated", "step_trainer/curated", TRAINING_ROW_SCHEMA
)
PAIRS_CURATED = ZoneTable(
    "sensor_pairs_curated", "sensor_pairs/curated", SENSOR_PAIR_SCHEMA
)

LANDING_TABLES = (CUSTOMER_LANDING, PHONE_LANDING, TRAINER_LANDING)
TRUSTED_TABLES = (CUSTOMER_TRUSTED, PHONE_TRUSTED, TRAINER_TRUSTED)
CURATED_TABLES = (CUSTOMER_CURATED, TRAINING_CURATED)
CONSENT_GATED_TABLES = (*TRUSTED_TABLES, *CURATED_TABLES, PAIRS_CURATED)
TABLES = {
    table.name: table
    for table in (*LANDING_TABLES, CUSTOMER_CLEANSED, *CONSENT_GATED_TABLES)
}
