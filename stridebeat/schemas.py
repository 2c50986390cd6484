"""Schema definitions for the incoming feeds."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
BOOLEAN = BooleanType()
INT = IntegerType()
BIGINT = LongType()
FLOAT = FloatType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()


def columns(**types: DataType) -> StructType:
    """Build a flat schema of nullable columns, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def merge_schemas(*schemas: StructType) -> StructType:
    """Concatenate the fields of several schemas into one schema."""
    return StructType([field for schema in schemas for field in schema])


def select_fields(schema: StructType, *field_names: str) -> StructType:
    """Return a schema with only the named fields, in the order given."""
    return StructType([schema[name] for name in field_names])


EVENT = columns(
    artist=TEXT,
    auth=TEXT,
    firstname=TEXT,
    gender=TEXT,
    iteminsession=INT,
    lastname=TEXT,
    length=DOUBLE,
    level=TEXT,
    location=TEXT,
    method=TEXT,
    page=TEXT,
    registration=DOUBLE,
    sessionid=BIGINT,
    song=TEXT,
    status=INT,
    ts=BIGINT,
    useragent=TEXT,
    userid=TEXT,
)

# An event plus the date of its source log file.
DELIVERED_EVENT = merge_schemas(EVENT, columns(log_date=DATE))

# The CSV logs omit the user agent and use a numeric user ID.
CSV_EVENT = merge_schemas(
    select_fields(EVENT, *EVENT.names[:-2]), columns(userid=BIGINT)
)

# Event fields that are camelCase in the source logs; all others are lowercase.
EVENT_SOURCE_FIELD_NAMES = {
    "firstname": "firstName",
    "iteminsession": "itemInSession",
    "lastname": "lastName",
    "sessionid": "sessionId",
    "useragent": "userAgent",
    "userid": "userId",
}

SONG = columns(
    num_songs=INT,
    artist_id=TEXT,
    artist_latitude=DOUBLE,
    artist_longitude=DOUBLE,
    artist_location=TEXT,
    artist_name=TEXT,
    song_id=TEXT,
    title=TEXT,
    duration=DOUBLE,
    year=INT,
)

CUSTOMER = columns(
    customername=TEXT,
    email=TEXT,
    phone=TEXT,
    birthday=TEXT,
    serialnumber=TEXT,
    registrationdate=BIGINT,
    lastupdatedate=BIGINT,
    sharewithresearchasofdate=BIGINT,
    sharewithpublicasofdate=BIGINT,
    sharewithfriendsasofdate=BIGINT,
)

PHONE_READING = columns(user=TEXT, timestamp=BIGINT, x=FLOAT, y=FLOAT, z=FLOAT)

TRAINER_READING = columns(
    sensorreadingtime=BIGINT, serialnumber=TEXT, distancefromobject=INT
)

RAW_LINE = columns(file_path=TEXT, line_no=BIGINT, line=TEXT)

RAW_FILE = columns(file_path=TEXT, body=TEXT)

# A record rejected during a load: its source location, rejection reason and raw text.
REJECTED_RECORD = columns(
    file_path=TEXT, line_no=BIGINT, reason=TEXT, column_name=TEXT, raw=TEXT
)
