"""Table schemas and constants for the vehicle registry."""

from pyspark.sql.types import (
    BooleanType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

KEY = "dol_vehicle_id"
HOME_STATE = "WA"
UNKNOWN = "Unknown"

# The two vehicle types that the stored table accepts, and the prefixes that identify them.
BEV = "Battery Electric Vehicle (BEV)"
PHEV = "Plug-in Hybrid Electric Vehicle (PHEV)"
EV_TYPES = (BEV, PHEV)
EV_TYPE_PREFIXES = {"Battery Electric": BEV, "Plug-in Hybrid": PHEV}

MONEY = DecimalType(12, 2)
MONEY_TOTAL = DecimalType(22, 2)
DEGREES = DecimalType(9, 6)

REGISTRATIONS = (
    StructType()
    .add("id", LongType())
    .add(KEY, StringType())
    .add("vin_1_10", StringType())
    .add("county", StringType())
    .add("city", StringType())
    .add("state", StringType())
    .add("zip_code", StringType())
    .add("legislative_district", StringType())
    .add("latitude", DEGREES)
    .add("longitude", DEGREES)
    .add("model_year", IntegerType())
    .add("make", StringType())
    .add("model", StringType())
    .add("ev_type", StringType())
    .add("cafv_type", StringType())
    .add("electric_range", IntegerType())
    .add("base_msrp", MONEY)
    .add("electric_utility", StringType())
    .add("created_at", TimestampNTZType())
)

# Loads supply LOADED_COLUMNS; an upsert overwrites the non-key ATTRIBUTES of a matched row.
LOADED_COLUMNS = tuple(
    name for name in REGISTRATIONS.names if name not in ("id", "created_at")
)
ATTRIBUTES = tuple(name for name in LOADED_COLUMNS if name != KEY)

# Source field names: LOADED_COLUMNS with a single point field replacing latitude and longitude.
POINT = "geocoded_column"
RAW_FIELDS = tuple(
    POINT if name == "latitude" else name
    for name in LOADED_COLUMNS
    if name != "longitude"
)
RAW_ATTRIBUTES = tuple(name for name in RAW_FIELDS if name != KEY)

FEED_RECORDS = StructType(
    [
        StructField("seq", LongType()),
        StructField("load_id", LongType()),
        StructField("updated_at", TimestampNTZType()),
        *(StructField(name, StringType()) for name in RAW_FIELDS),
    ]
)

EXPORT_FILES = (
    StructType()
    .add("file_id", LongType())
    .add("fetched_at", TimestampNTZType())
    .add("body", StringType())
)

DOWNLOAD_CHUNKS = (
    StructType()
    .add("chunk_id", LongType())
    .add("download_id", LongType())
    .add("fetched_at", TimestampNTZType())
    .add("content", StringType())
)

LOAD_RUNS = (
    StructType()
    .add("load_id", LongType())
    .add("started_at", TimestampNTZType())
    .add("do_reset", BooleanType())
    .add("skip_load", BooleanType())
    .add("skip_reports", BooleanType())
)
