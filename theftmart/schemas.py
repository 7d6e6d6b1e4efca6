"""Schemas for all input documents and stored tables.

Timestamps of type ``LONG`` are epoch seconds. ``TIMESTAMP_NTZ`` columns hold UTC wall-clock times.
"""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
TIMESTAMP_NTZ = TimestampNTZType()

# Natural key that identifies a theft across reports, landed rows and facts.
THEFT_KEY = ["title", "occurred_at"]


def columns(*base_schemas: StructType, **column_types: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas``, followed by the named columns."""
    fields = [field for schema in base_schemas for field in schema]
    return StructType(
        fields + [StructField(name, dtype) for name, dtype in column_types.items()]
    )


# JSON documents.

REPORT = columns(
    id=LONG,
    title=STRING,
    description=STRING,
    address=STRING,
    occurred_at=LONG,
    updated_at=LONG,
    source=columns(api_url=STRING),
    type=STRING,
    lat=DOUBLE,
    lon=DOUBLE,
)
BIKE = columns(
    manufacturer_name=STRING,
    frame_model=STRING,
    year=INT,
    frame_colors=ArrayType(STRING),
)
MANUFACTURER = columns(
    name=STRING,
    company_url=STRING,
    frame_maker=BOOLEAN,
    description=STRING,
    short_name=STRING,
    slug=STRING,
)

# Feed and lookup tables.

INCIDENTS = columns(columns(arrival_no=LONG, fetched_at=TIMESTAMP_NTZ), REPORT)
FEED_PAGES = columns(page_id=LONG, fetched_at=TIMESTAMP_NTZ, body=STRING)
PAGE_REPORTS = columns(
    columns(page_id=LONG, position=INT, fetched_at=TIMESTAMP_NTZ), REPORT
)
LOOKUP_RESPONSES = columns(
    response_id=LONG,
    fetched_at=TIMESTAMP_NTZ,
    kind=STRING,
    request=STRING,
    status=INT,
    body=STRING,
)
BIKE_DETAILS = columns(api_url=STRING, bikes=BIKE)
MANUFACTURER_CATALOG = columns(lookup_name=STRING, manufacturer=MANUFACTURER)
POSTAL_AREAS = columns(postal=STRING, latitude=DOUBLE, longitude=DOUBLE)
LOAD_RUNS = columns(run_id=LONG, execution_date=STRING, days_back=INT, time_delta=INT)

# Warehouse tables.

MANUFACTURER_COLUMNS = columns(
    **{f"manufacturer_{f.name}": f.dataType for f in MANUFACTURER}
)
LANDING = columns(
    columns(id=LONG, time_added=TIMESTAMP_NTZ, title=STRING),
    MANUFACTURER_COLUMNS,
    model=STRING,
    model_year=INT,
    model_color=STRING,
    description=STRING,
    address_city=STRING,
    address_postal=STRING,
    address_lat=DOUBLE,
    address_lon=DOUBLE,
    address_country=STRING,
    occurred_at=LONG,
    updated_at=LONG,
)
LEDGER = columns(id=LONG, loaded_until=LONG, loaded_from=LONG, success=BOOLEAN)
DIM_MANUFACTURER = columns(columns(id=LONG), MANUFACTURER_COLUMNS)
DIM_LOCATION = columns(
    id=LONG, postal=STRING, city=STRING, country=STRING, lat=DOUBLE, long=DOUBLE
)
DIM_DATE = columns(
    id=INT,
    date=TIMESTAMP_NTZ,
    date_us_format=STRING,
    date_us_short_format=STRING,
    date_iso_format=STRING,
    num_year=INT,
    num_month_in_year=INT,
    num_week_in_year=INT,
    num_week_in_month=INT,
    num_day_in_year=INT,
    num_day_in_month=INT,
    num_day_in_week=INT,
    name_month_en=STRING,
    name_month_abbreviated_en=STRING,
    name_day_en=STRING,
    name_day_abbreviated_en=STRING,
)
FACTS = columns(
    id=LONG,
    title=STRING,
    manufacturer_key=LONG,
    location_key=LONG,
    date_key=INT,
    model=STRING,
    occurred_at=LONG,
)
