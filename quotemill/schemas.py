"""Schemas for the raw inputs and the warehouse tables."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING, BINARY = StringType(), BinaryType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE, TIMESTAMP = DateType(), TimestampType()

QUOTE_COLUMNS = ("open", "high", "low", "close", "volume")
BAR_FIELDS = ("date", "code", *QUOTE_COLUMNS)
BAR_KEY = ("code", "date")


def build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Raw inputs. Source values are unparsed strings, as the downloaders received them.

RAW_BARS = build_schema(
    seq=LONG,
    extract_id=LONG,
    landed_at=TIMESTAMP,
    feed=STRING,
    **dict.fromkeys(BAR_FIELDS, STRING)
)
RAW_PROFILES = build_schema(
    seq=LONG,
    code=STRING,
    code_name=STRING,
    ipo_date=STRING,
    industry=STRING,
    latest_total_market_value=STRING,
)
PROVIDER_RESPONSES = build_schema(
    run_id=LONG,
    code=STRING,
    kind=STRING,
    attempt=INT,
    received_at=TIMESTAMP,
    error_code=STRING,
    error_msg=STRING,
    field_names=ArrayType(STRING),
    records=ArrayType(ArrayType(STRING)),
)
MACRO_PAYLOADS = build_schema(
    payload_id=LONG, series_id=STRING, fetched_at=TIMESTAMP, payload=STRING
)
CACHE_FILES = build_schema(bundle_id=LONG, file_name=STRING, content=BINARY)
WATCHLIST = build_schema(code=STRING)
SERIES_PAIRS = build_schema(pair_id=LONG, kind=STRING, series_a=STRING, series_b=STRING)

# Warehouse tables.

MACRO_DATA = build_schema(date=DATE, series_id=STRING, value=DOUBLE)
STOCK_PRICE = build_schema(
    code=STRING, date=DATE, **dict.fromkeys(QUOTE_COLUMNS, DOUBLE), adj_close=DOUBLE
)
STOCK_INFO = build_schema(
    code=STRING, name=STRING, industry=STRING, list_date=DATE, market_cap=DOUBLE
)
UPDATE_LOG = build_schema(
    id=LONG, run_time=TIMESTAMP, table_name=STRING, inserted_rows=LONG, note=STRING
)
DATA_QUALITY = build_schema(
    id=LONG,
    check_name=STRING,
    code=STRING,
    date=DATE,
    issue_value=DOUBLE,
    detail=STRING,
    created_at=TIMESTAMP,
)

SCHEMAS_BY_NAME = {
    "raw_bars": RAW_BARS,
    "raw_profiles": RAW_PROFILES,
    "provider_responses": PROVIDER_RESPONSES,
    "macro_payloads": MACRO_PAYLOADS,
    "cache_files": CACHE_FILES,
    "watchlist": WATCHLIST,
    "series_pairs": SERIES_PAIRS,
    "macro_data": MACRO_DATA,
    "stock_price": STOCK_PRICE,
    "stock_info": STOCK_INFO,
    "update_log": UPDATE_LOG,
    "data_quality": DATA_QUALITY,
}
