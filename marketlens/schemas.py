"""Schemas and column names for coin records and the tables that store them."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The four metrics, all in dollars. The price change is a signed amount, not a percentage.
PRICE = "current_price"
CAP = "market_cap"
VOLUME = "total_volume"
CHANGE = "price_change_24h"
METRICS = (PRICE, CAP, VOLUME, CHANGE)

# Input columns for each analysis.
TOTAL_COLUMNS = ("name", CAP)
SIMILARITY_AXES = (CAP, VOLUME)
FEATURES = (VOLUME, PRICE, CHANGE)
CHART_COLUMNS = ("name", *METRICS)


def nullable_struct(**fields: DataType) -> StructType:
    """Build a StructType whose fields are all nullable."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


_QUOTE_FIELDS = {
    "id": StringType(),
    "name": StringType(),
    **dict.fromkeys(METRICS, DoubleType()),
}
_DETAIL_FIELDS = {
    "symbol": StringType(),
    "roi": nullable_struct(
        times=DoubleType(), currency=StringType(), percentage=DoubleType()
    ),
    "tags": ArrayType(StringType()),
    "notice": StringType(),
}


def build_record_schema(*field_names: str) -> StructType:
    """Build a schema for the given record fields, so a job parses only the fields it needs."""
    field_types = _QUOTE_FIELDS | _DETAIL_FIELDS
    return nullable_struct(**{name: field_types[name] for name in field_names})


QUOTE_SCHEMA = nullable_struct(**_QUOTE_FIELDS)

OBSERVATIONS_SCHEMA = nullable_struct(
    seq=LongType(),
    snapshot_id=LongType(),
    observed_at=TimestampType(),
    **_QUOTE_FIELDS,
    **_DETAIL_FIELDS
)
API_RESPONSES_SCHEMA = nullable_struct(
    poll_id=LongType(),
    fetched_at=TimestampType(),
    http_status=IntegerType(),
    body=StringType(),
)
TOPIC_MESSAGES_SCHEMA = nullable_struct(
    msg_offset=LongType(),
    partition_no=IntegerType(),
    msg_time=TimestampType(),
    msg_key=BinaryType(),
    msg_value=BinaryType(),
)

TABLE_SCHEMAS = {
    "observations": OBSERVATIONS_SCHEMA,
    "api_responses": API_RESPONSES_SCHEMA,
    "topic_messages": TOPIC_MESSAGES_SCHEMA,
    "archive_files": nullable_struct(
        file_id=LongType(), written_at=TimestampType(), body=StringType()
    ),
    "record_lines": nullable_struct(line_id=LongType(), line=StringType()),
    "pair_lines": nullable_struct(line_id=LongType(), line=StringType()),
    "text_records": nullable_struct(
        record_no=LongType(), **dict.fromkeys(_QUOTE_FIELDS, StringType())
    ),
}

# Messages are identified by partition and offset, and ordered by timestamp first.
MESSAGE_KEY = ("partition_no", "msg_offset")
MESSAGE_ORDER = ("msg_time", *MESSAGE_KEY)
MESSAGE_POSITION_SCHEMA = StructType(
    [TOPIC_MESSAGES_SCHEMA[name] for name in MESSAGE_ORDER]
)
