"""Schema definitions for the raw inputs and the warehouse tables."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampType()
TIMESTAMP_NTZ = TimestampNTZType()
MONEY = DecimalType(10, 2)
MONEY_TOTAL = DecimalType(20, 2)

PRICE_COLUMNS = ("open", "high", "low", "close")
# The warehouse names its opening price column `openn`, since `open` is a reserved word in SQL.
AMOUNT_COLUMNS = ("openn", "high", "low", "close", "difference")
# Composite key shared by all rows of one ticker's snapshot.
SNAPSHOT_KEYS = ["ticker", "process_date"]


def build_schema(*bases: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of `bases`, followed by `columns` as nullable fields."""
    extra_fields = [StructField(name, data_type) for name, data_type in columns.items()]
    return StructType([field for base in bases for field in base] + extra_fields)


RAW_PRICES = build_schema(
    row_id=LONG,
    fetch_id=LONG,
    ticker=TEXT,
    process_date=DATE,
    open=DOUBLE,
    high=DOUBLE,
    low=DOUBLE,
    close=DOUBLE,
    v=LONG,
    d=DOUBLE,
    s=DOUBLE,
    date=TIMESTAMP,
    fetched_at=TIMESTAMP,
    landed_at=TIMESTAMP,
)
PROVIDER_BARS = build_schema(
    ticker=TEXT, **dict.fromkeys(PRICE_COLUMNS, DOUBLE), date=TIMESTAMP
)
PRICES = build_schema(
    ticker=TEXT,
    openn=MONEY,
    high=MONEY,
    low=MONEY,
    close=MONEY,
    date=TIMESTAMP_NTZ,
    difference=MONEY,
)
PRICE_SNAPSHOTS = build_schema(PRICES, process_date=TEXT)
PRICE_EXTRACTS = build_schema(
    extract_id=LONG, ticker=TEXT, fetched_at=TIMESTAMP, body=TEXT
)
RUN_PARAMETERS = build_schema(
    run_id=LONG, ticker=TEXT, process_date=TEXT, triggered_at=TIMESTAMP
)
TICKERS = build_schema(
    ticker=TEXT,
    company=TEXT,
    exchange=TEXT,
    sector=TEXT,
    industry=TEXT,
    listed_on=DATE,
    delisted_on=DATE,
    successor=TEXT,
)
TRADING_DAYS = build_schema(exchange=TEXT, trade_day=DATE)
REPO_RESPONSES = build_schema(
    response_id=LONG,
    crawl_id=LONG,
    owner=TEXT,
    page=INT,
    has_next=BOOLEAN,
    status=INT,
    body=TEXT,
    fetched_at=TIMESTAMP,
)
REPOS = build_schema(
    owner=TEXT,
    id=LONG,
    project_name=TEXT,
    url=TEXT,
    created=TIMESTAMP_NTZ,
    updated=TIMESTAMP_NTZ,
)
ACCOUNTS = build_schema(owner=TEXT)
REPO_OWNERS = build_schema(ACCOUNTS, added_at=TIMESTAMP)

TABLE_SCHEMAS = {
    "raw_prices": RAW_PRICES,
    "price_snapshots": PRICE_SNAPSHOTS,
    "price_extracts": PRICE_EXTRACTS,
    "run_parameters": RUN_PARAMETERS,
    "tickers": TICKERS,
    "trading_days": TRADING_DAYS,
    "repo_responses": REPO_RESPONSES,
    "repos": REPOS,
    "repo_owners": REPO_OWNERS,
}
