"""Explicit schemas for all tables. Schemas are never inferred from files."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
BINARY = BinaryType()
BOOLEAN = BooleanType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
DATE = DateType()
LOCAL_TIME = TimestampNTZType()
DOUBLES = ArrayType(DOUBLE)


def schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType([StructField(name, dtype) for name, dtype in columns.items()])


# Raw vehicle fields across all sites, before cleaning. Prices are in units of 10,000 yen.
RAW_FIELDS = {
    "title": STRING,
    "maker": STRING,
    "grade": STRING,
    "model_year": STRING,
    "mileage_km": DOUBLE,
    "inspection": STRING,
    "accident_history": STRING,
    "bodywork_history": STRING,
    "warranty": STRING,
    "maintenance": STRING,
    "displacement": STRING,
    "transmission": STRING,
    "total_price": DOUBLE,
    "base_price": DOUBLE,
    "other_fee": DOUBLE,
    "price_low": DOUBLE,
    "price_high": DOUBLE,
    "region_text": STRING,
    "estimated_delivery": STRING,
    "cartype": STRING,
    "valuation": STRING,
    "color": STRING,
}


def _select_raw_fields(names: str) -> dict[str, DataType]:
    return {name: RAW_FIELDS[name] for name in names.split()}


# Raw fields populated by each site. Only the portal provides a numeric model year.
SITE_FIELDS = {
    "portal": _select_raw_fields(
        "title model_year mileage_km inspection accident_history warranty maintenance displacement"
        " transmission total_price base_price region_text"
    )
    | {"model_year": INT},
    "market": _select_raw_fields(
        "title total_price base_price other_fee model_year mileage_km inspection bodywork_history"
        " region_text estimated_delivery"
    ),
    "auction": _select_raw_fields(
        "maker title grade model_year mileage_km cartype valuation price_low price_high color"
    ),
}

# Car attributes held in the store, which a change record may set.
CAR_FIELDS = {
    "site": STRING,
    "title": STRING,
    "maker": STRING,
    "model_name": STRING,
    "grade": STRING,
    "model_year": INT,
    "mileage_km": BIGINT,
    "inspection_date": DATE,
    "accident_history": BOOLEAN,
    "warranty": STRING,
    "displacement_cc": INT,
    "transmission": STRING,
    "total_price_yen": BIGINT,
    "base_price_yen": BIGINT,
    "prefecture": STRING,
    "color": STRING,
}

# Schema of records in the raw folder: crawl position plus the source site's raw fields.
PAGE_RECORD_SCHEMA = schema(
    run_id=BIGINT,
    page_no=INT,
    pos=INT,
    site=STRING,
    fetched_at=LOCAL_TIME,
    fetch_date=DATE,
    **RAW_FIELDS,
)

TABLE_SCHEMAS = {
    "makers": schema(spelling=STRING, maker=STRING),
    "prefectures": schema(prefecture=STRING, short_name=STRING, area_name=STRING),
    "crawl_runs": schema(
        run_id=BIGINT,
        site=STRING,
        base_url=STRING,
        page_count=INT,
        started_at=LOCAL_TIME,
    ),
    "landed_pages": schema(
        run_id=BIGINT,
        page_no=INT,
        site=STRING,
        url=STRING,
        fetched_at=LOCAL_TIME,
        landed_at=LOCAL_TIME,
        http_status=INT,
        content_type=STRING,
        page_bytes=BINARY,
    ),
    "pages": schema(page_id=BIGINT, url=STRING, html=STRING),
    **{
        f"{site}_records": schema(
            record_id=BIGINT, file_id=BIGINT, scraped_at=LOCAL_TIME, **fields
        )
        for site, fields in SITE_FIELDS.items()
    },
    "cars": schema(car_id=BIGINT, **CAR_FIELDS, updated_at=LOCAL_TIME),
    "prices": schema(
        price_id=BIGINT,
        car_id=BIGINT,
        site=STRING,
        observed_at=LOCAL_TIME,
        recorded_at=LOCAL_TIME,
        total_price_yen=BIGINT,
        base_price_yen=BIGINT,
    ),
    "predictions": schema(
        prediction_id=BIGINT,
        car_id=BIGINT,
        estimator=STRING,
        model_version=INT,
        predicted_at=LOCAL_TIME,
        predicted_yen=BIGINT,
        lower_yen=BIGINT,
        upper_yen=BIGINT,
    ),
    "scrape_logs": schema(
        run_id=BIGINT,
        site=STRING,
        pages_planned=BIGINT,
        pages_landed=BIGINT,
        pages_failed=BIGINT,
        stop_page=INT,
        n_records=BIGINT,
        first_fetched_at=LOCAL_TIME,
        last_fetched_at=LOCAL_TIME,
    ),
    "car_changes": schema(
        change_id=BIGINT,
        car_id=BIGINT,
        change_kind=STRING,
        changed_at=LOCAL_TIME,
        received_at=LOCAL_TIME,
        **CAR_FIELDS,
    ),
    "quote_requests": schema(
        request_id=BIGINT, requested_at=LOCAL_TIME, payload=STRING
    ),
}
