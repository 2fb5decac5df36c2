"""Explicit schemas for all inputs and stored outputs, avoiding the extra pass of schema inference.

There are two city ID systems. ``cities`` and ``prices`` use the statistics office's *city ids*, while
``demography.city_id`` holds the social network's *place codes*. ``city_codes`` maps between them.
"""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    ByteType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from shelfcensus.functions.money import SUM_PARTS

BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()


def struct(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas``, followed by ``columns`` as nullable fields."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


CITIES = struct(city_name=STRING, city_id=LONG)
CITY_CODES = struct(ok_city_id=LONG, rs_city_id=LONG)
COUNTRIES = struct(country_id=LONG, country_name=STRING)
PRODUCTS = struct(product_name=STRING, product_id=LONG)
WATCHLIST = struct(product_id=LONG)
PRICES = struct(city_id=LONG, product_id=LONG, price=DOUBLE)
DEMOGRAPHY = struct(
    user_id=LONG,
    create_date=LONG,
    birth_date=LONG,
    gender=ByteType(),
    country_id=LONG,
    city_id=LONG,
    login_region=ShortType(),
)
LINES = struct(line_id=LONG, file_name=STRING, line_text=STRING)
PRICE_UPDATES = struct(
    struct(update_id=LONG),
    PRICES,
    is_deleted=BOOLEAN,
    observed_at=TIMESTAMP,
    received_at=TIMESTAMP,
)
DEMOGRAPHY_UPDATES = struct(
    struct(update_id=LONG),
    DEMOGRAPHY,
    is_deleted=BOOLEAN,
    changed_at=TIMESTAMP,
    received_at=TIMESTAMP,
)

_PRICE_SUMMARY = struct(min_price=DOUBLE, max_price=DOUBLE, price_avg=DOUBLE)
_PROFILE = struct(
    user_cnt=LONG,
    age_avg=DOUBLE,
    men_cnt=LONG,
    women_cnt=LONG,
    men_share=DOUBLE,
    women_share=DOUBLE,
)

PRICE_STAT = struct(struct(product_id=LONG), _PRICE_SUMMARY)
CITY_DEMOGRAPHY = struct(struct(city_name=STRING), _PROFILE)
PRODUCT_STAT = struct(
    city_name=STRING,
    cheapest_product_name=STRING,
    most_expensive_product_name=STRING,
    price_difference=DOUBLE,
)

COUNTED_PRICE_STAT = struct(struct(product_id=LONG, price_cnt=LONG), _PRICE_SUMMARY)
REFRESHED_PRICE_STAT = struct(
    COUNTED_PRICE_STAT,
    updated_cnt=LONG,
    initial=struct(count=LONG, low=DOUBLE, high=DOUBLE, **SUM_PARTS),
)
WEEKLY_PRICE_STAT = struct(
    struct(week_start=DATE, product_id=LONG, price_cnt=LONG, late_cnt=LONG),
    _PRICE_SUMMARY,
)
PRICE_LIST = struct(line_no=LONG, product_id=LONG, price=DOUBLE)
INGESTED_LINES = struct(
    PRICES, file_name=STRING, line_text=STRING, reason=STRING, outcome=STRING
)
ALERTS = struct(struct(update_id=LONG), PRICES, price_avg=DOUBLE, observed_at=TIMESTAMP)
CITY_USER_AGGREGATES = struct(
    struct(city_id=LONG), _PROFILE, age_cnt=LONG, age_sum=DOUBLE
)
CITY_SPREAD = struct(
    city_id=LONG,
    product_cnt=LONG,
    min_price=DOUBLE,
    max_price=DOUBLE,
    cheapest_product_ids=ArrayType(LONG),
    dearest_product_ids=ArrayType(LONG),
    price_difference=DOUBLE,
)
PLACE_EVENTS = struct(
    user_id=LONG, changed_at=TIMESTAMP, update_id=LONG, is_deleted=BOOLEAN, city_id=LONG
)
PLACE_PERIODS = struct(
    user_id=LONG,
    valid_from=TIMESTAMP,
    valid_to=TIMESTAMP,
    city_id=LONG,
    is_deleted=BOOLEAN,
)

TABLES = {
    "cities": CITIES,
    "city_codes": CITY_CODES,
    "countries": COUNTRIES,
    "products": PRODUCTS,
    "watchlist": WATCHLIST,
    "prices": PRICES,
    "demography": DEMOGRAPHY,
    "price_lines": LINES,
    "demography_lines": LINES,
    "price_updates": PRICE_UPDATES,
    "demography_updates": DEMOGRAPHY_UPDATES,
}
