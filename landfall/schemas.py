"""Declared schemas of the drop-folder tables.

Columns bind to CSV cells by position, so these lists are in file order. Every
field is nullable: an empty or unparsable cell reads as NULL.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, kind, True) for name, kind in fields])


S, D, I, L, TS = StringType(), DoubleType(), IntegerType(), LongType(), TimestampType()

# Daily units sold per article and country.
UNIT_SALES = _schema(("Date", S), ("Article_ID", S), ("Country_Code", S), ("Sold_Units", I))

# Used-car advertisements.
CAR_ADS = _schema(
    ("car", S), ("price", D), ("body", S), ("mileage", D), ("engV", S),
    ("engType", S), ("registration", S), ("year", I), ("model", S), ("drive", S),
)

# Daily prices per ticker.
STOCK_PRICES = _schema(
    ("Date", TS), ("Open", D), ("High", D), ("Low", D), ("Close", D),
    ("Adjusted_Close", D), ("Volume", D), ("Name", S),
)

# One row per invoice line of three store branches, with the column names the
# sales files are declared with (spaces and % included).
SUPERMARKET_SALES_DECLARED = _schema(
    ("Invoice ID", S), ("Branch", S), ("City", S), ("Customer type", S), ("Gender", S),
    ("Product line", S), ("Unit price", D), ("Quantity", I), ("Tax 5%", D), ("Total", D),
    ("Date", S), ("Time", S), ("Payment", S), ("cogs", D), ("gross margin percentage", D),
    ("gross income", D), ("Rating", D),
)

# The same columns under plain names, used everywhere downstream of the scan.
SUPERMARKET_SALES = _schema(
    ("Invoice_ID", S), ("Branch", S), ("City", S), ("Customer_type", S), ("Gender", S),
    ("Product_line", S), ("Unit_price", D), ("Quantity", I), ("Tax_5pct", D), ("Total", D),
    ("Date", S), ("Time", S), ("Payment", S), ("cogs", D), ("gross_margin_percentage", D),
    ("gross_income", D), ("Rating", D),
)

# GDP per head and population per country and year.
GDP_POPULATION = _schema(("Country", S), ("Year", S), ("GDP", D), ("Population", D))

# Life expectancy per country and year.
LIFE_EXPECTANCY = _schema(("Country", S), ("Year", S), ("Status", S), ("LifeExpectancy", D))

# Orders, and the shipped lines of orders, as they arrive.
ORDER_FEED = _schema(("order_key", L), ("cust_key", L), ("ordered_at", TS), ("total_price", D))
ORDER_LINE_FEED = _schema(("order_key", L), ("line_number", I), ("quantity", D), ("extended_price", D), ("shipped_at", TS))

# What the users of an application do.
EVENT_FEED = _schema(("event_id", L), ("ts", TS), ("user_id", L), ("event_type", S), ("value", D))

BY_TABLE = {
    "unit_sales": UNIT_SALES,
    "car_ads": CAR_ADS,
    "stock_prices": STOCK_PRICES,
    "supermarket_sales": SUPERMARKET_SALES,
    "gdp_population": GDP_POPULATION,
    "life_expectancy": LIFE_EXPECTANCY,
    "order_feed": ORDER_FEED,
    "order_line_feed": ORDER_LINE_FEED,
    "event_feed": EVENT_FEED,
}


def with_field(schema: StructType, name: str, kind) -> StructType:
    """The schema with one more nullable field at the end."""
    return StructType(list(schema.fields) + [StructField(name, kind, True)])
