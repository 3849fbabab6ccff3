"""Jobs over whole Parquet tables.

The first ones are running aggregates: each result equals the final result of the
same aggregate over the table read as a stream; reading the table directly prunes
columns at the scan and needs no state. The others need all rows at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from landfall.plans import car_ads, development, stock_prices, supermarket, unit_sales
from landfall.schemas import CAR_ADS, UNIT_SALES
from landfall.session import use_utc
from landfall.sources.files import table_scan


def _table(spark: SparkSession, folder: str, table: str, cols: list[str]) -> DataFrame:
    use_utc(spark)
    return table_scan(spark, folder, table).select(*cols)


def article_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per article id over the unit-sales table."""
    return unit_sales.article_row_counts(_table(spark, tables_dir, "unit_sales", ["Article_ID"]))


def article_avg_units_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and mean units per (country code, article) over the unit-sales table."""
    sales = _table(spark, tables_dir, "unit_sales", ["Country_Code", "Article_ID", "Sold_Units"])
    return unit_sales.article_avg_units_by_country(sales)


def car_price_category_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ads per make and price category over the car-ad table."""
    return car_ads.price_category_counts(_table(spark, tables_dir, "car_ads", ["car", "price"]))


def ticker_close_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and close statistics per ticker over the stock-price table."""
    return stock_prices.close_stats(_table(spark, tables_dir, "stock_prices", ["Name", "Close"]))


def rating_band_counts_by_line(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales per product line and rating band over the sales table."""
    return supermarket.band_counts_by_line(_table(spark, tables_dir, "supermarket_sales", ["Product_line", "Rating"]))


def avg_life_expectancy_by_status_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and mean life expectancy per (Status, Year) over the life table."""
    life = _table(spark, tables_dir, "life_expectancy", ["Status", "Year", "LifeExpectancy"])
    return development.status_year_life(life)


def country_monthly_best_sellers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best-selling articles of each country and month in the unit-sales table."""
    return unit_sales.monthly_best_sellers(_table(spark, tables_dir, "unit_sales", UNIT_SALES.fieldNames()))


def car_price_estimates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The car-ad table with the price to expect for each car."""
    return car_ads.price_estimates(_table(spark, tables_dir, "car_ads", [*CAR_ADS.fieldNames(), "source_file"]))


def ticker_drawdowns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each ticker's deepest fall in the stock-price table."""
    return stock_prices.drawdowns(_table(spark, tables_dir, "stock_prices", ["Name", "Date", "Close", "source_file"]))


def life_expectancy_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Life expectancy against what GDP suggests, over the tables of both."""
    gdp = _table(spark, tables_dir, "gdp_population", ["Country", "Year", "GDP", "source_file"])
    return development.life_expectancy_gap(gdp, _table(spark, tables_dir, "life_expectancy", ["Country", "Year", "Status", "LifeExpectancy", "source_file"]))


# DuckDB statements of the same results over the Parquet tables, used to test
# the jobs.
ARTICLE_ROW_COUNTS_SQL = "SELECT Article_ID, count(*) AS rows FROM unit_sales GROUP BY Article_ID"

ARTICLE_AVG_UNITS_BY_COUNTRY_SQL = """
SELECT Country_Code, Article_ID, count(*) AS rows, avg(Sold_Units) AS avg_units
FROM unit_sales GROUP BY Country_Code, Article_ID
"""

CAR_PRICE_CATEGORY_COUNTS_SQL = """
SELECT car, CASE WHEN price > 70000 THEN 'premium' ELSE 'regular' END AS price_category, count(*) AS ads
FROM car_ads GROUP BY 1, 2
"""

TICKER_CLOSE_STATS_SQL = """
SELECT Name, count(*) AS rows, avg(Close) AS avg_close, min(Close) AS min_close, max(Close) AS max_close
FROM stock_prices GROUP BY Name
"""

RATING_BAND_COUNTS_BY_LINE_SQL = """
SELECT Product_line,
       CASE WHEN Rating IS NULL THEN NULL WHEN isnan(Rating) THEN 'Bad' WHEN Rating >= 9 THEN 'Amazing'
            WHEN Rating >= 8 THEN 'Good' WHEN Rating >= 5 THEN 'Average' ELSE 'Bad' END AS Comments,
       count(*) AS sales
FROM supermarket_sales GROUP BY 1, 2
"""

AVG_LIFE_EXPECTANCY_BY_STATUS_YEAR_SQL = """
SELECT Status, Year, count(*) AS rows, avg(LifeExpectancy) AS avg_life
FROM life_expectancy GROUP BY Status, Year
"""
