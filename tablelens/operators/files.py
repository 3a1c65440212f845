"""File discovery from repeated directory listings.

Rows with the same ``listed_at`` form one listing. Files are identified by exact name only, so a
file that is overwritten, or deleted and recreated, does not count as new.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr


def latest_listing_time(listings: DataFrame) -> Column:
    """Return the timestamp of the latest listing as a scalar subquery."""
    return listings.selectExpr("max(listed_at)").scalar()


def get_latest_listing(listings: DataFrame) -> DataFrame:
    """Return the rows of the latest listing."""
    return listings.filter(col("listed_at") == latest_listing_time(listings))


def get_earlier_listings(listings: DataFrame) -> DataFrame:
    """Return all listings except the latest."""
    return listings.filter(col("listed_at") < latest_listing_time(listings))


def new_files(listing: DataFrame, known_files: DataFrame) -> DataFrame:
    """Return the rows of ``listing`` whose ``file_name`` is not in ``known_files``."""
    return listing.join(known_files.select("file_name"), "file_name", "left_anti")


def get_first_seen_times(listings: DataFrame) -> DataFrame:
    """Return the earliest listing timestamp for each file name."""
    return listings.groupBy("file_name").agg(expr("min(listed_at) AS first_listed_at"))
