"""Persistent ledger of every file name ever seen in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tablelens.operators.files import (
    get_earlier_listings,
    get_first_seen_times,
    get_latest_listing,
)
from tablelens.sources.incremental import AppendOnlyTable


def open_ledger(spark: SparkSession, path: str) -> AppendOnlyTable:
    """Open the ledger at ``path``.

    The ledger records when each file name was first listed, so reprocessing a listing still
    identifies its new files after they have been added.
    """
    schema = "file_name string, first_listed_at timestamp_ntz"
    return AppendOnlyTable(spark, path, schema, keys=["file_name"])


def update_ledger(listings: DataFrame, path: str) -> DataFrame:
    """Append unseen file names from ``listings`` and return the ledger. Deleted files are retained.

    ``is_new`` flags files first seen in the latest listing, and ``is_listed`` all files in it.
    """
    ledger = open_ledger(listings.sparkSession, path)
    latest_listing = get_latest_listing(listings)
    ledger.append_new(get_first_seen_times(get_earlier_listings(listings)))
    ledger.append_new(
        latest_listing.selectExpr("file_name", "listed_at AS first_listed_at")
    )
    return (
        ledger.read()
        .join(latest_listing, "file_name", "left")
        .select(
            "file_name",
            expr("first_listed_at <=> listed_at AS is_new"),
            expr("listed_at IS NOT NULL AS is_listed"),
        )
    )
