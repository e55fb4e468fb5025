"""Listing jobs: binary entries of category pages, the top of each category, and the curated list.

Each job reads the tables ``listing_pages`` and ``curated_list`` of a folder; its ``_from``
form takes such tables as DataFrames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from binforge.operators import listings as ops
from binforge.session import ship_library
from binforge.sources.tables import Tables

# The two listing categories whose top entries feed the curated list.
CURATED_CATEGORIES = ("command-line-utilities", "development-tools/cargo-plugins")


def extract_listings_from(pages: DataFrame) -> DataFrame:
    """Download titles and names of the binary entries on stored listing pages."""
    return ops.extract_listings(pages)


def top_per_category_from(pages: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most downloaded valid entries of each category."""
    return ops.top_per_category(ops.extract_listings(pages), k)


def merge_curated_from(curated: DataFrame, names: DataFrame) -> DataFrame:
    """The curated head followed by new names, each line once."""
    return ops.merge_curated(curated, names)


def curated_popular_list_from(
    pages: DataFrame, curated: DataFrame, categories: tuple[str, ...] = CURATED_CATEGORIES, k: int = 100
) -> DataFrame:
    """Rebuild the curated list from the top entries of the given categories."""
    chosen = pages.filter(F.col("category").isin(list(categories)))
    top = ops.top_per_category(ops.extract_listings(chosen), k)
    return ops.merge_curated(curated, top.select("package"))


def _pages(spark: SparkSession, data_dir: str) -> DataFrame:
    ship_library(spark)
    return Tables(spark, data_dir).listing_pages()


def extract_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Download titles and names of the binary entries on all stored listing pages."""
    return extract_listings_from(_pages(spark, data_dir))


def top_per_category(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The most downloaded valid entries of each listing category."""
    return top_per_category_from(_pages(spark, data_dir), k)


def merge_curated(spark: SparkSession, data_dir: str) -> DataFrame:
    """The curated list's head, followed by the top entries of all categories."""
    top = top_per_category_from(_pages(spark, data_dir))
    return merge_curated_from(Tables(spark, data_dir).curated_list(), top.select("package"))


def curated_popular_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """The curated list rebuilt from the two categories that feed it."""
    return curated_popular_list_from(_pages(spark, data_dir), Tables(spark, data_dir).curated_list())
