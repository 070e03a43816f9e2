"""Category path parsing and product display labels for reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

CATEGORY_DEPTH = 3
UNCATEGORIZED = "Uncategorized"
UNKNOWN_BRAND = "Unknown"


def empty_to_null(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def category_levels() -> list[Column]:
    """Return the first three dot-separated levels of ``category_code``; missing levels are null."""
    segments = F.split("category_code", r"\.")
    return [
        F.get(segments, level).alias(f"category_level_{level + 1}")
        for level in range(CATEGORY_DEPTH)
    ]


def department() -> Column:
    """Return the top level of ``category_code``, or null if it is missing or empty."""
    return empty_to_null(F.substring_index("category_code", ".", 1))


def display_labels() -> list[Column]:
    """Build ``product_name``, ``category`` and ``brand`` for products joined to their lookup tables."""
    path = F.concat_ws(
        "/", empty_to_null("category_level_1"), empty_to_null("category_level_2")
    )
    return [
        F.concat(F.lit("Product "), F.col("product_id").cast("string")).alias(
            "product_name"
        ),
        F.coalesce(empty_to_null(path), F.lit(UNCATEGORIZED)).alias("category"),
        F.coalesce(empty_to_null("brand_name"), F.lit(UNKNOWN_BRAND)).alias("brand"),
    ]
