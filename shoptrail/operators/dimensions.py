"""Brand, category, user and product dimensions derived from events.

Strings are compared and sorted by code point, and empty strings are treated as missing. IDs and
attributes are deterministic: they depend only on the events, not on row or file order.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.arithmetic import exact_ratio, null_to_zero
from shoptrail.functions.catalog import category_levels, display_labels, empty_to_null
from shoptrail.functions.events import stage_counts
from shoptrail.functions.times import interval_since_origin, month_label, month_start
from shoptrail.operators.ordering import number_rows
from shoptrail.operators.skew import lookup_join
from shoptrail.schemas import BRANDS, CATEGORIES, PRICE, PRODUCTS, TEXT, TIME
from shoptrail.sources.scratch import materialize

PRODUCT_COUNTERS = ("total_views", "total_carts", "total_purchases")
USER_COUNTERS = ("total_sessions", "total_events", "total_purchases")

# Per lookup table: the ID column, the natural key, and the column reporting keys missing after a rebuild.
LOOKUPS = {
    "brands": ("brand_id", "brand_name", "lost_brand"),
    "categories": ("category_id", "category_code", "lost_category"),
}


def summarize_listings(events: DataFrame) -> DataFrame:
    """Aggregate events by product, month, category code and brand, keeping the earliest ``event_time``.

    The brand, category and product dimensions can all be built from this small summary, so they share one scan.
    """
    return events.groupBy(
        "product_id", month_start().alias("month"), "category_code", "brand"
    ).agg(
        F.min("event_time").alias("event_time"),
        F.sum("price").alias("price_sum"),
        F.count("price").alias("price_count"),
        *stage_counts("total_"),
    )


def dim_brands(events: DataFrame) -> DataFrame:
    """Build the brand dimension, assigning IDs from 1 in name order."""
    brand_names = (
        events.filter(F.col("brand") != "")
        .select(F.col("brand").alias("brand_name"))
        .distinct()
    )
    return number_rows(brand_names, ["brand_name"], "brand_id").select(BRANDS.names)


def dim_categories(events: DataFrame) -> DataFrame:
    """Build the category dimension, assigning IDs from 1 in first-seen order, with a "no category" row last."""
    no_category = events.sparkSession.range(1).select(
        F.lit(None).cast(TEXT), F.lit(None).cast(TIME)
    )
    codes = (
        events.filter(F.col("category_code") != "")
        .groupBy("category_code")
        .agg(F.min("event_time").alias("first_seen"))
        .union(no_category)
    )
    numbered = number_rows(
        codes, [F.asc_nulls_last("first_seen"), "category_code"], "category_id"
    )
    return numbered.select("category_id", "category_code", *category_levels())


def dim_users(events: DataFrame) -> DataFrame:
    """Build the user dimension with first and last event times and counters initialized to 0."""
    return (
        events.groupBy("user_id")
        .agg(
            F.min("event_time").alias("first_seen"),
            F.max("event_time").alias("last_seen"),
        )
        .withColumns(_zero_counters(USER_COUNTERS))
    )


def product_attributes(product_listings: DataFrame) -> DataFrame:
    """Return each product's earliest category code, earliest brand and mean price in its first month."""
    mean_price = exact_ratio(F.sum("price_sum"), F.sum("price_count")).cast(PRICE)
    monthly = product_listings.groupBy("product_id", "month").agg(
        _earliest_non_empty("category_code"),
        _earliest_non_empty("brand"),
        mean_price.alias("price"),
    )
    attributes = F.struct(
        month_label("month").alias("first_month"), "category_code", "brand", "price"
    )
    return (
        monthly.groupBy("product_id")
        .agg(F.min_by(attributes, "month").alias("attributes"))
        .select("product_id", "attributes.*")
    )


def dim_products(
    attributes: DataFrame, brands: DataFrame, categories: DataFrame
) -> DataFrame:
    """Build the product dimension with brand and category IDs and counters initialized to 0."""
    return (
        with_lookup_ids(attributes, brands, categories)
        .withColumns(
            {"current_price": F.col("price"), **_zero_counters(PRODUCT_COUNTERS)}
        )
        .select(PRODUCTS.names)
    )


def brand_ids(brands: DataFrame) -> DataFrame:
    """Map each ``brand`` name to its ID, using the lowest ID for duplicate names."""
    return brands.groupBy(F.col("brand_name").alias("brand")).agg(
        F.min("brand_id").alias("brand_id")
    )


def with_lookup_ids(
    df: DataFrame, brands: DataFrame, categories: DataFrame
) -> DataFrame:
    """Add the lowest matching IDs for each row's ``brand`` and ``category_code``.

    Unmatched brands get a null ID, and unmatched category codes get the "no category" ID.
    """
    min_id = F.min("category_id").alias("category_id")
    no_category_id = (
        categories.filter(F.col("category_code").isNull()).agg(min_id).scalar()
    )
    with_brand_id = lookup_join(df, brand_ids(brands), ["brand"], "left")
    category_ids = categories.groupBy("category_code").agg(min_id)
    with_ids = lookup_join(with_brand_id, category_ids, ["category_code"], "left")
    return with_ids.withColumn("category_id", F.coalesce("category_id", no_category_id))


def renumbered(
    df: DataFrame, lookup_name: str, old_lookup: DataFrame, new_lookup: DataFrame
) -> DataFrame:
    """Remap foreign keys from ``old_lookup`` to ``new_lookup``, matching on the natural key.

    Natural keys missing from the new lookup are reported in ``lost_brand`` or ``lost_category``. Those
    rows, and rows with a null or unknown ID, fall back to a null brand or "no category".
    """
    id_col, key_col, lost_col = LOOKUPS[lookup_name]
    new_ids = new_lookup.groupBy(key_col).agg(F.min(id_col).alias("new_id"))
    id_mapping = old_lookup.join(new_ids, key_col, "left").withColumn(
        lost_col, F.when(F.col("new_id").isNull(), F.col(key_col))
    )
    fallback_id = new_lookup.filter(F.col(key_col).isNull()).agg(F.min(id_col)).scalar()
    joined = lookup_join(
        df, materialize(id_mapping.select(id_col, "new_id", lost_col)), [id_col], "left"
    )
    return joined.withColumn(id_col, F.coalesce("new_id", fallback_id)).select(
        *df.columns, lost_col
    )


def with_lookups(
    products: DataFrame, brands: DataFrame, categories: DataFrame
) -> DataFrame:
    """Left-join brand and category columns onto products. Null or unknown IDs yield nulls."""
    return products.join(brands, "brand_id", "left").join(
        categories, "category_id", "left"
    )


def product_labels(
    products: DataFrame, brands: DataFrame, categories: DataFrame
) -> DataFrame:
    """Return each product's display name, category label and brand label."""
    return with_lookups(products, brands, categories).select(
        "product_id", *display_labels()
    )


def new_brands(events: DataFrame, brands: DataFrame) -> DataFrame:
    """Return brands missing from the lookup table, with IDs continuing after its maximum ID."""
    event_brands = (
        events.select("brand").distinct().join(brand_ids(brands), "brand", "left")
    )
    unmatched = event_brands.filter(F.col("brand_id").isNull())
    return _offset_new_ids(dim_brands(unmatched), brands, "brand_id")


def new_categories(events: DataFrame, categories: DataFrame) -> DataFrame:
    """Return categories missing from the lookup table, with IDs continuing after its maximum ID."""
    codes = events.groupBy("category_code").agg(F.min("event_time").alias("event_time"))
    unmatched = codes.join(categories, "category_code", "left").filter(
        F.col("category_id").isNull()
    )
    new_rows = dim_categories(unmatched).filter(F.col("category_code").isNotNull())
    return _offset_new_ids(new_rows, categories, "category_id").select(CATEGORIES.names)


def dimension_drift(
    events: DataFrame, products: DataFrame, brands: DataFrame, categories: DataFrame
) -> DataFrame:
    """Return one row per product and attribute whose stored value differs from the latest event value."""
    # Maps each attribute to (event column, column in products joined to their lookup tables).
    attributes = {
        "brand": ("brand", "brand_name"),
        "category": ("category_code", "category_code"),
        "price": ("price", "current_price"),
    }
    latest_values = (
        events.groupBy("product_id", "brand", "category_code", "price")
        .agg(F.max("event_time").alias("event_time"))
        .groupBy("product_id")
        .agg(
            *(
                _latest(event_col).alias(f"latest_{name}")
                for name, (event_col, _) in attributes.items()
            )
        )
    )
    comparisons = (
        F.struct(
            F.lit(name).alias("attribute"),
            F.col(stored_col).cast(TEXT).alias("stored_value"),
            F.col(f"latest_{name}.value").cast(TEXT).alias("latest_value"),
            F.col(f"latest_{name}.event_time").alias("latest_time"),
        )
        for name, (_, stored_col) in attributes.items()
    )
    return (
        with_lookups(products, brands, categories)
        .join(latest_values, "product_id")
        .select("product_id", F.inline(F.array(*comparisons)))
        .filter(F.col("latest_value").isNotNull())
        .filter(~F.col("latest_value").eqNullSafe(F.col("stored_value")))
    )


def _zero_counters(counters: tuple[str, ...]) -> dict[str, Column]:
    return dict.fromkeys(counters, F.lit(0).cast("long"))


def _earliest_non_empty(column: str) -> Column:
    """Aggregate to the earliest non-empty string, breaking ties by the smallest value."""
    earliest = F.min(F.when(F.col(column) != "", F.struct("event_time", column)))
    return earliest[column].alias(column)


def _latest(column: str) -> Column:
    """Aggregate to the latest non-empty ``value`` and its ``event_time``, breaking ties by the smallest value."""
    candidate = F.struct(
        -interval_since_origin("event_time"), F.col(column).alias("value"), "event_time"
    )
    return F.min(F.when(empty_to_null(F.col(column).cast(TEXT)).isNotNull(), candidate))


def _offset_new_ids(new_rows: DataFrame, lookup: DataFrame, id_col: str) -> DataFrame:
    return new_rows.withColumn(
        id_col, F.col(id_col) + lookup.agg(null_to_zero(F.max(id_col))).scalar()
    )
