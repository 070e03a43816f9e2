"""Jobs that build, extend and label the dimension tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.operators import dimensions
from shoptrail.plans.dimensions import extend_lookups, replace_catalog, replace_lookups
from shoptrail.queries import shared_sql as sql
from shoptrail.queries.workspace import (
    open_with_previous_lookups,
    input_name,
    open_warehouse,
    open_seeded_warehouse,
)
from shoptrail.sources.shop import Shop


def dim_brands(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite the brand dimension with the events' non-empty brands, assigning ids in name order."""
    brands = dimensions.dim_brands(Shop(spark, data_dir).events())
    return replace_lookups(
        open_with_previous_lookups(spark, data_dir, warehouse_dir), brands=brands
    )["brands"]


DIM_BRANDS_SQL = """
SELECT row_number() OVER (ORDER BY brand) AS brand_id, brand AS brand_name
FROM shop_events WHERE brand <> '' GROUP BY brand
"""


def dim_categories(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite the category dimension with three levels per code and a final "no category" row."""
    categories = dimensions.dim_categories(Shop(spark, data_dir).events())
    return replace_lookups(
        open_with_previous_lookups(spark, data_dir, warehouse_dir),
        categories=categories,
    )["categories"]


DIM_CATEGORIES_SQL = """
SELECT row_number() OVER (ORDER BY first_seen NULLS LAST, category_code) AS category_id,
    category_code, string_split(category_code, '.')[1] AS category_level_1,
    string_split(category_code, '.')[2] AS category_level_2,
    string_split(category_code, '.')[3] AS category_level_3
FROM (SELECT category_code, min(event_time) AS first_seen FROM shop_events
      WHERE category_code <> '' GROUP BY category_code UNION ALL SELECT NULL, NULL)
"""


def dim_users(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite the user dimension with first and last event times and counters initialized to 0."""
    users = dimensions.dim_users(Shop(spark, data_dir).events())
    return open_warehouse(spark, warehouse_dir).replace("users", users)


DIM_USERS_SQL = """
SELECT user_id, min(event_time) AS first_seen, max(event_time) AS last_seen,
    0::BIGINT AS total_sessions, 0::BIGINT AS total_events, 0::BIGINT AS total_purchases
FROM shop_events GROUP BY user_id
"""


def product_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each product's category, brand and price from the first month in which it appears."""
    return dimensions.product_attributes(
        dimensions.summarize_listings(Shop(spark, data_dir).events())
    )


PRODUCT_ATTRIBUTES_SQL = f"""
SELECT product_id, min({sql.MONTH}) AS first_month,
    first(category_code ORDER BY event_time, category_code) FILTER (category_code <> '')
        AS category_code,
    first(brand ORDER BY event_time, brand) FILTER (brand <> '') AS brand,
    {sql.ratio("sum(price)", "count(price)")}::DECIMAL(10, 2) AS price
FROM (FROM shop_events QUALIFY {sql.MONTH} = min({sql.MONTH}) OVER (PARTITION BY product_id))
GROUP BY product_id
"""


def dim_products(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite the product dimension, and rebuild the brands and categories it references with new ids."""
    return replace_catalog(
        Shop(spark, data_dir).events(),
        open_with_previous_lookups(spark, data_dir, warehouse_dir),
    )


DIM_PRODUCTS_SQL = f"""
SELECT product_id, category_id, brand_id, price AS current_price,
    0::BIGINT AS total_views, 0::BIGINT AS total_carts, 0::BIGINT AS total_purchases
FROM ({PRODUCT_ATTRIBUTES_SQL}) AS product
JOIN ({DIM_CATEGORIES_SQL}) AS category
    ON category.category_code IS NOT DISTINCT FROM product.category_code
LEFT JOIN ({DIM_BRANDS_SQL}) ON brand_name = brand
"""


def rebuild_lookups(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Reassign brand and category ids, remap the foreign keys in products and keyed events, and return those rows."""
    events = Shop(spark, data_dir).events()
    warehouse = open_seeded_warehouse(
        spark,
        data_dir,
        warehouse_dir,
        "brands",
        "categories",
        "products",
        "keyed_events",
    )
    replace_lookups(
        warehouse,
        brands=dimensions.dim_brands(events),
        categories=dimensions.dim_categories(events),
    )
    products, keyed_events = (
        warehouse.read(name).selectExpr(
            f"'{name}' AS table_name", f"{key} AS row_id", "brand_id", "category_id"
        )
        for name, key in (("products", "product_id"), ("keyed_events", "event_id"))
    )
    join_keys = ["table_name", "row_id"]
    label_aggs = (F.max(name).alias(name) for name in ("lost_brand", "lost_category"))
    remapped = products.union(keyed_events).join(
        warehouse.read("lost_labels").groupBy(join_keys).agg(*label_aggs),
        join_keys,
        "left",
    )
    return remapped.withColumn("table_name", input_name("table_name"))


REBUILD_LOOKUPS_SQL = f"""
SELECT table_name, row_id, brand.brand_id,
    coalesce(category.category_id, (SELECT count(*) FROM ({DIM_CATEGORIES_SQL}))) AS category_id,
    if(brand.brand_id IS NULL, brand_name, NULL) AS lost_brand,
    if(category.category_id IS NULL, category_code, NULL) AS lost_category
FROM (SELECT 'stored_products' AS table_name, product_id AS row_id, brand_id, category_id FROM stored_products
      UNION SELECT 'keyed_events', event_id, brand_id, category_id FROM keyed_events)
LEFT JOIN stored_brands USING (brand_id) LEFT JOIN stored_categories USING (category_id)
LEFT JOIN ({DIM_BRANDS_SQL}) AS brand USING (brand_name)
LEFT JOIN ({DIM_CATEGORIES_SQL}) AS category USING (category_code)
"""


def product_labels(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the display name, category label and brand label of each stored product."""
    tables = ("products", "brands", "categories")
    return dimensions.product_labels(
        *map(
            open_seeded_warehouse(spark, data_dir, warehouse_dir, *tables).read, tables
        )
    )


PRODUCT_LABELS_SQL = """
SELECT DISTINCT product_id, 'Product ' || product_id AS product_name,
    coalesce(nullif(category_level_1, '') || '/' || nullif(category_level_2, ''),
        nullif(category_level_1, ''), nullif(category_level_2, ''), 'Uncategorized') AS category,
    coalesce(nullif(brand_name, ''), 'Unknown') AS brand
FROM stored_products
LEFT JOIN stored_brands USING (brand_id) LEFT JOIN stored_categories USING (category_id)
"""


def extend_lookup_keys(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Assign surrogate keys to new brands and category codes, preserving existing keys."""
    warehouse = open_seeded_warehouse(
        spark, data_dir, warehouse_dir, "brands", "categories"
    )
    return extend_lookups(Shop(spark, data_dir).events(), warehouse)


EXTEND_LOOKUP_KEYS_SQL = """
SELECT 'brand' AS lookup_name, brand_id AS entry_id, brand_name AS entry_text, false AS is_new
FROM stored_brands
UNION ALL SELECT 'category', category_id, category_code, false FROM stored_categories
UNION ALL
SELECT 'brand', (SELECT coalesce(max(brand_id), 0) FROM stored_brands)
    + row_number() OVER (ORDER BY brand), brand, true
FROM shop_events ANTI JOIN stored_brands ON brand = brand_name WHERE brand <> '' GROUP BY brand
UNION ALL
SELECT 'category', (SELECT coalesce(max(category_id), 0) FROM stored_categories)
    + row_number() OVER (ORDER BY min(event_time), category_code), category_code, true
FROM shop_events ANTI JOIN stored_categories USING (category_code)
WHERE category_code <> '' GROUP BY category_code
"""


def product_dimension_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List stored products whose brand, category or price no longer matches their latest events."""
    shop = Shop(spark, data_dir)
    return dimensions.dimension_drift(
        shop.events(), shop.products(), shop.brands(), shop.categories()
    )


PRODUCT_DIMENSION_DRIFT_SQL = """
WITH seen AS (
    SELECT product_id, 'brand' AS attribute, brand AS latest_value, NULL AS price, event_time
    FROM shop_events
    UNION ALL SELECT product_id, 'category', category_code, NULL, event_time FROM shop_events
    UNION ALL SELECT product_id, 'price', price::VARCHAR, price, event_time FROM shop_events),
latest AS (
    FROM seen WHERE latest_value <> '' QUALIFY 1 = row_number() OVER (
        PARTITION BY product_id, attribute ORDER BY event_time DESC, price, latest_value))
SELECT DISTINCT product_id, attribute,
    CASE attribute WHEN 'brand' THEN brand_name WHEN 'category' THEN category_code
        ELSE current_price::VARCHAR END AS stored_value,
    latest_value, event_time AS latest_time
FROM stored_products JOIN latest USING (product_id)
LEFT JOIN stored_brands USING (brand_id) LEFT JOIN stored_categories USING (category_id)
WHERE stored_value IS DISTINCT FROM latest_value
"""
