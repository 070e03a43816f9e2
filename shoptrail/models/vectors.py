"""Product embeddings in which products browsed in similar contexts are close together.

Skip-gram embeddings factorize the matrix of pointwise mutual information between an item and its
neighbours (Levy and Goldberg, 2014). Here that sparse matrix is factorized directly, by alternating
least squares. Unlike MLlib's Word2Vec, that keeps the model partitioned, whatever the catalogue's size.
"""

from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.arithmetic import null_to_zero
from shoptrail.operators.networks import count_view_transitions
from shoptrail.operators.ordering import number_rows, top_rows
from shoptrail.sources.scratch import materialize

_PRODUCTS_PER_BLOCK = 100_000


def product_vectors(
    events: DataFrame, size: int = 32, max_iterations: int = 6
) -> DataFrame:
    """Return each product's unit-length ``vector`` and its count of view transitions in or out (``moves``).

    Products without transitions fall back to the normalized mean of the learned vectors.
    """
    edges = materialize(
        count_view_transitions(events)
        .selectExpr(
            "stack(2, source, target, target, source) AS (product_id, other)", "moves"
        )
        .groupBy("product_id", "other")
        .agg(F.sum("moves").alias("together"))
    )
    degrees = edges.groupBy("product_id").agg(F.sum("together").alias("moves"))
    # ALS requires 32-bit ids, so products are reindexed.
    indexed_products = materialize(number_rows(degrees, ["product_id"], "id"))
    product_count, total_degree = indexed_products.agg(
        F.count("*"), F.sum("moves")
    ).first()
    all_products = events.select("product_id").distinct()
    if not product_count:
        uniform_vector = _normalize(F.lit([1.0] * size))
        return all_products.select(
            "product_id",
            uniform_vector.alias("vector"),
            F.lit(0).cast("long").alias("moves"),
        )
    lift = F.col("together") / F.col("moves") * total_degree / F.col("other_moves")
    ratings = (
        edges.join(indexed_products, "product_id")
        .join(indexed_products.toDF("other", "other_moves", "other_id"), "other")
        .select("id", "other_id", (F.log1p(lift) * F.sqrt("together")).alias("rating"))
    )
    num_blocks = max(
        events.sparkSession.sparkContext.defaultParallelism,
        product_count // _PRODUCTS_PER_BLOCK,
    )
    model = ALS(
        rank=size,
        maxIter=max_iterations,
        implicitPrefs=True,
        regParam=0.1,
        userCol="id",
        itemCol="other_id",
        numUserBlocks=num_blocks,
        numItemBlocks=num_blocks,
        seed=0,
    ).fit(ratings)
    factors = model.userFactors.select(
        "id", _normalize(F.col("features")).alias("vector")
    )
    embeddings = materialize(indexed_products.join(factors, "id"))
    mean = embeddings.agg(
        F.array(*(F.avg(F.col("vector")[dim]) for dim in range(size))).alias("mean")
    )
    return all_products.join(embeddings, "product_id", "left").select(
        "product_id",
        F.coalesce("vector", mean.select(_normalize(F.col("mean"))).scalar()).alias(
            "vector"
        ),
        null_to_zero("moves").alias("moves"),
    )


def similar_products(vectors: DataFrame, product_id: int, limit: int = 10) -> DataFrame:
    """Return the products with the highest cosine ``similarity`` to ``product_id``, excluding itself."""
    is_query_product = F.col("product_id") == product_id
    query_vector = vectors.filter(is_query_product).select("vector").scalar()
    candidates = vectors.filter(~is_query_product).withColumn("wanted", query_vector)
    scored = candidates.select(
        "product_id", _dot(F.col("vector"), F.col("wanted")).alias("similarity")
    )
    return top_rows(scored.dropna(), [F.desc("similarity"), "product_id"], limit)


def _dot(left: Column, right: Column) -> Column:
    return F.aggregate(
        F.zip_with(left, right, lambda a, b: a * b), F.lit(0.0), lambda acc, x: acc + x
    )


def _normalize(vector: Column) -> Column:
    """Scale the vector to unit length, leaving a zero vector unchanged."""
    return F.aggregate(
        vector,
        F.lit(0.0),
        lambda acc, x: acc + F.pow(x, 2),
        lambda squared_norm: F.transform(
            vector, lambda x: null_to_zero(F.try_divide(x, F.sqrt(squared_norm)))
        ),
    )
