"""Which product categories the same people buy."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.reports import _people, sales


def shared_buyers(purchases: DataFrame) -> DataFrame:
    """Pairs of categories that at least one person bought both of, from (person, category) rows.

    Purchases are reduced to each person's distinct categories before the shuffle, so a person
    emits at most one pair of any two categories, however many orders they placed.  The pair of
    a category with itself counts its buyers, and the pair of NULLs counts everyone.
    """
    people = purchases.groupBy("person").agg(F.collect_set("category").alias("categories"))
    pairs = F.flatten(F.transform("categories", lambda a: F.transform(
        F.filter("categories", lambda b: a <= b), lambda b: F.struct(a.alias("a"), b.alias("b")))))
    everyone = F.array(F.struct(F.lit(None).cast("string").alias("a"), F.lit(None).cast("string").alias("b")))
    counts = people.select(F.explode(F.concat(pairs, everyone)).alias("p")).groupBy("p.a", "p.b").agg(
        F.count(F.lit(1)).alias("n"))

    def own(column: str):
        return F.max(F.when(F.col("a") == F.col("b"), F.col("n"))).over(Window.partitionBy(column))

    # From here on there is one row per pair of categories.
    everyone = F.max(F.when(F.col("a").isNull(), F.col("n"))).over(Window.partitionBy(F.lit(1)))
    both, one, two = (F.col(c).cast("double") for c in ("people_both", "people_a", "people_b"))
    return counts.select("a", "b", F.col("n").alias("people_both"), own("a").alias("people_a"), own("b").alias("people_b"),
                         everyone.alias("people")).filter("a < b").select(
        F.col("a").alias("category_a"), F.col("b").alias("category_b"), "people_a", "people_b", "people_both",
        (both / one).alias("confidence_ab"), (both / two).alias("confidence_ba"),
        (both * F.col("people") / (one * two)).alias("lift"))


def category_affinity(star) -> DataFrame:
    """Category pairs with their common buyers, confidence both ways and lift.

    Sales of known customers and categories count; a person is one customer over all versions
    and orders.
    """
    products = star.table("dim_product").select("product_key", F.col("category_name_en").alias("category"))
    bought = _people(sales(star), star).join(products, "product_key").filter("category <> 'unknown'")
    return shared_buyers(bought.select(F.col("customer_unique_id").alias("person"), "category"))
