"""Whom to address, and with what: customers scored by their orders, and products bought together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.plans.common import tables
from tidemark.session import run_dir
from tidemark.sources.sample import dense_numbers

CUSTOMER_RFM_SCORES_SQL = """
WITH o AS (SELECT DISTINCT order_uid, lower(trim(user_name, ' ')) AS customer, amount, price, order_time FROM order_events),
c AS (SELECT customer, MAX(order_time) AS last_order, COUNT(*) AS orders,
             CAST(COALESCE(SUM(amount * price), 0) AS DECIMAL(38, 2)) AS revenue
      FROM o WHERE customer IS NOT NULL GROUP BY customer)
SELECT *, 5 - 5 * (RANK() OVER (ORDER BY last_order DESC) - 1) // COUNT(*) OVER () AS recency,
       5 - 5 * (RANK() OVER (ORDER BY orders DESC) - 1) // COUNT(*) OVER () AS frequency,
       5 - 5 * (RANK() OVER (ORDER BY revenue DESC) - 1) // COUNT(*) OVER () AS monetary
FROM c
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT lower(trim(user_name, ' ')) AS customer, CAST(order_time AS DATE) AS day, product_id
           FROM order_events WHERE user_name IS NOT NULL AND product_id IN (SELECT product_id FROM products)),
n AS (SELECT product_id, COUNT(*) AS baskets FROM b GROUP BY product_id),
p AS (SELECT l.product_id, r.product_id AS companion_id, COUNT(*) AS together
      FROM b l JOIN b r USING (customer, day) WHERE l.product_id <> r.product_id GROUP BY ALL HAVING COUNT(*) >= 2)
SELECT product_id, ROW_NUMBER() OVER (PARTITION BY product_id ORDER BY together DESC, companion_id) AS place,
       companion_id, together, together / baskets AS share
FROM p JOIN n USING (product_id) QUALIFY place <= 5
"""

SCORES = {"recency": "last_order", "frequency": "orders", "monetary": "revenue"}


def customer_of(user_name: Column | str) -> Column:
    """A customer's handle, whatever its case and the spaces around it."""
    return F.lower(F.trim(user_name))


def customer_totals(orders: DataFrame) -> DataFrame:
    """Latest order, number of orders and revenue per customer; copies of an order count once.

    Orders without an amount or a price add nothing to the revenue.
    """
    known = orders.where("user_name IS NOT NULL").dropDuplicates(["order_uid"])
    return known.groupBy(customer_of("user_name").alias("customer")).agg(
        F.max("order_time").alias("last_order"), F.count("*").alias("orders"),
        F.coalesce(F.sum(F.col("amount") * F.col("price")), F.lit(0)).cast("decimal(38,2)").alias("revenue"))


def rfm_scores(customers: DataFrame) -> DataFrame:
    """Score ``customers`` from 1 to 5 by each of the columns in ``SCORES``, higher values first.

    A score drops by one for each further fifth of all customers that are strictly better, so it
    takes four limits per column. The values of all columns are sorted together, over many tasks,
    and only these twelve limits reach the driver.
    """
    values = customers.select("customer", F.posexplode(F.array(*(
        (F.unix_micros(c) if c == "last_order" else F.col(c)).cast("decimal(38,2)") for c in SCORES.values()))))
    ordered, total = dense_numbers(values.select("pos", F.struct("pos", (-F.col("col")).alias("value"), "customer").alias("key")), "key")
    count = total // len(SCORES)
    places = {place * count + -(-fifth * count // 5) - 1 for place in range(len(SCORES)) for fifth in range(1, 5)}
    # With fewer than five customers, several fifths end at the same one.
    found = {r.row_no: -r.value for r in ordered.where(F.col("row_no").isin(*places)).select("row_no", "key.value").collect()}

    def score(place: int, column: str) -> Column:
        value = F.unix_micros(column) if column == "last_order" else F.col(column)
        missed = F.lit(0)
        for fifth in range(1, 5) if count else ():
            missed = missed + (value < F.lit(found[place * count + -(-fifth * count // 5) - 1])).cast("int")
        return F.lit(5) - missed

    return customers.select("*", *(score(n, column).alias(name) for n, (name, column) in enumerate(SCORES.items())))


def customer_rfm_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every customer with scores for how recently, how often and for how much they ordered."""
    (orders,) = tables(spark, base_dir, "order_events")
    folder = run_dir(spark, "customers")
    customer_totals(orders).write.parquet(folder)  # read twice: for the limits and for the scores
    return rfm_scores(spark.read.parquet(folder))


#: Orders whose products a task pairs at most, about. The pairs can outnumber the orders many times.
ORDERS_PER_TASK = 50_000


def bought_together(orders: DataFrame, products: DataFrame, min_baskets: int = 2, k: int = 5) -> DataFrame:
    """The ``k`` products that most often share a basket with each product, in ``min_baskets`` or more.

    A basket is what one customer orders on one UTC day. Each pair of its products is counted
    once, in one direction, and added up before it is shuffled; products in fewer than
    ``min_baskets`` baskets form no pairs. A basket holds a product once, so its size is bounded
    by the catalog. The number of tasks that form pairs grows with the orders, so each adds up
    few enough to hold them in memory.
    """
    tasks = max(orders.sparkSession.sparkContext.defaultParallelism, -(-orders.count() // ORDERS_PER_TASK))
    bought = (orders.where("user_name IS NOT NULL AND product_id IS NOT NULL")
              .select(customer_of("user_name").alias("customer"), F.to_date("order_time").alias("day"), "product_id").distinct()
              .join(products.select("product_id").distinct(), "product_id", "left_semi"))
    baskets = bought.groupBy("product_id").agg(F.count("*").alias("baskets")).where(F.col("baskets") >= min_baskets)
    items = (bought.join(baskets, "product_id", "left_semi").repartition(tasks, "customer", "day")
             .groupBy("customer", "day").agg(F.sort_array(F.collect_list("product_id")).alias("items")))
    pairs = (items.where(F.size("items") > 1).select("items", F.posexplode("items").alias("at", "low"))
             .select("low", F.explode(F.slice("items", F.col("at") + 2, F.size("items"))).alias("high"))
             .groupBy("low", "high").agg(F.count("*").alias("together")).where(F.col("together") >= min_baskets))
    both = pairs.select("together", F.inline(F.array(
        F.struct(F.col("low").alias("product_id"), F.col("high").alias("companion_id")),
        F.struct(F.col("high").alias("product_id"), F.col("low").alias("companion_id")))))
    best = Window.partitionBy("product_id").orderBy(F.desc("together"), "companion_id")
    return (both.withColumn("place", F.row_number().over(best)).where(F.col("place") <= k).join(baskets, "product_id")
            .select("product_id", "place", "companion_id", "together", (F.col("together") / F.col("baskets")).alias("share")))


def products_bought_together(spark: SparkSession, base_dir: str) -> DataFrame:
    orders, products = tables(spark, base_dir, "order_events", "products")
    return bought_together(orders, products)
