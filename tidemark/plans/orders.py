"""Reports over the order stream (``order_events``) and the product catalog (``products``).

Orders may be re-delivered (exact copies count again), user handles are compared as
stored (case and trailing blanks matter) and a NULL key is one group of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.durations import to_micros
from tidemark.functions.windows import micros
from tidemark.operators import joins, ordered
from tidemark.operators.hop import hop_aggregate, tumble_aggregate
from tidemark.operators.sessions import session_aggregate
from tidemark.plans.common import ORDER_COLUMNS, dec, tables, ts_lit, utc_instant

# ---------------------------------------------------------------- grouping

USER_TOTAL_AMOUNT_SQL = """
SELECT user_name, CAST(SUM(amount) AS BIGINT) AS total_amount
FROM order_events GROUP BY user_name
"""


def total_amount_per_user(orders: DataFrame) -> DataFrame:
    """Units ordered per exact user handle; NULL when all amounts are NULL."""
    return orders.groupBy("user_name").agg(F.sum("amount").alias("total_amount"))


def user_total_amount(spark: SparkSession, base_dir: str) -> DataFrame:
    (orders,) = tables(spark, base_dir, "order_events")
    return total_amount_per_user(orders)


CATEGORY_ROLLUP_SQL = """
SELECT p.category, o.product_id,
       CAST(GROUPING(p.category) + GROUPING(o.product_id) AS INTEGER) AS level,
       CAST(SUM(o.amount) AS BIGINT) AS units, COUNT(*) AS orders
FROM order_events o JOIN products p ON o.product_id = p.product_id
GROUP BY ROLLUP (p.category, o.product_id)
"""


def units_rollup(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Units and order rows per (category, product), per category and in total.

    Orders are first reduced to one row per product (combined map-side, so a hot product
    costs nothing extra), then joined to the catalog, and only that small result is
    expanded into the rollup's three levels.
    """
    per_product = (orders.where(F.col("product_id").isNotNull())
                   .groupBy("product_id")
                   .agg(F.sum("amount").alias("units"), F.count(F.lit(1)).alias("orders")))
    named = per_product.join(products.select("product_id", "category"), "product_id")
    rolled = named.rollup("category", "product_id").agg(
        F.sum("units").alias("units"), F.sum("orders").alias("orders"),
        (F.grouping("category") + F.grouping("product_id")).cast("int").alias("level"))
    return rolled.select("category", "product_id", "level", F.col("units").cast("long"),
                         F.col("orders").cast("long"))


def category_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    orders, products = tables(spark, base_dir, "order_events", "products")
    return units_rollup(orders, products)


ORDER_GROUPING_SETS_SQL = """
SELECT product_id, user_name, CAST(GROUPING(product_id, user_name) AS INTEGER) AS set_id,
       COUNT(*) AS orders, CAST(SUM(amount) AS BIGINT) AS units
FROM order_events GROUP BY GROUPING SETS ((product_id), (user_name), ())
"""


def product_user_grouping_sets(orders: DataFrame) -> DataFrame:
    """Order rows and units by product, by user and overall; ``set_id`` is 1, 2 and 3.

    Rows are combined to one per product and one per user before the only shuffle. Pairs of
    both are nearly as many as the orders, so aggregating those first would not pay.
    """
    sets = orders.groupingSets([["product_id"], ["user_name"], []], "product_id", "user_name").agg(
        F.grouping_id().cast("int").alias("set_id"),
        F.count(F.lit(1)).alias("orders"), F.sum("amount").cast("long").alias("units"))
    return sets.select("product_id", "user_name", "set_id", "orders", "units")


def order_grouping_sets(spark: SparkSession, base_dir: str) -> DataFrame:
    (orders,) = tables(spark, base_dir, "order_events")
    return product_user_grouping_sets(orders)


ORDER_REDELIVERY_DEDUP_SQL = "SELECT DISTINCT * FROM order_events"


def without_redeliveries(orders: DataFrame) -> DataFrame:
    """Each order once: a repeated order number is a re-delivered copy of the same row."""
    return orders.dropDuplicates(["order_uid"])


def order_redelivery_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """The order stream with re-delivered copies removed, for exact order counts."""
    (orders,) = tables(spark, base_dir, "order_events")
    return without_redeliveries(orders)


DISTINCT_USER_PRODUCTS_SQL = "SELECT DISTINCT user_name, product_id FROM order_events"


def distinct_user_products(spark: SparkSession, base_dir: str) -> DataFrame:
    (orders,) = tables(spark, base_dir, "order_events")
    return orders.select("user_name", "product_id").distinct()


TOP_PRODUCTS_SQL = """
SELECT o.product_id, p.product_name, CAST(COALESCE(SUM(o.amount), 0) AS BIGINT) AS units
FROM order_events o JOIN products p ON o.product_id = p.product_id
GROUP BY o.product_id, p.product_name
ORDER BY units DESC, o.product_id LIMIT 10
"""


def top_products_by_units(orders: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """The k catalog products with the most units, ties by product id, in that order."""
    per_product = (orders.where(F.col("product_id").isNotNull())
                   .groupBy("product_id").agg(F.coalesce(F.sum("amount"), F.lit(0)).alias("units")))
    named = per_product.join(products.select("product_id", "product_name"), "product_id")
    return (named.orderBy(F.desc("units"), F.asc("product_id")).limit(k)
            .select("product_id", "product_name", F.col("units").cast("long")))


def top_products(spark: SparkSession, base_dir: str) -> DataFrame:
    orders, products = tables(spark, base_dir, "order_events", "products")
    return top_products_by_units(orders, products)


# ---------------------------------------------------------------- filters

ORDERS_ON_DAY_SQL = """
SELECT order_uid, order_time, DATE '2025-03-15' AS day FROM order_events
WHERE CAST(order_time AS DATE) = DATE '2025-03-15'
"""


def orders_placed_on(orders: DataFrame, day: str = "2025-03-15") -> DataFrame:
    """Orders whose UTC calendar date is ``day`` ('yyyy-MM-dd').

    Written as a half-open time range, so the test reaches the Parquet reader.
    """
    start = utc_instant(day)
    lo = ts_lit(day)
    hi = F.lit(start) + F.expr("INTERVAL 1 DAY")
    return (orders.where((F.col("order_time") >= lo) & (F.col("order_time") < hi))
            .select("order_uid", "order_time", F.to_date(F.lit(day)).alias("day")))


def orders_on_day(spark: SparkSession, base_dir: str) -> DataFrame:
    (orders,) = tables(spark, base_dir, "order_events")
    return orders_placed_on(orders)


ORDER_AGE_DAYS_SQL = """
SELECT order_uid, CAST(current_date - CAST(order_time AS DATE) AS INTEGER) AS age_days
FROM order_events
"""


def order_age_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days from each order's UTC date to today's UTC date (one date for the whole run)."""
    (orders,) = tables(spark, base_dir, "order_events")
    return orders.select("order_uid",
                         F.datediff(F.current_date(), F.to_date("order_time")).alias("age_days"))


BULK_ORDERS_SQL = "SELECT * FROM order_events WHERE amount >= 20"


def bulk_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    (orders,) = tables(spark, base_dir, "order_events")
    return orders.where(F.col("amount") >= 20)


SUSPECT_ORDERS_SQL = """
SELECT * FROM order_events
WHERE (amount >= 20 OR price < 1.00) AND NOT (product_id = 4100000)
"""


def large_or_cheap_not_hot(orders: DataFrame, hot_product: int = 4100000) -> DataFrame:
    """Orders that are large or cheap and not for ``hot_product``, in three-valued logic:
    a row is kept only where the whole condition is TRUE."""
    cond = (((F.col("amount") >= 20) | (F.col("price") < dec("1.00")))
            & ~(F.col("product_id") == F.lit(hot_product)))
    return orders.where(cond)


def suspect_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    (orders,) = tables(spark, base_dir, "order_events")
    return large_or_cheap_not_hot(orders)


INCOMPLETE_ORDERS_SQL = """
SELECT order_uid, user_name IS NULL AS no_user, product_id IS NULL AS no_product,
       amount IS NULL AS no_amount, price IS NULL AS no_price
FROM order_events
WHERE user_name IS NULL OR product_id IS NULL OR amount IS NULL OR price IS NULL
"""


def incomplete_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    (orders,) = tables(spark, base_dir, "order_events")
    flags = {"no_user": "user_name", "no_product": "product_id", "no_amount": "amount",
             "no_price": "price"}
    missing = None
    for c in flags.values():
        missing = F.col(c).isNull() if missing is None else missing | F.col(c).isNull()
    return orders.where(missing).select(
        "order_uid", *[F.col(c).isNull().alias(n) for n, c in flags.items()])


NOT_CHEAP_ORDERS_SQL = "SELECT order_uid, price FROM order_events WHERE (price < 10.00) IS FALSE"


def not_cheap_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows where ``price < 10.00 IS FALSE``: an unknown price is not FALSE."""
    (orders,) = tables(spark, base_dir, "order_events")
    cheap = F.col("price") < dec("10.00")
    return orders.where(cheap.eqNullSafe(F.lit(False))).select("order_uid", "price")


# ---------------------------------------------------------------- scalar functions

ORDER_VALUE_SQL = """
SELECT o.order_uid, CAST(o.amount * o.price AS DECIMAL(38,2)) AS line_value,
       CAST(p.list_price - o.price AS DECIMAL(33,2)) AS markdown,
       CASE WHEN o.amount = 0 THEN NULL ELSE CAST(o.price AS DOUBLE) / o.amount END AS per_unit_share
FROM order_events o LEFT JOIN products p ON o.product_id = p.product_id
"""


def order_value(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact line value and markdown in decimals; the unit share as a double."""
    orders, products = tables(spark, base_dir, "order_events", "products")
    joined = orders.join(products.select("product_id", "list_price"), "product_id", "left")
    return joined.select(
        "order_uid",
        (F.col("amount") * F.col("price")).alias("line_value"),
        (F.col("list_price") - F.col("price")).alias("markdown"),
        F.try_divide(F.col("price").cast("double"), F.col("amount")).alias("per_unit_share"))


ORDER_DELAY_ABS_SQL = """
SELECT order_uid,
       ABS(CAST(TRUNC((epoch_us(ingest_time) - epoch_us(order_time)) / 1000) AS BIGINT)) AS delay_ms
FROM order_events
"""


def order_delay_abs(spark: SparkSession, base_dir: str) -> DataFrame:
    """|ingest_time - order_time| in whole milliseconds, truncated before the absolute value."""
    (orders,) = tables(spark, base_dir, "order_events")
    # Truncating toward zero and then taking |x| equals integer division of |x|.
    delay = F.expr("abs(unix_micros(ingest_time) - unix_micros(order_time)) div 1000")
    return orders.select("order_uid", delay.cast("long").alias("delay_ms"))


USER_NAME_CASE_SQL = """
SELECT DISTINCT user_name, UPPER(user_name) AS upper_name, LOWER(user_name) AS lower_name
FROM order_events WHERE user_name IS NOT NULL
"""


def user_name_case(spark: SparkSession, base_dir: str) -> DataFrame:
    """Full Unicode upper- and lower-case forms of each distinct handle."""
    (orders,) = tables(spark, base_dir, "order_events")
    names = orders.where(F.col("user_name").isNotNull()).select("user_name").distinct()
    return names.select("user_name", F.upper("user_name").alias("upper_name"),
                        F.lower("user_name").alias("lower_name"))


# ---------------------------------------------------------------- analytic frames

_USER_ORDER = ["order_time", "order_uid", "ingest_time"]

USER_LAST5_AMOUNT_SQL = """
SELECT order_uid, user_name, order_time, amount,
       CAST(SUM(amount) OVER (PARTITION BY user_name ORDER BY order_time, order_uid, ingest_time
                              ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS BIGINT) AS last5_amount
FROM order_events
"""


def last_five_amount(orders: DataFrame) -> DataFrame:
    """Units of each order and the user's four preceding orders (a five-row frame)."""
    out = ordered.rows_frame_sums(
        orders.select("order_uid", "user_name", "order_time", "ingest_time", "amount"),
        keys=["user_name"], order=_USER_ORDER, time_col="order_time", value="amount",
        preceding=4, out="last5_amount")
    return out.select("order_uid", "user_name", "order_time", "amount",
                      F.col("last5_amount").cast("long"))


def user_last5_amount(spark: SparkSession, base_dir: str) -> DataFrame:
    (orders,) = tables(spark, base_dir, "order_events")
    return last_five_amount(orders)


AMOUNT_BAND_NEIGHBOURS_SQL = """
SELECT order_uid, product_id, amount,
       COUNT(*) OVER w AS near_orders, CAST(SUM(amount) OVER w AS BIGINT) AS near_units
FROM order_events WHERE amount IS NOT NULL
WINDOW w AS (PARTITION BY product_id ORDER BY amount RANGE BETWEEN 2 PRECEDING AND CURRENT ROW)
"""


def amount_band_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per order, the orders of its product with an amount in [amount - 2, amount]."""
    (orders,) = tables(spark, base_dir, "order_events")
    out = ordered.value_range_sums(orders.select("order_uid", "product_id", "amount"),
                                   keys=["product_id"], value="amount", below=2,
                                   rows_out="near_orders", sum_out="near_units")
    return out.select("order_uid", "product_id", "amount", "near_orders", "near_units")


USER_TRAILING_DAY_SQL = """
SELECT order_uid, user_name, order_time, COUNT(*) OVER w AS day_orders,
       CAST(SUM(amount) OVER w AS BIGINT) AS day_units
FROM order_events
WINDOW w AS (PARTITION BY user_name ORDER BY order_time
             RANGE BETWEEN INTERVAL 1 DAY PRECEDING AND CURRENT ROW)
"""


def user_trailing_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per order, the user's orders and units with order_time in [t - 1 day, t]."""
    (orders,) = tables(spark, base_dir, "order_events")
    out = ordered.trailing_time_sums(orders.select("order_uid", "user_name", "order_time", "amount"),
                                     keys=["user_name"], time_col="order_time", width="1 day",
                                     values=["amount"], rows_out="day_orders")
    return out.select("order_uid", "user_name", "order_time", "day_orders",
                      F.col("trailing_amount").cast("long").alias("day_units"))


USER_RUNNING_TOTALS_SQL = """
SELECT order_uid, user_name, order_time, COUNT(*) OVER w AS running_orders,
       CAST(SUM(amount) OVER w AS BIGINT) AS running_units
FROM order_events
WINDOW w AS (PARTITION BY user_name ORDER BY order_time, order_uid, ingest_time
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


def user_running_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running order count and units per user, both over one frame definition."""
    (orders,) = tables(spark, base_dir, "order_events")
    out = ordered.running_totals(
        orders.select("order_uid", "user_name", "order_time", "ingest_time", "amount"),
        keys=["user_name"], order=_USER_ORDER, time_col="order_time", values=["amount"])
    return out.select("order_uid", "user_name", "order_time",
                      F.col("running_rows").alias("running_orders"),
                      F.col("running_amount").cast("long").alias("running_units"))


# ---------------------------------------------------------------- sorting and limits

ORDERS_SORTED_SQL = """
SELECT * FROM order_events
ORDER BY user_name ASC NULLS FIRST, order_time DESC, order_uid ASC, ingest_time ASC
"""


def orders_sorted(spark: SparkSession, base_dir: str) -> DataFrame:
    """All orders by user (code-point order, NULL first), newest first within a user."""
    (orders,) = tables(spark, base_dir, "order_events")
    return orders.orderBy(F.asc_nulls_first("user_name"), F.desc("order_time"),
                          F.asc("order_uid"), F.asc("ingest_time"))


LATEST_ORDERS_SQL = """
SELECT * FROM order_events ORDER BY ingest_time DESC, order_uid DESC LIMIT 100
"""


def latest_arrivals(orders: DataFrame, n: int | None = 100) -> DataFrame:
    """The n most recently arrived rows; ``n=None`` (LIMIT ALL) keeps every row."""
    ranked = orders.orderBy(F.desc("ingest_time"), F.desc("order_uid"))
    return ranked if n is None else ranked.limit(n)


def latest_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    (orders,) = tables(spark, base_dir, "order_events")
    return latest_arrivals(orders)


ORDERS_PAGE_SQL = """
SELECT * FROM order_events ORDER BY order_time, order_uid, ingest_time LIMIT 50 OFFSET 1000
"""


def page_of_orders(orders: DataFrame, m: int = 1000, n: int = 50) -> DataFrame:
    """Rows m + 1 to m + n in event-time order (OFFSET m ROWS FETCH FIRST n ROWS ONLY)."""
    return orders.orderBy("order_time", "order_uid", "ingest_time").offset(m).limit(n)


def orders_page(spark: SparkSession, base_dir: str) -> DataFrame:
    (orders,) = tables(spark, base_dir, "order_events")
    return page_of_orders(orders)


# ---------------------------------------------------------------- set operations

_HALF = "2025-03-16 00:00:00"


def _halves(orders: DataFrame) -> tuple[DataFrame, DataFrame]:
    cut = ts_lit(_HALF)
    first = orders.where(F.col("order_time") < cut).select("product_id")
    second = orders.where(F.col("order_time") >= cut).select("product_id")
    return first, second


_HALVES_CTE = """
WITH a AS (SELECT product_id FROM order_events WHERE order_time < TIMESTAMPTZ '2025-03-16 00:00:00+00'),
     b AS (SELECT product_id FROM order_events WHERE order_time >= TIMESTAMPTZ '2025-03-16 00:00:00+00')
"""
PRODUCTS_BOTH_HALVES_ALL_SQL = _HALVES_CTE + "SELECT * FROM a UNION ALL SELECT * FROM b"
PRODUCTS_EITHER_HALF_SQL = _HALVES_CTE + "SELECT * FROM a UNION SELECT * FROM b"
PRODUCTS_BOTH_HALVES_SQL = _HALVES_CTE + "SELECT * FROM a INTERSECT SELECT * FROM b"
PRODUCTS_FIRST_HALF_ONLY_SQL = _HALVES_CTE + "SELECT * FROM a EXCEPT SELECT * FROM b"


def products_both_halves_all(spark: SparkSession, base_dir: str) -> DataFrame:
    (orders,) = tables(spark, base_dir, "order_events")
    a, b = _halves(orders)
    return a.union(b)


def products_either_half(spark: SparkSession, base_dir: str) -> DataFrame:
    (orders,) = tables(spark, base_dir, "order_events")
    a, b = _halves(orders)
    return a.union(b).distinct()


def products_both_halves(spark: SparkSession, base_dir: str) -> DataFrame:
    (orders,) = tables(spark, base_dir, "order_events")
    a, b = _halves(orders)
    return a.intersect(b)


def products_first_half_only(spark: SparkSession, base_dir: str) -> DataFrame:
    (orders,) = tables(spark, base_dir, "order_events")
    a, b = _halves(orders)
    return a.subtract(b)


# ---------------------------------------------------------------- joins

_PRODUCT_SIDE = ["product_name", "category", "list_price"]

ORDER_PRODUCT_JOIN_SQL = """
SELECT o.*, p.product_name, p.category, p.list_price
FROM order_events o JOIN products p ON o.product_id = p.product_id
"""


def order_product_join(spark: SparkSession, base_dir: str) -> DataFrame:
    orders, products = tables(spark, base_dir, "order_events", "products")
    joined = orders.join(products, orders["product_id"] == products["product_id"], "inner")
    return joined.select(*[orders[c] for c in ORDER_COLUMNS], *[products[c] for c in _PRODUCT_SIDE])


ORDER_PRODUCT_LEFT_JOIN_SQL = """
SELECT o.*, p.product_name, p.category, p.list_price
FROM order_events o LEFT JOIN products p ON o.product_id = p.product_id
"""


def order_product_left_join(spark: SparkSession, base_dir: str) -> DataFrame:
    orders, products = tables(spark, base_dir, "order_events", "products")
    joined = orders.join(products, orders["product_id"] == products["product_id"], "left")
    return joined.select(*[orders[c] for c in ORDER_COLUMNS], *[products[c] for c in _PRODUCT_SIDE])


ORDER_PRODUCT_RIGHT_JOIN_SQL = """
SELECT o.order_uid, o.user_name, o.amount, o.price, o.order_time, p.product_id,
       p.product_name, p.category, p.list_price
FROM order_events o RIGHT JOIN products p ON o.product_id = p.product_id
"""


def order_product_right_join(spark: SparkSession, base_dir: str) -> DataFrame:
    orders, products = tables(spark, base_dir, "order_events", "products")
    facts = orders.select("order_uid", "user_name", "amount", "price", "order_time",
                          F.col("product_id").alias("order_product_id"))
    joined = joins.right_join(facts, products, "order_product_id", "product_id")
    return joined.select("order_uid", "user_name", "amount", "price", "order_time",
                         "product_id", *_PRODUCT_SIDE)


ORDER_PRODUCT_FULL_JOIN_SQL = """
SELECT o.order_uid, o.product_id AS order_product_id, o.amount, o.order_time,
       p.product_id AS catalog_product_id, p.product_name, p.list_price
FROM order_events o FULL OUTER JOIN products p ON o.product_id = p.product_id
"""


def order_product_full_join(spark: SparkSession, base_dir: str) -> DataFrame:
    orders, products = tables(spark, base_dir, "order_events", "products")
    facts = orders.select("order_uid", F.col("product_id").alias("order_product_id"), "amount",
                          "order_time")
    dims = products.select(F.col("product_id").alias("catalog_product_id"), "product_name",
                           "list_price")
    joined = joins.full_join(facts, dims, "order_product_id", "catalog_product_id")
    return joined.select("order_uid", "order_product_id", "amount", "order_time",
                         "catalog_product_id", "product_name", "list_price")


ORDER_PRODUCTS_USING_SQL = """
SELECT product_id, order_uid, user_name, amount, price, order_time, ingest_time,
       product_name, category, list_price
FROM order_events LEFT JOIN products USING (product_id)
"""


def order_products_using(spark: SparkSession, base_dir: str) -> DataFrame:
    orders, products = tables(spark, base_dir, "order_events", "products")
    return orders.join(products, ["product_id"], "left")


ORDER_PRODUCTS_NATURAL_SQL = """
SELECT product_id, order_uid, user_name, amount, price, order_time, ingest_time,
       product_name, category, list_price
FROM order_events NATURAL FULL OUTER JOIN products
"""


def order_products_natural(spark: SparkSession, base_dir: str) -> DataFrame:
    """Full join on every shared column name (here only ``product_id``), named once."""
    orders, products = tables(spark, base_dir, "order_events", "products")
    shared = [c for c in orders.columns if c in products.columns]
    facts = orders.select(*[F.col(c).alias(f"__o_{c}") if c in shared else F.col(c)
                            for c in orders.columns])
    dims = products.select(*[F.col(c).alias(f"__p_{c}") if c in shared else F.col(c)
                             for c in products.columns])
    (key,) = shared
    joined = joins.full_join(facts, dims, f"__o_{key}", f"__p_{key}")
    merged = F.coalesce(F.col(f"__o_{key}"), F.col(f"__p_{key}")).alias(key)
    rest = [c for c in orders.columns if c not in shared] + [c for c in products.columns if c not in shared]
    return joined.select(merged, *rest)


ORDERS_IN_CATEGORY_SQL = """
SELECT * FROM order_events
WHERE product_id IN (SELECT product_id FROM products WHERE category = 'books')
"""


def orders_in_category_of(orders: DataFrame, products: DataFrame, category: str = "books") -> DataFrame:
    """Orders whose product is in ``category`` (exact text): a semi join, one row per order."""
    wanted = products.where(F.col("category") == F.lit(category)).select("product_id")
    return orders.join(wanted, "product_id", "left_semi").select(*ORDER_COLUMNS)


def orders_in_category(spark: SparkSession, base_dir: str) -> DataFrame:
    orders, products = tables(spark, base_dir, "order_events", "products")
    return orders_in_category_of(orders, products)


ORPHAN_ORDERS_SQL = """
SELECT * FROM order_events WHERE product_id NOT IN (SELECT product_id FROM products)
"""


def orphan_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    orders, products = tables(spark, base_dir, "order_events", "products")
    ids = products.select(F.col("product_id").alias("catalog_id"))
    return joins.not_in(orders, "product_id", ids, "catalog_id").select(*ORDER_COLUMNS)


OVERPRICED_ORDERS_SQL = """
SELECT o.order_uid, o.product_id, o.price, p.list_price, o.price - p.list_price AS excess
FROM order_events o JOIN products p ON o.product_id = p.product_id AND o.price > p.list_price
"""


def overpriced_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """A join on a general condition; its equality part lets Spark hash or broadcast."""
    orders, products = tables(spark, base_dir, "order_events", "products")
    cond = (orders["product_id"] == products["product_id"]) & (orders["price"] > products["list_price"])
    joined = orders.join(products, cond, "inner")
    return joined.select(orders["order_uid"], orders["product_id"], orders["price"],
                         products["list_price"],
                         (orders["price"] - products["list_price"]).alias("excess"))


CATEGORY_HOUR_GRID_SQL = """
WITH cats AS (SELECT DISTINCT category FROM products),
     hours AS (SELECT CAST(range AS INTEGER) AS hour_of_day FROM range(24)),
     cells AS (SELECT p.category, CAST(EXTRACT(hour FROM o.order_time) AS INTEGER) AS hour_of_day,
                      COUNT(*) AS orders, SUM(o.amount) AS units
               FROM order_events o JOIN products p ON o.product_id = p.product_id
               GROUP BY 1, 2)
SELECT c.category, h.hour_of_day, COALESCE(x.orders, 0) AS orders,
       CAST(COALESCE(x.units, 0) AS BIGINT) AS units
FROM cats c CROSS JOIN hours h
LEFT JOIN cells x ON x.category IS NOT DISTINCT FROM c.category AND x.hour_of_day = h.hour_of_day
"""


def category_hour_grid_of(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Orders and units per category and UTC hour of day, every cell of the grid present.

    The grid is the cartesian product of the distinct categories with the 24 hours; the
    hours are generated per category, so no join pairs up large inputs. Orders are
    reduced to (product, hour) cells before they meet the catalog.
    """
    hour = (F.pmod(micros("order_time"), F.lit(86_400_000_000)) / F.lit(3_600_000_000)).cast("int")
    cells = (orders.where(F.col("product_id").isNotNull())
             .groupBy("product_id", hour.alias("hour_of_day"))
             .agg(F.count(F.lit(1)).alias("orders"), F.sum("amount").alias("units"))
             .join(products.select("product_id", "category"), "product_id")
             .groupBy("category", "hour_of_day")
             .agg(F.sum("orders").alias("orders"), F.sum("units").alias("units")))
    grid = (products.select("category").distinct()
            .withColumn("hour_of_day", F.explode(F.sequence(F.lit(0), F.lit(23)))))
    joined = grid.alias("g").join(
        cells.alias("c"),
        ordered.null_safe_on("g", "c", ["category"]) & (F.col("g.hour_of_day") == F.col("c.hour_of_day")),
        "left")
    return joined.select(F.col("g.category").alias("category"),
                         F.col("g.hour_of_day").alias("hour_of_day"),
                         F.coalesce(F.col("c.orders"), F.lit(0)).cast("long").alias("orders"),
                         F.coalesce(F.col("c.units"), F.lit(0)).cast("long").alias("units"))


def category_hour_grid(spark: SparkSession, base_dir: str) -> DataFrame:
    orders, products = tables(spark, base_dir, "order_events", "products")
    return category_hour_grid_of(orders, products)


# ---------------------------------------------------------------- group windows

USER_DAILY_TUMBLE_SQL = """
SELECT user_name, date_trunc('day', order_time) AS window_start,
       date_trunc('day', order_time) + INTERVAL 1 DAY AS window_end,
       CAST(SUM(amount) AS BIGINT) AS total_amount
FROM order_events GROUP BY 1, 2, 3
"""


def daily_user_amount(orders: DataFrame) -> DataFrame:
    """Each user's units per UTC day, in one-day tumbling windows on order_time."""
    out = tumble_aggregate(orders, "order_time", size="1 day", keys=["user_name"],
                           aggs={"total_amount": ("sum", "amount")})
    return out.select("user_name", "window_start", "window_end",
                      F.col("total_amount").cast("long"))


def user_daily_tumble(spark: SparkSession, base_dir: str) -> DataFrame:
    (orders,) = tables(spark, base_dir, "order_events")
    return daily_user_amount(orders)


PRODUCT_DAY_HOP_SQL = """
WITH hop AS (
  SELECT product_id, amount,
         date_trunc('hour', order_time) - i * INTERVAL 1 HOUR AS hop_start
  FROM order_events, range(24) r(i))
SELECT product_id, hop_start, hop_start + INTERVAL 1 DAY AS hop_end, COUNT(*) AS num,
       CAST(SUM(amount) AS BIGINT) AS total_amount
FROM hop GROUP BY product_id, hop_start
"""


def product_units_last_day(orders: DataFrame) -> DataFrame:
    """Per product, order rows and units in one-day windows that start every whole hour."""
    out = hop_aggregate(orders, "order_time", slide="1 hour", size="1 day", keys=["product_id"],
                        aggs={"num": ("rows", None), "total_amount": ("sum", "amount")},
                        start_name="hop_start", end_name="hop_end")
    return out.select("product_id", "hop_start", "hop_end", F.col("num").cast("long"),
                      F.col("total_amount").cast("long"))


def product_day_hop(spark: SparkSession, base_dir: str) -> DataFrame:
    (orders,) = tables(spark, base_dir, "order_events")
    return product_units_last_day(orders)


USER_SESSION_12H_SQL = """
WITH g AS (
  SELECT user_name, order_time, amount,
         CASE WHEN LAG(order_time) OVER (PARTITION BY user_name ORDER BY order_time) IS NULL
                OR order_time - LAG(order_time) OVER (PARTITION BY user_name ORDER BY order_time)
                   > INTERVAL 12 HOUR THEN 1 ELSE 0 END AS new_session
  FROM order_events),
s AS (SELECT *, SUM(new_session) OVER (PARTITION BY user_name ORDER BY order_time, new_session DESC
                                       ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT user_name, MIN(order_time) AS session_start, MAX(order_time) + INTERVAL 12 HOUR AS session_end,
       MAX(order_time) + INTERVAL 12 HOUR - INTERVAL 1 MICROSECOND AS session_rowtime,
       COUNT(*) AS num, CAST(SUM(amount) AS BIGINT) AS total_amount
FROM s GROUP BY user_name, sid
"""


def user_sessions(orders: DataFrame, gap: str = "12 hours") -> DataFrame:
    """Per user, bursts of orders at most ``gap`` apart, with their rowtime (end - 1 µs)."""
    out = session_aggregate(orders, "order_time", gap=gap, keys=["user_name"],
                            aggs={"num": ("rows", None), "total_amount": ("sum", "amount")})
    return out.select("user_name", "session_start", "session_end",
                      (F.col("session_end") - F.expr("INTERVAL 1 MICROSECOND")).alias("session_rowtime"),
                      F.col("num").cast("long"), F.col("total_amount").cast("long"))


def user_session_12h(spark: SparkSession, base_dir: str) -> DataFrame:
    (orders,) = tables(spark, base_dir, "order_events")
    return user_sessions(orders)


def sessions_per_day_of(orders: DataFrame) -> DataFrame:
    """12-hour user sessions counted per UTC day of their rowtime (windowed a second time)."""
    sessions = user_sessions(orders)
    out = tumble_aggregate(sessions, "session_rowtime", size="1 day", keys=[],
                           aggs={"sessions": ("rows", None), "orders": ("sum", "num")},
                           start_name="day_start", end_name="day_end")
    return out.select("day_start", "day_end", F.col("sessions").cast("long"),
                      F.col("orders").cast("long"))


SESSIONS_PER_DAY_SQL = (
    "WITH sess AS (" + USER_SESSION_12H_SQL + ")\n"
    "SELECT date_trunc('day', session_rowtime) AS day_start,\n"
    "       date_trunc('day', session_rowtime) + INTERVAL 1 DAY AS day_end,\n"
    "       COUNT(*) AS sessions, CAST(SUM(num) AS BIGINT) AS orders FROM sess GROUP BY 1, 2")


def sessions_per_day(spark: SparkSession, base_dir: str) -> DataFrame:
    (orders,) = tables(spark, base_dir, "order_events")
    return sessions_per_day_of(orders)


LATE_ORDER_AUDIT_SQL = """
WITH t AS (SELECT ingest_time, MAX(order_time) AS m FROM order_events GROUP BY ingest_time),
w AS (SELECT ingest_time,
             MAX(m) OVER (ORDER BY ingest_time ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
               - INTERVAL 1 SECOND AS watermark FROM t)
SELECT o.order_uid, o.order_time, o.ingest_time, w.watermark,
       CAST(FLOOR((epoch_us(w.watermark) - epoch_us(o.order_time)) / 1000) AS BIGINT) AS lateness_ms
FROM order_events o JOIN w ON o.ingest_time = w.ingest_time
WHERE o.order_time < w.watermark
"""


def late_arrivals(orders: DataFrame, delay: str = "1 second") -> DataFrame:
    """Rows whose event time is below the watermark when they arrive.

    The watermark of a row is the highest order_time among rows with a strictly smaller
    ingest_time, minus ``delay``: what a streaming job reading in arrival order would hold
    back, record by record. Computed per distinct arrival time with a chunked running
    maximum, then joined back to the rows.
    """
    delay_us = to_micros(delay)
    marks = ordered.prefix_max_before(orders, order_col="ingest_time", value_col="order_time",
                                      out="__prior")
    joined = orders.select("order_uid", "order_time", "ingest_time").join(marks, "ingest_time")
    wm = F.timestamp_micros(micros("__prior") - F.lit(delay_us))
    late = joined.withColumn("watermark", wm).where(F.col("order_time") < F.col("watermark"))
    lateness = F.floor((micros("watermark") - micros("order_time")) / F.lit(1000)).cast("long")
    return late.select("order_uid", "order_time", "ingest_time", "watermark",
                       lateness.alias("lateness_ms"))


def late_order_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    (orders,) = tables(spark, base_dir, "order_events")
    return late_arrivals(orders)


# ---------------------------------------------------------------- inline rows

PRICE_BAND_COUNTS_SQL = """
WITH bands(band, low, high) AS (VALUES ('cheap', 0.00, 10.00), ('mid', 10.00, 100.00),
                                       ('dear', 100.00, 1000.00), ('luxury', 1000.00, NULL))
SELECT b.band, COUNT(*) AS orders, CAST(SUM(o.amount) AS BIGINT) AS units
FROM order_events o JOIN bands b ON o.price >= b.low AND (b.high IS NULL OR o.price < b.high)
GROUP BY b.band
"""

# Price bands as inline rows (band, low, high); a NULL high is open-ended.
PRICE_BANDS_VALUES = """
SELECT band, CAST(low AS DECIMAL(32,2)) AS low, CAST(high AS DECIMAL(32,2)) AS high
FROM VALUES ('cheap', 0.00, 10.00), ('mid', 10.00, 100.00), ('dear', 100.00, 1000.00),
            ('luxury', 1000.00, NULL) AS bands(band, low, high)
"""


def price_band_counts_of(spark: SparkSession, orders: DataFrame) -> DataFrame:
    """Orders and units per price band. Orders are first reduced to one row per distinct
    price; the four band rows are broadcast (a fixed, known size) for the range test."""
    bands = spark.sql(PRICE_BANDS_VALUES)
    per_price = (orders.where(F.col("price").isNotNull()).groupBy("price")
                 .agg(F.count(F.lit(1)).alias("orders"), F.sum("amount").alias("units")))
    cond = (per_price["price"] >= bands["low"]) & (bands["high"].isNull() | (per_price["price"] < bands["high"]))
    joined = per_price.join(F.broadcast(bands), cond, "inner")
    return joined.groupBy("band").agg(F.sum("orders").cast("long").alias("orders"),
                                      F.sum("units").cast("long").alias("units"))


def price_band_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    (orders,) = tables(spark, base_dir, "order_events")
    return price_band_counts_of(spark, orders)
