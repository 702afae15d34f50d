"""Seeded, repeatable synthetic rows, generated in parallel.

Every value is a hash of (seed, column name, row number), so a row does not depend on
which task makes it: the same parameters give the same rows for any partitioning, and
the job scales with ``spark.range``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


ROWS_PER_TASK = 5_000_000


def row_numbers(spark: SparkSession, n: int, partitions: int | None = None) -> DataFrame:
    """Row numbers 0..n-1, at most ``ROWS_PER_TASK`` per task unless ``partitions`` is given."""
    if partitions is None:
        partitions = max(spark.sparkContext.defaultParallelism, -(-n // ROWS_PER_TASK), 1)
    return spark.range(0, n, 1, partitions)


def uniform(seed: int, column: str, row: Column, modulus: int | Column) -> Column:
    """A repeatable draw in [0, modulus) for one column of one row."""
    h = F.xxhash64(F.lit(seed), F.lit(column), row)
    mod = modulus if isinstance(modulus, Column) else F.lit(modulus)
    return F.pmod(h, mod)


def pick(seed: int, column: str, row: Column, choices: list[str]) -> Column:
    """A repeatable choice from a fixed list of values."""
    arr = F.array(*[F.lit(c) for c in choices])
    return F.element_at(arr, (uniform(seed, column, row, len(choices)) + 1).cast("int"))


def generate_orders(spark: SparkSession, n: int, *, seed: int, product_count: int,
                    start_ms: int, span_ms: int, partitions: int | None = None) -> DataFrame:
    """``n`` order rows: ``order_uid`` 0..n-1, ``product_id`` in 1..product_count,
    ``price`` 0.00..10000.00 and ``order_time`` in [start_ms, start_ms + span_ms) as
    epoch milliseconds."""
    ids = row_numbers(spark, n, partitions)
    row = F.col("id")
    cents = uniform(seed, "price", row, 1_000_001)
    return ids.select(
        row.alias("order_uid"),
        (uniform(seed, "product_id", row, max(product_count, 1)) + 1).alias("product_id"),
        (cents.cast("decimal(32,2)") / F.lit(100)).cast("decimal(32,2)").alias("price"),
        F.timestamp_millis(F.lit(start_ms) + uniform(seed, "order_time", row, max(span_ms, 1)))
        .alias("order_time"))


# First octets of public IPv4 space: 1-223 without the /8 blocks that hold private,
# loopback, shared, link-local, documentation or benchmarking ranges (0, 10, 100, 127,
# 169, 172, 192, 198, 203); 224 and above are multicast and reserved.
_EXCLUDED_FIRST_OCTETS = {10, 100, 127, 169, 172, 192, 198, 203}
PUBLIC_FIRST_OCTETS = [o for o in range(1, 224) if o not in _EXCLUDED_FIRST_OCTETS]

# Request methods, protocols and status codes of generated log rows.
LOG_METHODS = ["GET", "POST", "PUT", "PATCH"]
LOG_PROTOCOLS = ["HTTP/1.1", "HTTP/2", "HTTP/1.0"]
LOG_STATUSES = ["200", "201", "204", "301", "400", "401", "403"]

DEFAULT_PATHS = ["/", "/index.html", "/api/v1/orders", "/static/app.js", "/login"]
DEFAULT_AGENTS = [
    "Mozilla/5.0 (X11; Linux x86_64) AppleWebKit/537.36 (KHTML, like Gecko) Chrome/120.0 Safari/537.36",
    "Mozilla/5.0 (Windows NT 10.0; Win64; x64; rv:121.0) Gecko/20100101 Firefox/121.0",
    "Mozilla/5.0 (Macintosh; Intel Mac OS X 14_2) AppleWebKit/605.1.15 (KHTML, like Gecko) Version/17.2 Safari/605.1.15",
    "curl/8.5.0",
]


def request_line(seed: int, row: Column, paths: list[str]) -> Column:
    return F.concat_ws(" ", pick(seed, "method", row, LOG_METHODS), pick(seed, "path", row, paths),
                       pick(seed, "protocol", row, LOG_PROTOCOLS))


def access_log_feed(spark: SparkSession, *, seed: int, start_us: int, rows_per_batch: int,
                    paths: list[str] | None = None) -> DataFrame:
    """A stream of access-log rows without end, numbered 0, 1, 2 and so on.

    Row i arises 100 ms times i after ``start_us`` (epoch microseconds); its ``log_time`` is 5 to
    15 s earlier, in whole ms. A row depends only on its number, the seed and the start, not on
    the batch that makes it.
    """
    rows = (spark.readStream.format("rate-micro-batch").option("rowsPerBatch", str(rows_per_batch))
            .option("numPartitions", str(max(spark.sparkContext.defaultParallelism, -(-rows_per_batch // ROWS_PER_TASK)))).load())
    row = F.col("value")
    behind = (uniform(seed, "log_time", row, 10_001) + 5000) * 1000
    return rows.select(
        row.alias("row_no"), F.timestamp_micros(F.lit(start_us) + row * 100_000 - behind).alias("log_time"),
        request_line(seed, row, paths or DEFAULT_PATHS).alias("request_line"),
        pick(seed, "status_code", row, LOG_STATUSES).alias("status_code"),
        (uniform(seed, "size", row, 9_999_900) + 100).cast("int").alias("size"))


def generate_access_logs(spark: SparkSession, n: int, *, seed: int, latest_us: int,
                         paths: list[str] | None = None, agents: list[str] | None = None,
                         partitions: int | None = None) -> DataFrame:
    """``n`` access-log rows from per-field rules: a public IPv4 client, '-' identity and
    user, an agent from ``agents``, a time 5 to 15 s before ``latest_us`` (epoch
    microseconds) in whole ms, a
    request line of method, path and protocol, a status code and a size."""
    paths = paths or DEFAULT_PATHS
    agents = agents or DEFAULT_AGENTS
    ids = row_numbers(spark, n, partitions)
    row = F.col("id")
    lo_ms = -(-(latest_us - 15_000_000) // 1000)
    hi_ms = (latest_us - 5_000_000) // 1000
    first = F.element_at(F.array(*[F.lit(o) for o in PUBLIC_FIRST_OCTETS]),
                         (uniform(seed, "ip0", row, len(PUBLIC_FIRST_OCTETS)) + 1).cast("int"))
    ip = F.concat_ws(".", first.cast("string"),
                     *[uniform(seed, f"ip{i}", row, 256).cast("string") for i in (1, 2, 3)])
    request = request_line(seed, row, paths)
    return ids.select(
        ip.alias("client_ip"),
        F.lit("-").alias("client_identity"),
        F.lit("-").alias("userid"),
        pick(seed, "user_agent", row, agents).alias("user_agent"),
        F.timestamp_millis(F.lit(lo_ms) + uniform(seed, "log_time", row, hi_ms - lo_ms + 1)).alias("log_time"),
        request.alias("request_line"),
        pick(seed, "status_code", row, LOG_STATUSES).alias("status_code"),
        (uniform(seed, "size", row, 9_999_900) + 100).cast("int").alias("size"))
