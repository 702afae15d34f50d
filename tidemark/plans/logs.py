"""Reports over the web access log (``server_logs``).

Rows are taken as stored: repeated rows count again, text is compared exactly and a
dirty status code (' 403', '404\\n', '4O4', NULL) is its own value unless a report
says it classifies codes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.patterns import status_in_class, valid_status
from tidemark.operators.hop import tumble_aggregate
from tidemark.operators.sessions import session_aggregate
from tidemark.plans.common import tables, ts_lit

# ---------------------------------------------------------------- grouping

IP_REQUEST_COUNTS_SQL = """
SELECT client_ip, COUNT(*) AS requests, COUNT(user_agent) AS with_agent, COUNT(size) AS with_size
FROM server_logs GROUP BY client_ip
"""


def ip_request_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per address: all rows, rows with a user agent and rows with a size (non-NULL counts)."""
    (logs,) = tables(spark, base_dir, "server_logs")
    return logs.groupBy("client_ip").agg(F.count(F.lit(1)).alias("requests"),
                                         F.count("user_agent").alias("with_agent"),
                                         F.count("size").alias("with_size"))


LOG_TOTALS_SQL = """
SELECT COUNT(*) AS requests, CAST(SUM(size) AS BIGINT) AS bytes, COUNT(*) - COUNT(size) AS null_sizes,
       COUNT(DISTINCT client_ip) AS distinct_clients, MIN(log_time) AS first_time,
       MAX(log_time) AS last_time
FROM server_logs
"""


def log_totals_of(logs: DataFrame) -> DataFrame:
    """One row for the whole log; on empty input the counts are 0 and the rest NULL."""
    return logs.agg(
        F.count(F.lit(1)).alias("requests"),
        F.sum("size").cast("long").alias("bytes"),
        (F.count(F.lit(1)) - F.count("size")).alias("null_sizes"),
        F.countDistinct("client_ip").alias("distinct_clients"),
        F.min("log_time").alias("first_time"),
        F.max("log_time").alias("last_time"))


def log_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    (logs,) = tables(spark, base_dir, "server_logs")
    return log_totals_of(logs)


STATUS_BY_DAY_SQL = """
SELECT status_code, CAST(log_time AS DATE) AS day, COUNT(*) AS requests,
       CAST(SUM(size) AS BIGINT) AS bytes
FROM server_logs GROUP BY 1, 2
"""


def status_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests and bytes per stored status code and UTC day: grouping by two expressions."""
    (logs,) = tables(spark, base_dir, "server_logs")
    return logs.groupBy("status_code", F.to_date("log_time").alias("day")).agg(
        F.count(F.lit(1)).alias("requests"), F.sum("size").cast("long").alias("bytes"))


DENIED_CLIENTS_SQL = """
SELECT client_ip, COUNT(*) FILTER (WHERE status_code IN ('401', '403')) AS denied,
       COUNT(*) AS requests
FROM server_logs GROUP BY client_ip
HAVING COUNT(*) FILTER (WHERE status_code IN ('401', '403')) >= 20
"""


def denied_clients_of(logs: DataFrame, threshold: int = 20) -> DataFrame:
    """Addresses with at least ``threshold`` requests answered 401 or 403 (a HAVING filter)."""
    denied = F.col("status_code").isin("401", "403")
    grouped = logs.groupBy("client_ip").agg(F.count_if(denied).alias("denied"),
                                            F.count(F.lit(1)).alias("requests"))
    return grouped.where(F.col("denied") >= threshold)


def denied_clients(spark: SparkSession, base_dir: str) -> DataFrame:
    (logs,) = tables(spark, base_dir, "server_logs")
    return denied_clients_of(logs)


STATUS_ANON_CUBE_SQL = """
SELECT status_code, userid = '-' AS anonymous,
       CAST(GROUPING(status_code) AS INTEGER) AS g_status,
       CAST(GROUPING(userid = '-') AS INTEGER) AS g_anon,
       COUNT(*) AS requests, CAST(SUM(size) AS BIGINT) AS bytes
FROM server_logs GROUP BY CUBE (status_code, userid = '-')
"""


def status_anon_cube_of(logs: DataFrame) -> DataFrame:
    """Requests and bytes for every subset of (status code, anonymous user).

    The finest grouping is aggregated first; the cube's four-fold expansion then works
    on those partial results.
    """
    anonymous = F.coalesce(F.col("userid") == F.lit("-"), F.lit(False)).alias("anonymous")
    finest = logs.groupBy("status_code", anonymous).agg(
        F.count(F.lit(1)).alias("requests"), F.sum("size").alias("bytes"))
    cubed = finest.cube("status_code", "anonymous").agg(
        F.grouping("status_code").cast("int").alias("g_status"),
        F.grouping("anonymous").cast("int").alias("g_anon"),
        F.sum("requests").cast("long").alias("requests"),
        F.sum("bytes").cast("long").alias("bytes"))
    return cubed.select("status_code", "anonymous", "g_status", "g_anon", "requests", "bytes")


def status_anon_cube(spark: SparkSession, base_dir: str) -> DataFrame:
    (logs,) = tables(spark, base_dir, "server_logs")
    return status_anon_cube_of(logs)


TOP_CLIENT_IPS_SQL = """
SELECT client_ip, COUNT(*) AS requests FROM server_logs GROUP BY client_ip
ORDER BY requests DESC, client_ip LIMIT 10
"""


def top_addresses(logs: DataFrame, k: int = 10) -> DataFrame:
    """The k addresses with the most rows, ties by address; Spark keeps a k-row heap per
    task (take-ordered) instead of sorting every group."""
    counts = logs.groupBy("client_ip").agg(F.count(F.lit(1)).alias("requests"))
    return counts.orderBy(F.desc("requests"), F.asc("client_ip")).limit(k)


def top_client_ips(spark: SparkSession, base_dir: str) -> DataFrame:
    (logs,) = tables(spark, base_dir, "server_logs")
    return top_addresses(logs)


# ---------------------------------------------------------------- time functions

LOGS_BETWEEN_SQL = """
SELECT log_time, client_ip, status_code FROM server_logs
WHERE log_time >= TIMESTAMPTZ '2025-03-10 00:00:00+00' AND log_time < TIMESTAMPTZ '2025-03-10 12:00:00.500+00'
"""


def logs_in_range(logs: DataFrame, start: str = "2025-03-10 00:00:00",
                  end: str = "2025-03-10 12:00:00.500") -> DataFrame:
    """Rows with start <= log_time < end, both given as UTC timestamp text."""
    return (logs.where((F.col("log_time") >= ts_lit(start)) & (F.col("log_time") < ts_lit(end)))
            .select("log_time", "client_ip", "status_code"))


def logs_between(spark: SparkSession, base_dir: str) -> DataFrame:
    (logs,) = tables(spark, base_dir, "server_logs")
    return logs_in_range(logs)


REQUESTS_PER_HOUR_LABEL_SQL = """
SELECT strftime(log_time, '%Y-%m-%d %H:00') AS label, COUNT(*) AS requests
FROM server_logs GROUP BY 1
"""


def requests_per_hour_label(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests per UTC hour, labelled 'yyyy-MM-dd HH:00'; the label is formatted once per
    hour after counting, not once per row."""
    (logs,) = tables(spark, base_dir, "server_logs")
    hours = logs.groupBy(F.date_trunc("hour", "log_time").alias("hour")).agg(
        F.count(F.lit(1)).alias("requests"))
    return hours.select(F.date_format("hour", "yyyy-MM-dd HH:00").alias("label"), "requests")


# ---------------------------------------------------------------- projections and filters

LOG_PROJECTION_SQL = """
SELECT log_time, client_ip, CAST(size AS DOUBLE) / 1024 AS size_kb, userid = '-' AS anonymous
FROM server_logs
"""


def log_projection(spark: SparkSession, base_dir: str) -> DataFrame:
    (logs,) = tables(spark, base_dir, "server_logs")
    return logs.select("log_time", "client_ip",
                       (F.col("size").cast("double") / F.lit(1024.0)).alias("size_kb"),
                       F.coalesce(F.col("userid") == F.lit("-"), F.lit(False)).alias("anonymous"))


LINUX_AGENT_REQUESTS_SQL = """
SELECT user_agent, COUNT(*) AS requests FROM server_logs
WHERE user_agent LIKE '%Linux%' GROUP BY user_agent
"""


def agent_requests_like(logs: DataFrame, pattern: str = "%Linux%") -> DataFrame:
    """Rows per user agent matching a LIKE pattern (whole string, case-sensitive)."""
    return (logs.where(F.col("user_agent").like(pattern))
            .groupBy("user_agent").agg(F.count(F.lit(1)).alias("requests")))


def linux_agent_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    (logs,) = tables(spark, base_dir, "server_logs")
    return agent_requests_like(logs)


SERVER_ERROR_REQUESTS_SQL = """
SELECT log_time, client_ip, request_line, status_code FROM server_logs
WHERE status_code IN ('500', '502', '503')
"""


def server_error_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    (logs,) = tables(spark, base_dir, "server_logs")
    return (logs.where(F.col("status_code").isin("500", "502", "503"))
            .select("log_time", "client_ip", "request_line", "status_code"))


# ---------------------------------------------------------------- request records

def request_parts(request_line) -> dict:
    """Method, path, query and protocol of a request line, and whether it parsed.

    A line parses when it is exactly three non-empty parts separated by single spaces;
    the path is the second part up to its first '?', the query what follows (NULL
    without a '?'). Unparsed lines give NULL fields and ``well_formed`` FALSE.
    """
    parts = F.split(request_line, " ", -1)
    ok = ((F.size(parts) == 3) & (F.length(F.get(parts, 0)) > 0)
          & (F.length(F.get(parts, 1)) > 0) & (F.length(F.get(parts, 2)) > 0))
    ok = F.coalesce(ok, F.lit(False))
    target = F.get(parts, 1)
    mark = F.instr(target, "?")
    return {
        "method": F.when(ok, F.get(parts, 0)),
        "path": F.when(ok, F.substring_index(target, "?", 1)),
        "query": F.when(ok & (mark > 0), F.substr(target, mark + 1)),
        "protocol": F.when(ok, F.get(parts, 2)),
        "well_formed": ok,
    }


REQUEST_LINE_PARSE_SQL = """
WITH s AS (SELECT log_time, client_ip, string_split(request_line, ' ') AS p FROM server_logs),
w AS (SELECT *, COALESCE(len(p) = 3 AND p[1] <> '' AND p[2] <> '' AND p[3] <> '', FALSE) AS ok FROM s)
SELECT log_time, client_ip,
       CASE WHEN ok THEN p[1] END AS method,
       CASE WHEN ok THEN split_part(p[2], '?', 1) END AS path,
       CASE WHEN ok AND strpos(p[2], '?') > 0 THEN substr(p[2], strpos(p[2], '?') + 1) END AS query,
       CASE WHEN ok THEN p[3] END AS protocol,
       ok AS well_formed
FROM w
"""


def parse_requests(logs: DataFrame) -> DataFrame:
    """Each row mapped to a typed request record (column expressions, no Python per row)."""
    fields = request_parts(F.col("request_line"))
    return logs.select("log_time", "client_ip", *[c.alias(n) for n, c in fields.items()])


def request_line_parse(spark: SparkSession, base_dir: str) -> DataFrame:
    (logs,) = tables(spark, base_dir, "server_logs")
    return parse_requests(logs)


REQUEST_QUERY_PARAMS_SQL = """
WITH s AS (SELECT log_time, client_ip, string_split(request_line, ' ') AS p FROM server_logs),
q AS (SELECT log_time, client_ip, substr(p[2], strpos(p[2], '?') + 1) AS query FROM s
      WHERE len(p) = 3 AND p[1] <> '' AND p[2] <> '' AND p[3] <> '' AND strpos(p[2], '?') > 0),
pieces AS (SELECT log_time, client_ip, unnest(string_split(query, '&')) AS piece,
                  generate_subscripts(string_split(query, '&'), 1) AS param_no FROM q)
SELECT log_time, client_ip, CAST(param_no AS INTEGER) AS param_no,
       split_part(piece, '=', 1) AS name,
       CASE WHEN strpos(piece, '=') > 0 THEN substr(piece, strpos(piece, '=') + 1) END AS value
FROM pieces WHERE piece <> ''
"""


def query_parameters(logs: DataFrame) -> DataFrame:
    """Each request joined laterally to the parameters of its query string.

    The table function is Spark's built-in ``posexplode`` over the '&'-separated pieces,
    run in the JVM; requests without a query give no rows (an inner lateral join), and
    ``param_no`` is the piece's position. No percent-decoding.
    """
    fields = request_parts(F.col("request_line"))
    with_query = logs.select("log_time", "client_ip", fields["query"].alias("query")).where(
        F.col("query").isNotNull())
    pieces = with_query.select("log_time", "client_ip",
                               F.posexplode(F.split("query", "&", -1)).alias("pos", "piece"))
    kept = pieces.where(F.col("piece") != "")
    return kept.select(
        "log_time", "client_ip", (F.col("pos") + 1).cast("int").alias("param_no"),
        F.substring_index("piece", "=", 1).alias("name"),
        F.when(F.instr("piece", "=") > 0,
               F.substr("piece", F.instr("piece", "=") + 1)).alias("value"))


def request_query_params(spark: SparkSession, base_dir: str) -> DataFrame:
    (logs,) = tables(spark, base_dir, "server_logs")
    return query_parameters(logs)


# ---------------------------------------------------------------- windows

IP_SESSIONS_SQL = """
WITH g AS (
  SELECT client_ip, log_time, size,
         CASE WHEN regexp_full_match(status_code, '[45][0-9][0-9]') THEN 1 ELSE 0 END AS err,
         CASE WHEN LAG(log_time) OVER (PARTITION BY client_ip ORDER BY log_time) IS NULL
                OR log_time - LAG(log_time) OVER (PARTITION BY client_ip ORDER BY log_time)
                   > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS new_session
  FROM server_logs),
s AS (SELECT *, SUM(new_session) OVER (PARTITION BY client_ip ORDER BY log_time, new_session DESC
                                       ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT client_ip, MIN(log_time) AS session_start, MAX(log_time) + INTERVAL 30 MINUTE AS session_end,
       COUNT(*) AS requests, CAST(SUM(size) AS BIGINT) AS bytes, CAST(SUM(err) AS BIGINT) AS errors
FROM s GROUP BY client_ip, sid
"""


def address_sessions(logs: DataFrame, gap: str = "30 minutes") -> DataFrame:
    """Browsing sessions per address: requests at most ``gap`` apart, with totals.

    One address holds a tenth of the log; the two-pass session operator reduces it to one
    summary row per 30-minute chunk before any per-address ordering happens.
    """
    flagged = logs.withColumn("__err", status_in_class(F.col("status_code"), "45").cast("int"))
    out = session_aggregate(flagged, "log_time", gap=gap, keys=["client_ip"],
                            aggs={"requests": ("rows", None), "bytes": ("sum", "size"),
                                  "errors": ("sum", "__err")})
    return out.select("client_ip", "session_start", "session_end",
                      F.col("requests").cast("long"), F.col("bytes").cast("long"),
                      F.col("errors").cast("long"))


def ip_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    (logs,) = tables(spark, base_dir, "server_logs")
    return address_sessions(logs)


HOURLY_STATUS_COUNTS_SQL = """
SELECT date_trunc('hour', log_time) AS hour_start, COUNT(*) AS requests,
       COUNT(*) FILTER (WHERE regexp_full_match(status_code, '[23][0-9][0-9]')) AS ok,
       COUNT(*) FILTER (WHERE regexp_full_match(status_code, '4[0-9][0-9]')) AS client_errors,
       COUNT(*) FILTER (WHERE regexp_full_match(status_code, '5[0-9][0-9]')) AS server_errors,
       COUNT(*) FILTER (WHERE status_code IS NULL OR NOT regexp_full_match(status_code, '[0-9][0-9][0-9]')) AS invalid,
       (COUNT(*) FILTER (WHERE regexp_full_match(status_code, '[45][0-9][0-9]')))::DOUBLE / COUNT(*) AS error_share
FROM server_logs GROUP BY 1
"""


def hourly_status_counts_of(logs: DataFrame) -> DataFrame:
    """Per UTC hour: all requests, 2xx/3xx, 4xx, 5xx and invalid codes, and the error share."""
    code = F.col("status_code")
    flagged = logs.select(
        "log_time",
        status_in_class(code, "23").cast("int").alias("ok"),
        status_in_class(code, "4").cast("int").alias("client_errors"),
        status_in_class(code, "5").cast("int").alias("server_errors"),
        (~valid_status(code)).cast("int").alias("invalid"))
    counts = ["ok", "client_errors", "server_errors", "invalid"]
    out = tumble_aggregate(flagged, "log_time", size="1 hour", keys=[],
                           aggs={"requests": ("rows", None), **{c: ("sum", c) for c in counts}},
                           start_name="hour_start")
    return out.select("hour_start", F.col("requests").cast("long"),
                      *[F.col(c).cast("long").alias(c) for c in counts],
                      ((F.col("client_errors") + F.col("server_errors")) / F.col("requests"))
                      .cast("double").alias("error_share"))


def hourly_status_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    (logs,) = tables(spark, base_dir, "server_logs")
    return hourly_status_counts_of(logs)


# ---------------------------------------------------------------- in-memory lookup

# Status code classes as in-memory elements (code as text, class).
STATUS_CLASSES = [
    ("200", "success"), ("201", "success"), ("204", "success"),
    ("301", "redirect"), ("304", "redirect"),
    ("400", "client_error"), ("401", "client_error"), ("403", "client_error"),
    ("404", "client_error"),
    ("500", "server_error"), ("503", "server_error"),
]

STATUS_CLASS_LOOKUP_SQL = """
WITH lookup(code, status_class) AS (VALUES ('200', 'success'), ('201', 'success'), ('204', 'success'),
  ('301', 'redirect'), ('304', 'redirect'), ('400', 'client_error'), ('401', 'client_error'),
  ('403', 'client_error'), ('404', 'client_error'), ('500', 'server_error'), ('503', 'server_error'))
SELECT l.status_class, COUNT(*) AS requests, CAST(SUM(s.size) AS BIGINT) AS bytes
FROM server_logs s LEFT JOIN lookup l ON s.status_code = l.code GROUP BY l.status_class
"""


def status_class_counts(spark: SparkSession, logs: DataFrame) -> DataFrame:
    """Requests and bytes per status class, from a lookup built from in-memory elements.

    The log is first reduced to one row per distinct status code, so the join sees only
    those few rows; the lookup's size is fixed by its element list.
    """
    lookup = spark.createDataFrame(STATUS_CLASSES, "code string, status_class string")
    per_code = logs.groupBy("status_code").agg(F.count(F.lit(1)).alias("requests"),
                                               F.sum("size").alias("bytes"))
    joined = per_code.join(F.broadcast(lookup), per_code["status_code"] == lookup["code"], "left")
    return joined.groupBy("status_class").agg(F.sum("requests").cast("long").alias("requests"),
                                              F.sum("bytes").cast("long").alias("bytes"))


def status_class_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    (logs,) = tables(spark, base_dir, "server_logs")
    return status_class_counts(spark, logs)


VISIT_FUNNEL_DAILY_SQL = """
WITH rows AS (SELECT client_ip, log_time, string_split(request_line, ' ') AS p FROM server_logs WHERE log_time IS NOT NULL),
paths AS (SELECT client_ip, log_time, CASE WHEN len(p) = 3 AND p[1] <> '' AND p[2] <> '' AND p[3] <> ''
                 THEN split_part(p[2], '?', 1) END AS path FROM rows),
steps AS (SELECT *, COALESCE(log_time - LAG(log_time) OVER w > INTERVAL 30 MINUTE, TRUE) AS fresh FROM paths
          WINDOW w AS (PARTITION BY client_ip ORDER BY log_time)),
visits AS (SELECT *, SUM(fresh::INT) OVER (PARTITION BY client_ip ORDER BY log_time) AS visit FROM steps),
views AS (SELECT *, MIN(log_time) FILTER (path IN ('/catalog/list', '/catalog/item')) OVER (PARTITION BY client_ip, visit) AS view_at FROM visits),
carts AS (SELECT *, MIN(log_time) FILTER (path = '/cart/add' AND log_time >= view_at) OVER (PARTITION BY client_ip, visit) AS cart_at FROM views),
ends AS (SELECT MIN(log_time) AS start, MIN(view_at) AS view_at, MIN(cart_at) AS cart_at,
                COUNT(*) FILTER (path = '/checkout' AND log_time >= cart_at) AS orders FROM carts GROUP BY client_ip, visit)
SELECT CAST(start AS DATE) AS visit_day, COUNT(*) AS visits, COUNT(view_at) AS viewed, COUNT(cart_at) AS carted,
       COUNT(*) FILTER (orders > 0) AS ordered
FROM ends GROUP BY visit_day
"""


def visit_funnel(logs: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Visits per day, and how many view the catalog, then fill a cart, then check out.

    Rows are first reduced to one summary per client and gap-long slice of time, which cannot
    span two visits; only these summaries are put in order. The few cart and checkout rows then
    look up when their visit first saw the catalog, and minima and maxima settle the rest, so
    no task ever sorts the rows of a busy client.
    """
    gap = gap_minutes * 60 * 1_000_000
    path = request_parts(F.col("request_line"))["path"]
    rows = (logs.where(F.col("log_time").isNotNull())
            .select("client_ip", F.unix_micros("log_time").alias("at"), path.alias("path"))
            .withColumn("slice", F.floor(F.col("at") / F.lit(gap))))
    seen = F.col("path").isin("/catalog/list", "/catalog/item")
    slices = rows.groupBy("client_ip", "slice").agg(
        F.min("at").alias("first"), F.max("at").alias("last"), F.min(F.when(seen, F.col("at"))).alias("view"))
    in_order = Window.partitionBy("client_ip").orderBy("slice")
    fresh = F.coalesce(F.col("first") - F.lag("last").over(in_order) > gap, F.lit(True))
    numbered = slices.withColumn("fresh", fresh.cast("int")).withColumn("visit", F.sum("fresh").over(in_order))
    whole = Window.partitionBy("client_ip", "visit")
    visits = numbered.select(F.col("client_ip").alias("client"), F.col("slice").alias("part"), "visit",
                             F.min("first").over(whole).alias("start"), F.min("view").over(whole).alias("view_at"))
    later = rows.where(F.col("path").isin("/cart/add", "/checkout"))
    steps = later.join(visits, F.col("client_ip").eqNullSafe(F.col("client")) & (F.col("slice") == F.col("part"))
                       & (F.col("at") >= F.col("view_at")))
    reached = steps.groupBy("client", "visit", "start").agg(
        F.min(F.when(F.col("path") == "/cart/add", F.col("at"))).alias("cart_at"),
        F.max(F.when(F.col("path") == "/checkout", F.col("at"))).alias("order_at"))

    def day(start: str) -> Column:
        return F.to_date(F.timestamp_micros(start)).alias("visit_day")

    none = F.lit(0).cast("long")
    all_visits = visits.select("client", "visit", "start", "view_at").distinct().groupBy(day("start")).agg(
        F.count("*").alias("visits"), F.count("view_at").alias("viewed"), none.alias("carted"), none.alias("ordered"))
    buyers = reached.groupBy(day("start")).agg(
        none.alias("visits"), none.alias("viewed"), F.count("cart_at").alias("carted"),
        F.count_if(F.col("order_at") >= F.col("cart_at")).alias("ordered"))
    counts = ["visits", "viewed", "carted", "ordered"]
    return all_visits.union(buyers).groupBy("visit_day").agg(*(F.sum(c).alias(c) for c in counts))


def visit_funnel_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far each day's shop visits get, from the access log."""
    (logs,) = tables(spark, base_dir, "server_logs")
    return visit_funnel(logs)
