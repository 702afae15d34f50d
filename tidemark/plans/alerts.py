"""Alerts on clients that are denied often, while the access log runs.

A stream that keeps all windows of a day holds 24 open counts for each client and hour. Here each
batch of the log adds its counts per client and hour to a table, and a window is added up from
that table once, when the watermark has passed its end.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.durations import spark_interval, to_micros
from tidemark.functions.windows import micros
from tidemark.plans.streams import FILES_PER_BATCH
from tidemark.session import run_dir, use_utc
from tidemark.sources.tables import stream_table
from tidemark.streaming.runner import changelog_writer, prepare_changelog, run_for_each_batch

DENIED_CLIENT_ALERTS_STREAM_SQL = """
WITH hops AS (SELECT client_ip, status_code, date_trunc('hour', log_time) - i * INTERVAL 1 HOUR AS hop_start
              FROM server_logs, range(24) r(i))
SELECT client_ip, hop_start, hop_start + INTERVAL 24 HOUR AS hop_end,
       COUNT(*) FILTER (status_code IN ('401', '403')) AS denied, COUNT(*) AS requests
FROM hops WHERE hop_start + INTERVAL 24 HOUR <= (SELECT MAX(log_time) FROM server_logs) - INTERVAL 1 SECOND
GROUP BY client_ip, hop_start HAVING COUNT(*) FILTER (status_code IN ('401', '403')) >= 5
"""

#: A request counts in the windows that end 1 to 24 hours after its hour began, so a client's
#: counts change only at these ends and hold until the next change.
ALERTS = """
WITH changes AS (
    SELECT client_ip, hour + INTERVAL 1 HOUR AS hop_end, denied, requests FROM {hours}
    UNION ALL
    SELECT client_ip, hour + INTERVAL 25 HOURS, -denied, -requests FROM {hours}),
counts AS (
    SELECT client_ip, hop_end, sum(sum(denied)) OVER ends AS denied, sum(sum(requests)) OVER ends AS requests,
           lead(hop_end) OVER ends - INTERVAL 1 HOUR AS unchanged_until
    FROM changes GROUP BY client_ip, hop_end
    WINDOW ends AS (PARTITION BY client_ip ORDER BY hop_end)),
often AS (
    SELECT client_ip, denied, requests, greatest(hop_end, timestamp_micros(:done) + INTERVAL 1 HOUR) AS first,
           least(unchanged_until, timestamp_micros(:until)) AS last
    FROM counts WHERE requests > 0 AND denied >= :threshold)
SELECT client_ip, hop_end - INTERVAL 24 HOURS AS hop_start, hop_end, denied, requests
FROM (SELECT * FROM often WHERE first <= last) LATERAL VIEW explode(sequence(first, last, INTERVAL 1 HOUR)) AS hop_end
"""


def timed_requests(logs: DataFrame, delay: str = "1 second") -> DataFrame:
    """Client, hour and denial of each request, and the last whole hour that its time closes.

    The stream becomes a named view whose event time is ``log_time``, and this is SQL over it.
    """
    view, lag = f"requests_{uuid.uuid4().hex}", spark_interval(to_micros(delay))
    logs.withWatermark("log_time", delay).createOrReplaceTempView(view)
    return logs.sparkSession.sql(f"""
        SELECT client_ip, date_trunc('hour', log_time) AS hour, status_code IN ('401', '403') AS is_denied,
               date_trunc('hour', log_time - INTERVAL {lag}) AS closes
        FROM {view} WHERE log_time IS NOT NULL""")


class DeniedClients:
    """Clients with at least ``threshold`` denied requests in 24 hours, looked at every hour.

    ``folder`` holds the counts per client and hour, the end of the windows done so far, and the
    alerts. A request counts in every window that is still open when its batch is read, however
    late it is for its hour. A repeated batch writes the same again.
    """

    HOURS_SCHEMA = "client_ip string, hour timestamp, denied long, requests long, closes timestamp"
    OUT_SCHEMA = "client_ip string, hop_start timestamp, hop_end timestamp, denied long, requests long"

    def __init__(self, spark: SparkSession, folder: str, threshold: int = 5):
        self.spark, self.folder, self.threshold = use_utc(spark), folder, threshold
        for name, schema in (("hours", self.HOURS_SCHEMA), ("ends", "until long"), ("out", self.OUT_SCHEMA)):
            prepare_changelog(spark, f"{folder}/{name}", schema)

    def _stored(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(f"{schema}, batch_id long").parquet(f"{self.folder}/{name}")

    def add(self, requests: DataFrame, batch_id: int) -> None:
        """Count a batch of ``timed_requests``, and write the alerts of the windows that it closes."""
        counts = requests.groupBy("client_ip", "hour").agg(
            F.count_if("is_denied").alias("denied"), F.count(F.lit(1)).alias("requests"), F.max("closes").alias("closes"))
        changelog_writer(f"{self.folder}/hours")(counts, batch_id)
        hours = self._stored("hours", self.HOURS_SCHEMA).where(F.col("batch_id") <= batch_id)
        until = hours.where(F.col("batch_id") == batch_id).agg(F.max(micros("closes"))).first()[0]
        done = self._stored("ends", "until long").where(F.col("batch_id") < batch_id).agg(F.max("until")).first()[0]
        if until is None or (done is not None and until <= done):
            return
        if done is not None:
            hours = hours.where(F.col("hour") > F.timestamp_micros(F.lit(done - to_micros("24 hours"))))
        alerts = self.spark.sql(ALERTS, args={"done": done, "until": until, "threshold": self.threshold}, hours=hours)
        changelog_writer(f"{self.folder}/out")(alerts, batch_id)
        changelog_writer(f"{self.folder}/ends")(self.spark.createDataFrame([(until,)], "until long"), batch_id)

    def read(self) -> DataFrame:
        return self._stored("out", self.OUT_SCHEMA).drop("batch_id")


def follow_denied_clients(spark: SparkSession, logs: DataFrame, folder: str, threshold: int = 5,
                          delay: str = "1 second") -> DataFrame:
    """Run the alerts over a stream of requests until its input ends, and read all alerts so far.

    The checkpoint lies in ``folder``, so a stopped job goes on where it was.
    """
    clients = DeniedClients(spark, folder, threshold)
    run_for_each_batch(timed_requests(logs, delay), clients.add, checkpoint=f"{folder}/checkpoint")
    return clients.read()


def denied_client_alerts_stream(spark: SparkSession, base_dir: str, folder: str | None = None,
                                files_per_batch: int = FILES_PER_BATCH, threshold: int = 5) -> DataFrame:
    """Alerts on clients that are denied often, each once its 24 hours are over."""
    logs = stream_table(use_utc(spark), base_dir, "server_logs", files_per_batch)
    return follow_denied_clients(spark, logs, folder or run_dir(spark, "denied_client_alerts_stream"), threshold)
