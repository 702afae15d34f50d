"""Replay the access log against a request limit, to see whom it would refuse."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.durations import to_micros
from tidemark.plans.common import tables


def _limiter(capacity: int, refill_us: int) -> type:
    """A table function that replays one client's requests, given as sorted ``at`` and ``n``.

    Each decision depends on all earlier ones, which expressions cannot state. While the credit
    is below one request, all requests up to the time at which it suffices again are refused
    at once, so a client with very many requests costs little more than reading them.
    """
    # Defined here, so executors need nothing of this package to run it.
    class Limiter:
        def __init__(self) -> None:
            self.client, self.requests, self.refused, self.first = None, 0, 0, None
            self.credit, self.since = capacity * refill_us, None

        def eval(self, table):
            import numpy as np

            times, counts = table.column("at").to_numpy(), table.column("n").to_numpy()
            before = np.concatenate(([0], np.cumsum(counts)))
            self.client = table.column("client_ip")[0].as_py()
            self.requests += int(before[-1])
            place = 0
            while place < len(times):
                if self.since is not None:  # refuse all that come before the credit suffices
                    ready = self.since + max(refill_us - self.credit, 0)
                    after = max(place, int(np.searchsorted(times, ready)))
                    self.refuse(int(before[after] - before[place]), times[place])
                    if after == len(times):
                        return
                    place, now = after, int(times[after])
                    self.credit = min(self.credit + now - self.since, capacity * refill_us)
                now = int(times[place])
                accepted = min(int(counts[place]), self.credit // refill_us)
                self.credit, self.since = self.credit - accepted * refill_us, now
                self.refuse(int(counts[place]) - accepted, now)
                place += 1
            return
            yield

        def refuse(self, number: int, at: int) -> None:
            if number and self.first is None:
                self.first = int(at)
            self.refused += number

        def terminate(self):
            import pyarrow as pa

            if self.requests:
                yield pa.table({"client_ip": pa.array([self.client], pa.string()), "requests": pa.array([self.requests], pa.int64()),
                                "refused": pa.array([self.refused], pa.int64()), "first_us": pa.array([self.first], pa.int64())})

    return Limiter


def row_digest(columns: list[str]) -> Column:
    """128 bits of the SHA-256 of the values of ``columns``, to compare long rows by.

    Each value comes after its length and NULL is a sign of its own, so no two different rows
    are the same text.
    """
    texts = [F.col(c).cast("string") for c in columns]
    values = (F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)
    return F.unhex(F.substring(F.sha2(F.concat(*values), 256), 1, 32))


def refusals(logs: DataFrame, capacity: int = 3, refill: str = "1 hour") -> DataFrame:
    """Requests per client, how many a limit would refuse, and the first of those.

    A client may have ``capacity`` requests at once and gains one more each ``refill``. Repeated
    log rows are one request: they share a client, a time and a digest of all else, so the long
    texts need not be shuffled. Requests of one time are added up in the same tasks, before they
    reach the client's task, which reads them in order and keeps only the client's credit.
    """
    other = [c for c in logs.columns if c not in ("client_ip", "log_time")]
    rows = logs.select("client_ip", "log_time", row_digest(other).alias("digest")).repartition("client_ip", "log_time").distinct()
    requests = rows.groupBy("client_ip", "log_time").agg(F.count("*").alias("n")).select("client_ip", F.unix_micros("log_time").alias("at"), "n")
    limiter = F.arrow_udtf(_limiter(capacity, to_micros(refill)), returnType="client_ip string, requests long, refused long, first_us long")
    replayed = limiter(requests.asTable().partitionBy("client_ip").orderBy("at"))
    return replayed.select("client_ip", "requests", "refused", F.timestamp_micros("first_us").alias("first_refused"))


def rate_limit_refusals(spark: SparkSession, base_dir: str) -> DataFrame:
    (logs,) = tables(spark, base_dir, "server_logs")
    return refusals(logs)
