"""Pluggable request collectors: run a caller's query once per request, one connection per task.

A collector opens a connection to a service, answers one request at a time and closes the
connection. :func:`run_collector` runs it over a request table with ``mapInArrow``: each task
opens one connection for all the requests of its partition, so the number of connections is the
number of partitions, not the number of requests. Answers are returned as raw text (one row per
page) and parsed afterwards by Spark expressions.

:func:`collect_in_steps` also keeps the answers, so that a run that was stopped goes on where it
stopped and the service isn't asked again for what is stored.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.context import read_or_empty

ANSWER_SCHEMA = "request_id bigint, page int, body string"


class Collector:
    """Base class: subclasses implement :meth:`connect` and :meth:`exec_query`."""

    def connect(self):
        """Open a connection; called once per task."""
        return None

    def exec_query(self, connection, request: dict) -> Iterable[str]:
        """Return the answer pages (raw text) for one request row."""
        raise NotImplementedError

    def answer(self, connection, requests: list[dict]) -> Iterator[tuple[dict, Iterable[str]]]:
        """(request, answer pages) for each request; override it to ask for several at once."""
        for request in requests:
            yield request, self.exec_query(connection, request)

    def close(self, connection) -> None:
        """Release the connection; called once per task, also after a failure."""


def run_collector(requests: DataFrame, collector: Collector, partitions: int | None = None) -> DataFrame:
    """(request_id, page, body): the collector's answers for every request row.

    ``partitions`` bounds the number of simultaneous connections. A failing query fails the
    task, so Spark retries it; nothing is silently skipped.
    """
    src = requests.repartition(partitions, "request_id") if partitions else requests

    schema = pa.schema([("request_id", pa.int64()), ("page", pa.int32()), ("body", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conn = collector.connect()
        try:
            for batch in batches:
                for request, pages in collector.answer(conn, batch.to_pylist()):
                    rows = [{"request_id": request["request_id"], "page": n, "body": body} for n, body in enumerate(pages, start=1)]
                    yield pa.RecordBatch.from_pylist(rows, schema=schema)
        finally:
            collector.close(conn)

    return src.mapInArrow(run, ANSWER_SCHEMA)


def collect_in_steps(requests: DataFrame, collector: Collector, folder: str, step_requests: int = 10_000,
                     partitions: int | None = None) -> DataFrame:
    """:func:`run_collector` in steps of about ``step_requests`` requests, whose answers are kept in ``folder``.

    A step's answers are written first, then its requests are entered in a ledger. Called again
    with the same folder after a failure, only requests that aren't in the ledger are asked. A
    request without any page counts as answered too.
    """
    spark = requests.sparkSession
    id_type = requests.schema["request_id"].dataType.simpleString()
    ledger, answers = f"{folder}/ledger", f"{folder}/answers"
    done = read_or_empty(spark, ledger, f"request_id {id_type}, run int, step int")
    run = (done.agg(F.max("run")).first()[0] or 0) + 1
    open_requests = requests.join(done, "request_id", "left_anti")
    steps = math.ceil(open_requests.count() / step_requests)
    for step in range(steps):
        # Both sides of the test are fixed before the ledger grows.
        asked = open_requests.where(F.pmod(F.xxhash64("request_id"), F.lit(steps)) == step)
        # A folder that a failed attempt left behind has no entry in the ledger and is replaced.
        run_collector(asked, collector, partitions).write.mode("overwrite").parquet(f"{answers}/run={run}/step={step}")
        entries = asked.select("request_id", F.lit(run).alias("run"), F.lit(step).alias("step"))
        entries.write.mode("append").parquet(ledger)
    done = read_or_empty(spark, ledger, f"request_id {id_type}, run int, step int")
    stored = read_or_empty(spark, answers, f"{ANSWER_SCHEMA}, run int, step int")
    return stored.join(done.select("run", "step").distinct(), ["run", "step"], "left_semi").select("request_id", "page", "body")


class LandedAnswerCollector(Collector):
    """Answers requests from a Parquet folder of landed answers (request_id, body).

    The connection is one dataset handle per task. The answers to ``together`` requests are read
    at once, so the table isn't scanned for every single one.
    """

    def __init__(self, path: str, order_by: str = "response_id", together: int = 500):
        self.path = path
        self.order_by = order_by
        self.together = together

    def connect(self):
        import pyarrow.dataset as ds

        return ds.dataset(self.path, format="parquet")

    def answer(self, connection, requests: list[dict]) -> Iterator[tuple[dict, Iterable[str]]]:
        import pyarrow.dataset as ds

        for i in range(0, len(requests), self.together):
            some = requests[i : i + self.together]
            rows = connection.to_table(
                columns=["request_id", self.order_by, "body"],
                filter=ds.field("request_id").isin([int(r["request_id"]) for r in some]),
            ).sort_by(self.order_by)
            pages: dict[int, list[str]] = {}
            for request_id, body in zip(rows["request_id"].to_pylist(), rows["body"].to_pylist(), strict=True):
                pages.setdefault(request_id, []).append(body)
            for request in some:
                yield request, pages.get(int(request["request_id"]), [])
