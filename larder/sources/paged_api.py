"""Spark data source for the shops' paged sales API.

``spark.read.format("paged_sales_api")`` fetches, for every (shop, day) pair, pages 1, 2, ...
until the end-of-pages status (404 by default) or any other non-200 status, and returns one row
per HTTP response in the response-log shape the ingestion jobs read::

    fetch_id bigint, source string, ds string, page int, status int, fetched_at timestamp_ntz, body string

Executors fetch (shop, day) pairs in parallel while the pages of one day stay in order.  Each pair is an
input partition of its own, unless there are more than ``max_tasks``; then each partition gets several.  Options:

* ``sources`` -- comma-separated shop endpoint names; ``dates`` -- comma-separated days, or
  ``start`` / ``end`` for the half-open range ``[start, end)``.  Instead of these, ``pairs`` -- a JSON
  list of ``[shop, day]``, if not every shop is asked for the same days.
* ``url`` -- template with ``{source}``, ``{ds}`` and ``{page}`` (HTTP transport).
* ``token_env`` -- name of the environment variable holding the API token on the executors,
  sent as the ``Authorization`` header.
* ``max_tasks`` (1000) -- most input partitions of a read.
* ``end_status`` (404), ``timeout`` seconds (30).  Pages are read until a status other than 200.
* ``transport`` -- ``http`` (default) or ``file``: ``root`` then holds recorded responses as
  ``<root>/<source>/<ds>/<page>.json`` with an optional ``<page>.status`` file (default 200); a
  missing page file answers ``missing_status`` (by default the end status).
"""

from __future__ import annotations

import datetime as dt
import hashlib
import itertools
import json
import os

from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

SCHEMA = "fetch_id bigint, source string, ds string, page int, status int, fetched_at timestamp_ntz, body string"


class _Extracts(InputPartition):
    def __init__(self, pairs: list[tuple[str, str]]):
        self.pairs = pairs


def _days(options) -> list[str]:
    if options.get("dates"):
        return [d.strip() for d in options["dates"].split(",") if d.strip()]
    start = dt.date.fromisoformat(options["start"])
    end = dt.date.fromisoformat(options["end"])
    return [(start + dt.timedelta(days=i)).isoformat() for i in range(max((end - start).days, 0))]


def _fetch_id(source: str, ds: str, page: int, at: dt.datetime) -> int:
    digest = hashlib.blake2b(f"{source}|{ds}|{page}|{at.isoformat()}".encode(), digest_size=8).digest()
    return int.from_bytes(digest, "big") >> 1


def _http_get(url: str, headers: dict, timeout: float) -> tuple[int, str]:
    import urllib.error
    import urllib.request
    request = urllib.request.Request(url, headers=headers)
    try:
        with urllib.request.urlopen(request, timeout=timeout) as response:
            return response.status, response.read().decode("utf-8")
    except urllib.error.HTTPError as err:
        return err.code, err.read().decode("utf-8", errors="replace")


def _file_get(root: str, source: str, ds: str, page: int, missing_status: int) -> tuple[int, str]:
    base = os.path.join(root, source, ds, str(page))
    if not os.path.exists(base + ".json"):
        return missing_status, '{"message": "page not found"}'
    status = 200
    if os.path.exists(base + ".status"):
        with open(base + ".status") as f:
            status = int(f.read().strip())
    with open(base + ".json", encoding="utf-8") as f:
        return status, f.read()


class PagedApiReader(DataSourceReader):
    def __init__(self, options):
        self.options = dict(options)

    def partitions(self):
        if self.options.get("pairs"):
            pairs = [(source, ds) for source, ds in json.loads(self.options["pairs"])]
        else:
            sources = [s.strip() for s in self.options["sources"].split(",") if s.strip()]
            pairs = [(s, d) for s in sources for d in _days(self.options)]
        # Neighbours stay together, so pairs sorted by day give each task few days to write.
        tasks = min(len(pairs), int(self.options.get("max_tasks", 1000)))
        return [_Extracts(pairs[i * len(pairs) // tasks:(i + 1) * len(pairs) // tasks]) for i in range(tasks)]

    def read(self, partition: _Extracts):
        for source, ds in partition.pairs:
            yield from self._read_pair(source, ds)

    def _read_pair(self, source: str, ds: str):
        opts = self.options
        missing_status = int(opts.get("missing_status", opts.get("end_status", 404)))
        timeout = float(opts.get("timeout", 30))
        transport = opts.get("transport", "http")
        headers = {}
        if opts.get("token_env"):
            headers["Authorization"] = os.environ[opts["token_env"]]
        for page in itertools.count(1):
            if transport == "file":
                status, body = _file_get(opts["root"], source, ds, page, missing_status)
            else:
                url = opts["url"].format(source=source, ds=ds, page=page)
                status, body = _http_get(url, headers, timeout)
            at = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
            yield _fetch_id(source, ds, page, at), source, ds, page, status, at, body
            if status != 200:
                return


class PagedApiDataSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "paged_sales_api"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema):
        return PagedApiReader(self.options)


def register(spark) -> None:
    """Make ``format("paged_sales_api")`` available in this session."""
    spark.dataSource.register(PagedApiDataSource)


def fetch_to_log(spark, log_path: str, **options):
    """Fetch with this source and append the responses to the response log at ``log_path``
    (partitioned by ``run``, then ``ds``), returning the responses of this call as written.

    Fetching is not repeatable (times and bodies change), so responses are always written
    once and processed from the log, never re-fetched by a later stage of the same job.
    """
    register(spark)
    reader = spark.read.format(PagedApiDataSource.name())
    # Starting a task takes longer than many a small shop-day: a few tasks per core are enough.
    for key, value in {"max_tasks": max(100, 4 * spark.sparkContext.defaultParallelism), **options}.items():
        reader = reader.option(key, value)
    run = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    reader.load().withColumn("run", F.lit(run)).write.mode("append").partitionBy("run", "ds").parquet(log_path)
    return read_log(spark, log_path).where(F.col("run") == run).drop("run")


def read_log(spark, log_path: str):
    """All logged responses, with the ``run`` that fetched them."""
    return spark.read.schema(SCHEMA + ", run string").parquet(log_path).select(
        "fetch_id", "source", "ds", "page", "status", "fetched_at", "body", "run")
