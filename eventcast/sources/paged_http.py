"""A Spark data source that requests the pages of a JSON API on the executors.

The source sends SoQL-style requests: ``$select`` the wanted columns, ``$where``
the date is on or after a look-back bound, ``$order`` by date and a unique
tie-break column (so pages never overlap or skip rows), and ``$limit`` /
``$offset`` for paging. Pages are dealt in turn to ``max_concurrency`` tasks,
which bounds the requests in flight; each task goes on until its pages end, so
no row count is needed and a source that grows meanwhile is still read to its
end. Every response becomes a row, temporary failures included, and
:mod:`eventcast.sources.live` decides whether they add up to a complete read.

``page_url`` (a template with ``{offset}`` and ``{limit}``) replaces the query
string, e.g. to read pages that lie in files.
"""

from __future__ import annotations

import json
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

RETRY_STATUSES = (429, 500, 502, 503, 504)


@dataclass(frozen=True)
class PagePlan(InputPartition):
    """One task's first page, and the number of tasks."""

    first: int
    step: int


def page_params(
    columns: list[str], date_column: str, since: str | None, order_by: str, limit: int, offset: int
) -> dict[str, str]:
    """Query parameters of one page request."""
    params = {
        "$select": ", ".join(columns),
        "$order": f"{date_column} ASC, {order_by} ASC",
        "$limit": str(limit),
        "$offset": str(offset),
    }
    if since:
        params["$where"] = f"{date_column} >= '{since}'"
    return params


def request(url: str, headers: dict[str, str], timeout: float) -> tuple[int, str]:
    """Status and body of one request; an unreachable address has status 503."""
    try:
        with urllib.request.urlopen(urllib.request.Request(url, headers=headers), timeout=timeout) as resp:
            return resp.status or 200, resp.read().decode("utf-8", "replace")
    except urllib.error.HTTPError as err:
        return err.code, err.read().decode("utf-8", "replace")
    except (urllib.error.URLError, TimeoutError) as err:
        return 503, str(err)


def page_size_of(status: int, body: str) -> int | None:
    """Number of records of a page, or None if the response is none."""
    try:
        records = json.loads(body) if status == 200 else None
    except ValueError:
        return None
    return len(records) if isinstance(records, list) else None


class _Options:
    def __init__(self, options: dict[str, str]):
        self.url = options.get("url", "")
        self.page_url = options.get("page_url")
        self.columns = [c.strip() for c in options.get("columns", "").split(",") if c.strip()]
        if not self.columns:
            raise ValueError("option 'columns' must name at least one column")
        self.dataset_id = options.get("dataset_id", "")
        self.date_column = options.get("date_column", "inspection_date")
        self.since = options.get("since")
        self.order_by = options.get("order_by", ":id")
        self.page_size = int(options.get("page_size", "50000"))
        self.max_concurrency = int(options.get("max_concurrency", "8"))
        self.timeout = float(options.get("timeout", "60"))
        self.retries = int(options.get("retries", "5"))
        self.backoff = float(options.get("backoff", "0.5"))
        self.headers = {"Accept": "application/json"}
        if options.get("app_token"):
            self.headers["X-App-Token"] = options["app_token"]

    def page_url_for(self, offset: int) -> str:
        if self.page_url:
            return self.page_url.format(offset=offset, limit=self.page_size)
        params = page_params(self.columns, self.date_column, self.since, self.order_by, self.page_size, offset)
        return f"{self.url}?{urllib.parse.urlencode(params)}"


class PagedJsonReader(DataSourceReader):
    def __init__(self, options: dict[str, str]):
        self.opts = _Options(options)

    def partitions(self) -> list[PagePlan]:
        tasks = max(1, self.opts.max_concurrency)
        return [PagePlan(i, tasks) for i in range(tasks)]

    def read(self, partition: PagePlan) -> Iterator[tuple]:
        o, page = self.opts, partition.first
        records: int | None = o.page_size
        while records is not None and records >= o.page_size:
            offset = page * o.page_size
            for attempt in range(o.retries + 1):
                status, body = request(o.page_url_for(offset), o.headers, o.timeout)
                yield page * (o.retries + 1) + attempt, o.url or o.page_url, o.dataset_id, offset, o.page_size, status, body
                if status not in RETRY_STATUSES:
                    break
                time.sleep(o.backoff * 2**attempt if attempt < o.retries else 0)
            records = page_size_of(status, body)
            page += partition.step


class PagedJsonSource(DataSource):
    """``spark.read.format("pagedjson")``: every response of a paged JSON API."""

    @classmethod
    def name(cls) -> str:
        return "pagedjson"

    def schema(self) -> str:
        return (
            "response_id bigint, source_name string, dataset_id string, page_offset bigint, "
            "page_limit int, http_status int, body string"
        )

    def reader(self, schema) -> DataSourceReader:
        return PagedJsonReader(self.options)
