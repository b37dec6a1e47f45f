"""Write points to a time-series database using line protocol over HTTP."""

import hashlib
import logging
import time
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from http import HTTPStatus
from itertools import chain, islice
from urllib.error import HTTPError
from urllib.parse import urlencode
from urllib.request import Request, urlopen

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode

from tickfold.functions.line_protocol import is_valid_line
from tickfold.operators.points import encode_point_line
from tickfold.storage.batch_table import BatchTable
from tickfold.storage.files import materialize, new_scratch_path

# Default batch size and timeout for database writes.
POINTS_PER_WRITE = 1000
TIMEOUT_MILLIS = 3000

_RECEIPT_SCHEMA = (
    "body_sha256 string, n_points bigint, n_bytes bigint, status string, attempts int"
)

_log = logging.getLogger(__name__)


def post(request: Request, timeout_seconds: float) -> None:
    """Send one request. Raise `OSError` if it fails or times out."""
    with urlopen(request, timeout=timeout_seconds):
        pass


def _is_retryable(error: OSError) -> bool:
    """Return whether the error may be transient: a network error, HTTP 429 or HTTP 5xx."""
    if not isinstance(error, HTTPError):
        return True
    is_rate_limited = error.code == HTTPStatus.TOO_MANY_REQUESTS
    return is_rate_limited or error.code >= HTTPStatus.INTERNAL_SERVER_ERROR


@dataclass(frozen=True)
class PointServer:
    """A client for the `/write` endpoint at `url`. Without a `url`, it performs a dry run.

    Each task sends its own partition. Database writes are idempotent, so request and task retries
    are safe. Pass credentials in `headers`.

    Points that the database would parse incorrectly, such as one with a line break in its symbol,
    are not sent. Their `line` is written to the dead-letter table at `set_aside_path`, which
    defaults to a new scratch directory.
    """

    url: str | None
    database: str
    timeout_millis: int = TIMEOUT_MILLIS
    points_per_request: int = POINTS_PER_WRITE
    max_attempts: int = 3
    backoff_seconds: float = 0.5
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    transport: Callable[[Request, float], None] = post
    set_aside_path: str | None = None

    @classmethod
    def from_session(cls, spark: SparkSession) -> "PointServer":
        """The server in `spark.tickfold.server.{url,database,timeoutMillis,token,setAside}`."""

        def get_conf(name: str, default: str | None = None) -> str | None:
            return spark.conf.get(f"spark.tickfold.server.{name}", default)

        token = get_conf("token")
        return cls(
            get_conf("url"),
            get_conf("database", "market"),
            int(get_conf("timeoutMillis", str(TIMEOUT_MILLIS))),
            headers={"Authorization": f"Token {token}"} if token else {},
            set_aside_path=get_conf("setAside"),
        )

    def write(self, points: DataFrame) -> None:
        """Send `points`, which must be deduplicated because request order is not guaranteed."""
        self._receipts(points).write.format("noop").mode("append").save()

    def deliver(self, points: DataFrame) -> DataFrame:
        """Send `points` like `write`, and return one materialized receipt per request."""
        return materialize(self._receipts(points), "receipts")

    def _receipts(self, points: DataFrame) -> DataFrame:
        lines_df = points.select(
            explode(array(encode_point_line())).alias("line")
        ).dropna()
        is_valid = is_valid_line(col("line"))
        if not lines_df.where(~is_valid).isEmpty():
            path = self.set_aside_path or new_scratch_path(
                points.sparkSession, "unsent-points"
            )
            dead_letter_table = BatchTable(points.sparkSession, path, "line string")
            invalid_df = dead_letter_table.append(
                lines_df.where(~is_valid), time.time_ns()
            )
            _log.warning("set %d points aside in %s", invalid_df.count(), path)
        return lines_df.where(is_valid).mapInPandas(
            self._send_partition, _RECEIPT_SCHEMA
        )

    def _send_partition(self, pdfs: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lines = chain.from_iterable(pdf["line"] for pdf in pdfs)
        while batch := list(islice(lines, self.points_per_request)):
            body = "\n".join(batch).encode()
            outcome = ("sent", self._send(body)) if self.url else ("dry_run", 0)
            receipt = hashlib.sha256(body).hexdigest(), len(batch), len(body), *outcome
            yield pd.DataFrame([receipt])

    def _send(self, body: bytes) -> int:
        """POST `body`, retrying with exponential backoff, and return the number of attempts."""
        query = urlencode({"db": self.database, "precision": "ns"})
        headers = {"Content-Type": "text/plain; charset=utf-8", **self.headers}
        request = Request(
            f"{self.url.rstrip('/')}/write?{query}", body, headers, method="POST"
        )
        attempt = 1
        while True:
            try:
                self.transport(request, self.timeout_millis / 1000)
                return attempt
            except OSError as error:
                if attempt >= self.max_attempts or not _is_retryable(error):
                    raise
            time.sleep(self.backoff_seconds * 2 ** (attempt - 1))
            attempt += 1
