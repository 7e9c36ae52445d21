"""Per-row HTTP requests from the executors, with a cluster-wide concurrency limit."""

from __future__ import annotations

import io
import socket
import sys
import threading
import time
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import partial
from http.client import HTTPConnection, HTTPResponse
from urllib.error import HTTPError, URLError
from urllib.parse import quote
from urllib.request import HTTPHandler, HTTPSHandler, Request, build_opener

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from aerolake.schemas import BOOLEAN, INT, STRING, struct
from aerolake.scratch import checkpoint

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Takes a key and a timeout in seconds, and returns the status and body. Raises TimeoutError on
# timeout, and any other exception when no response is received.
Fetch = Callable[[str, float], tuple[int, str | None]]


def _remaining_seconds(deadline: float) -> float:
    seconds = deadline - time.monotonic()
    if seconds <= 0:
        raise TimeoutError
    return seconds


class _DeadlineReader(io.RawIOBase):
    """Limits each socket read to the remaining time, so slow responses cannot pass the deadline."""

    def __init__(
        self, source: io.RawIOBase, connection: socket.socket, deadline: float
    ):
        self._source = source
        self._connection = connection
        self._deadline = deadline

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int | None:
        self._connection.settimeout(_remaining_seconds(self._deadline))
        return self._source.readinto(buffer)

    def close(self) -> None:
        self._source.close()
        super().close()


class _DeadlineHandler(HTTPHandler, HTTPSHandler):
    """Enforces a single deadline across connection setup, headers, body and redirects."""

    def __init__(self, deadline: float):
        HTTPSHandler.__init__(self)
        self._deadline = deadline

    def do_open(
        self, http_class: type, req: Request, **options: object
    ) -> HTTPResponse:
        def create_response(
            connection: socket.socket, *args: object, **kwargs: object
        ) -> HTTPResponse:
            response = HTTPResponse(connection, *args, **kwargs)
            reader = _DeadlineReader(response.fp.detach(), connection, self._deadline)
            response.fp = io.BufferedReader(reader)
            return response

        def create_connection(host: str, **kwargs: object) -> HTTPConnection:
            connection = http_class(
                host, **kwargs | {"timeout": _remaining_seconds(self._deadline)}
            )
            connection.response_class = create_response
            return connection

        return super().do_open(create_connection, req, **options)


@dataclass(frozen=True)
class HttpGet:
    """Sends a GET request to ``url``, substituting the URL-encoded key for ``{key}``.

    The URL may contain credentials, so it is excluded from ``repr`` and from all results.
    """

    url: str = field(repr=False)

    def __post_init__(self) -> None:
        if "{key}" not in self.url:
            raise ValueError("the address needs a {key} placeholder")

    def __call__(self, key: str, timeout: float) -> tuple[int, str | None]:
        opener = build_opener(_DeadlineHandler(time.monotonic() + timeout))
        try:
            with opener.open(
                self.url.replace("{key}", quote(key, safe=""))
            ) as response:
                return response.status or 200, response.read().decode(
                    "utf-8", "replace"
                )
        except HTTPError as exc:
            exc.close()
            return exc.code, None
        except URLError as exc:
            if isinstance(exc.reason, TimeoutError):
                raise TimeoutError from None
            raise


def _fetch_with_timeout(
    fetch: Fetch, timeout: float, slots: threading.Semaphore, key: str
) -> tuple[int | None, bool, str | None]:
    """Wait up to ``timeout`` seconds for ``fetch`` and return ``(status, timed_out, body)``.

    A timed-out request holds its semaphore slot until it finishes.
    """
    future = Future()

    def run_fetch() -> None:
        try:
            future.set_result(fetch(key, timeout))
        except Exception as exc:
            future.set_exception(exc)
        finally:
            slots.release()

    slots.acquire()
    threading.Thread(target=run_fetch, daemon=True).start()
    try:
        status, body = future.result(timeout)
    except Exception as exc:
        return None, isinstance(exc, TimeoutError), None
    return status, False, body


def fetch_each(
    df: DataFrame, key: str, fetch: Fetch, concurrency: int, timeout: float
) -> DataFrame:
    """Call ``fetch`` for the ``key`` of every row; add ``http_status``, ``timed_out`` and ``body``.

    The partition count and thread pool size limit in-flight requests to ``concurrency`` across
    the cluster, provided that speculative execution is disabled. A failed request yields a null
    status and never fails the job. Requests run eagerly and the responses are checkpointed, so
    downstream actions do not repeat them.
    """
    if concurrency < 1:
        raise ValueError("concurrency must be at least 1")
    max_tasks = min(concurrency, df.sparkSession.sparkContext.defaultParallelism)
    num_tasks = max(
        count for count in range(1, max_tasks + 1) if concurrency % count == 0
    )
    response_fields = {
        "http_status": pa.int32(),
        "timed_out": pa.bool_(),
        "body": pa.string(),
    }

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fetch_one = partial(
            _fetch_with_timeout,
            fetch,
            timeout,
            threading.Semaphore(concurrency // num_tasks),
        )
        with ThreadPoolExecutor(concurrency // num_tasks) as pool:
            for batch in batches:
                responses = list(pool.map(fetch_one, batch[key].to_pylist()))
                for index, (name, data_type) in enumerate(response_fields.items()):
                    batch = batch.append_column(
                        name,
                        pa.array(
                            [response[index] for response in responses], data_type
                        ),
                    )
                yield batch

    schema = struct(df.schema, http_status=INT, timed_out=BOOLEAN, body=STRING)
    return checkpoint(df.repartition(num_tasks).mapInArrow(fetch_partition, schema))
