"""Probe verdicts under the pinger rule and the configured probe modules."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Every policy gives up after 10 seconds.
PROBE_TIMEOUT_MS = 10_000.0
# Accepted HTTP versions and status codes of the configured modules.
HTTP_VERSIONS = ["HTTP/1.1", "HTTP/2.0"]
HTTP_2XX_CODES = [200, 301, 302, 401, 403]
HTTP_POST_2XX_CODES = [200, 201, 204]


def policies() -> dict[str, tuple[Column, Column]]:
    """Policy name to (applies, succeeds) predicates over a probe row."""
    status, first = F.col("status"), F.col("first_status")
    get, post = F.col("method") == "GET", F.col("method") == "POST"
    version_ok = F.col("http_version").isin(HTTP_VERSIONS)
    has_status = status.isNotNull()
    return {
        "pinger": (has_status & (F.trim("target") != ""), (status >= 200) & (status < 400)),
        "http_2xx": (has_status, get & version_ok & status.isin(HTTP_2XX_CODES)),
        "http_2xx_no_redirect": (has_status, get & version_ok & (first == 200)),
        "http_post_2xx": (has_status, post & status.isin(HTTP_POST_2XX_CODES)),
        "tcp_connect": (F.lit(True), F.col("connected")),
    }


def probe_verdicts(probes: DataFrame, timeout_ms: float = PROBE_TIMEOUT_MS) -> DataFrame:
    """One row per probe and applicable policy with success and duration.

    All policies are judged in one pass: each row builds an array of
    ``(policy, success)`` for the policies that apply and explodes it.
    """
    in_time = F.col("response_ms") <= F.lit(timeout_ms)
    verdicts = [
        F.when(applies, F.struct(F.lit(name).alias("policy"),
                                 F.coalesce(ok & in_time, F.lit(False)).alias("ok")))
        for name, (applies, ok) in policies().items()
    ]
    arr = F.filter(F.array(*verdicts), lambda x: x.isNotNull())
    return probes.select("target", "ts", "response_ms", F.explode(arr).alias("v")).select(
        "target", "ts", F.col("v.policy").alias("policy"),
        F.when(F.col("v.ok"), 1.0).otherwise(0.0).alias("probe_success"),
        (F.col("response_ms") / 1000.0).alias("probe_duration_seconds"),
    )
