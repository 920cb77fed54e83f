"""Shared fixtures: a local Spark session and the test-table folders.

``TEST_DATA_DIR`` names the folder that holds ``sf0.001``, ``sf0.01`` and
``sf0.1``; it has no default.
"""

from __future__ import annotations

import math
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import SparkSession


def data_dir(scale: str = "sf0.01") -> str:
    base = os.environ["TEST_DATA_DIR"]
    return os.path.join(base, scale)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="tickmetrics-test-")
    s = (
        SparkSession.builder.master("local[8]")
        .appName("tickmetrics-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .getOrCreate()
    )
    s.sparkContext.setLogLevel("ERROR")
    s.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield s


@pytest.fixture(scope="session")
def scratch_dir():
    return tempfile.mkdtemp(prefix="tickmetrics-out-")


def _norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, "" if x is None else (str(x) if not isinstance(x, (int, float)) else x)) for x in row)


def same_rows(left, right, rel=1e-9, abs_=1e-9) -> tuple[bool, str]:
    """Compare two row lists as multisets, numbers within tolerance."""
    a = sorted([tuple(_norm(x) for x in r) for r in left], key=lambda r: _key(r))
    b = sorted([tuple(_norm(x) for x in r) for r in right], key=lambda r: _key(r))
    if len(a) != len(b):
        return False, f"row counts differ: {len(a)} vs {len(b)}"
    for ra, rb in zip(a, b):
        if len(ra) != len(rb):
            return False, f"widths differ: {ra} vs {rb}"
        for x, y in zip(ra, rb):
            if x is None or y is None:
                if x is not y:
                    return False, f"{ra} != {rb}"
            elif isinstance(x, float) or isinstance(y, float):
                fx, fy = float(x), float(y)
                if math.isnan(fx) and math.isnan(fy):
                    continue
                if not (fx == fy or abs(fx - fy) <= abs_ + rel * max(abs(fx), abs(fy))):
                    return False, f"{ra} != {rb}"
            elif x != y:
                return False, f"{ra} != {rb}"
    return True, ""
