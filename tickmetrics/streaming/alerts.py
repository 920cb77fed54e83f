"""The instance-down rule evaluated continuously, with per-series state.

Samples of ``up`` arrive out of order; an evaluation time ``t`` (a step
multiple since the epoch) is final once the watermark has passed it, since
every sample at or before ``t`` has then arrived or been dropped as late.
Each series keeps, in the checkpointed state store, its last evaluated grid
index, the start of its current run of true evaluations and the few recent
samples still inside the look-back.  When the watermark moves, the series
evaluates the grid times it has newly passed, in order, and emits pending,
firing and resolved rows exactly as the batch rule does.  An event-time
timeout wakes series that receive no new samples, so a target that goes
silent still resolves.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tickmetrics.functions.labels import canonical_labels
from tickmetrics.functions.timefns import to_micros, to_timestamp_literal
from tickmetrics.sources.tables import SCHEMAS

OUTPUT = T.StructType([
    T.StructField("series", T.StringType()),
    T.StructField("t", T.TimestampType()),
    T.StructField("state", T.StringType()),
    T.StructField("active_at", T.TimestampType()),
])
STATE = T.StructType([
    T.StructField("k_done", T.LongType()),
    T.StructField("active_k", T.LongType()),
    T.StructField("buffer", T.StringType()),
])


def _evaluator(step_us: int, lookback_us: int, hold_us: int, end_us: int | None):
    def evaluate(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        series = key[0]
        if state.exists:
            k_done, active_k, buf = state.get
            samples = json.loads(buf)
        else:
            k_done, active_k, samples = None, None, []
        for pdf in batches:
            samples.extend(zip(pdf["us"].tolist(), pdf["value"].tolist(), pdf["stale"].tolist()))
        # One sample per timestamp; later copies of the same ts are dropped.
        seen, uniq = set(), []
        for s in sorted(samples, key=lambda x: x[0]):
            if s[0] not in seen:
                seen.add(s[0])
                uniq.append(s)
        samples = uniq
        wm_us = state.getCurrentWatermarkMs() * 1000
        limit = wm_us if end_us is None else min(wm_us, end_us)
        k_hi = limit // step_us
        rows = []
        if samples:
            k_lo = (k_done + 1) if k_done is not None else -(-samples[0][0] // step_us)
            if k_lo <= k_hi:
                us = np.array([s[0] for s in samples], dtype=np.int64)
                ks = np.arange(k_lo, k_hi + 1, dtype=np.int64)
                ts = ks * step_us
                idx = np.searchsorted(us, ts, side="right") - 1
                for k, t, i in zip(ks.tolist(), ts.tolist(), idx.tolist()):
                    ok = i >= 0 and t - samples[i][0] <= lookback_us and not samples[i][2] and samples[i][1] == 0
                    if ok:
                        if active_k is None:
                            active_k = k
                        firing = (k - active_k) * step_us >= hold_us
                        rows.append((series, t, "firing" if firing else "pending", active_k * step_us))
                    else:
                        if active_k is not None and (k - 1 - active_k) * step_us >= hold_us:
                            rows.append((series, t, "resolved", active_k * step_us))
                        active_k = None
                k_done = k_hi
        if k_done is not None:
            # Keep only samples that can still be the latest one in a look-back.
            keep_from = (k_done + 1) * step_us - lookback_us
            samples = [s for s in samples if s[0] >= keep_from]
        if samples or active_k is not None:
            state.update((k_done, active_k, json.dumps(samples)))
            next_ms = (((k_done + 1) if k_done is not None else -(-samples[0][0] // step_us)) * step_us) // 1000
            state.setTimeoutTimestamp(max(next_ms, state.getCurrentWatermarkMs() + 1))
        else:
            state.remove()
        if rows:
            out = pd.DataFrame(rows, columns=["series", "t_us", "state", "a_us"])
            yield pd.DataFrame({
                "series": out["series"],
                "t": pd.to_datetime(out["t_us"], unit="us", utc=True),
                "state": out["state"],
                "active_at": pd.to_datetime(out["a_us"], unit="us", utc=True),
            })

    return evaluate


WATERMARK = "15 minutes"


def declare_end(spark: SparkSession, landing: str, end, watermark=WATERMARK) -> None:
    """Say that no sample up to ``end`` will land any more, so the next run evaluates every time until then.

    It lands a mark late enough to take the watermark past ``end``.  The mark belongs to no
    target and raises no alert.
    """
    late = F.timestamp_micros(F.unix_micros(to_timestamp_literal(end)) + F.lit(to_micros(watermark) + 60_000_000))
    mark = {"metric": F.lit("up"), "labels": F.lit("{}"), "ts": late, "value": F.lit(1.0), "stale": F.lit(False)}
    spark.range(1).select(*[mark[f.name].cast(f.dataType).alias(f.name) for f in SCHEMAS["samples"].fields]).write.mode("append").parquet(landing)


def instance_down_stream(samples: DataFrame, watermark=WATERMARK, step="15s", lookback="300s",
                         hold="120s", end=None) -> DataFrame:
    """Pending/firing/resolved rows of ``up == 0`` held for ``hold``, per series.

    ``end`` (optional) stops evaluation at a last grid time, as a batch grid
    does; a live stream leaves it unset.  Times that the watermark has not passed are
    evaluated once :func:`declare_end` has said that nothing more lands.
    """
    end_us = None
    if end is not None:
        import datetime as dt

        e = end if isinstance(end, dt.datetime) else dt.datetime.fromisoformat(str(end).replace("Z", "+00:00"))
        e = e if e.tzinfo else e.replace(tzinfo=dt.timezone.utc)
        end_us = round(e.timestamp() * 1_000_000)
    up = samples.withWatermark("ts", watermark).filter(F.col("metric") == "up").select(
        canonical_labels(F.col("labels")).alias("series"), "ts", F.unix_micros("ts").alias("us"), "value", "stale"
    )
    fn = _evaluator(to_micros(step), to_micros(lookback), to_micros(hold), end_us)
    return up.groupBy("series").applyInPandasWithState(
        fn, OUTPUT, STATE, "append", GroupStateTimeout.EventTimeTimeout
    )
