"""Run parameters shared by every layer.

The rules that read "today" (birth-date limits, customer age) use a fixed
as-of date so that a rerun gives identical tables, and every silver row of one
load carries the same load time.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace

from pyspark.sql import SparkSession

DEFAULT_AS_OF = dt.date(2026, 1, 1)

# Session settings that override the defaults below.
CONF_AS_OF = "strata.asOf"
CONF_LOAD_TS = "strata.loadTs"
CONF_BROADCAST_ROWS = "strata.broadcastMaxRows"


@dataclass(frozen=True)
class RunSettings:
    """Parameters of one warehouse run.

    as_of: the date the rules treat as today.
    load_ts: the load time stamped on silver rows (defaults to as_of midnight,
        so reruns reproduce the same tables).
    broadcast_max_rows: a join side is broadcast only when a count proves it
        has at most this many rows.
    """

    as_of: dt.date = DEFAULT_AS_OF
    load_ts: dt.datetime | None = None
    broadcast_max_rows: int = 2_000_000

    @property
    def load_time(self) -> dt.datetime:
        if self.load_ts is not None:
            return self.load_ts
        return dt.datetime.combine(self.as_of, dt.time())

    def with_load_time(self, ts: dt.datetime) -> "RunSettings":
        return replace(self, load_ts=ts)

    @classmethod
    def from_session(cls, spark: SparkSession) -> "RunSettings":
        conf = spark.conf
        as_of = conf.get(CONF_AS_OF, None)
        load_ts = conf.get(CONF_LOAD_TS, None)
        kwargs = {}
        if as_of:
            kwargs["as_of"] = dt.date.fromisoformat(as_of)
        if load_ts:
            kwargs["load_ts"] = dt.datetime.fromisoformat(load_ts)
        rows = conf.get(CONF_BROADCAST_ROWS, None)
        if rows:
            kwargs["broadcast_max_rows"] = int(rows)
        return cls(**kwargs)
