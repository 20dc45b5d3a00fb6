"""Ledger of order versions in two steps, spread over many state groups (``transformWithState``).

Same rules and output as :mod:`ordermill.streaming.ledger`, laid out so that a very large store is
spread over many tasks and a batch needs few calls to the state store:

1. Orders: a day's orders, of all stores, are dealt over ``buckets`` by order.  Each bucket keeps the
   newest version of its orders in one state value, which a batch reads and writes once, and passes
   on by how much each store's count and amount changed.
2. Totals: each group adds up the changes, at most one row per bucket and batch.

Both steps are checkpointed together, so a replayed batch yields the same changes and totals.  Both
can start from given versions instead of empty state.

Idle expiry uses processing-time timers, moved forward by every batch with input; when a group's
fires it emits its final totals once with ``expired = true`` and its state is cleared.  Needs the
RocksDB state store provider, and append as the query's output mode.
"""

from __future__ import annotations

import sys
from decimal import Decimal
from typing import Iterator

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor

from ordermill.streaming.ledger import GROUP_KEYS, LEDGER_INPUT, OUTPUT_SCHEMA
from ordermill.streaming.runner import with_rocksdb

cloudpickle.register_pickle_by_value(sys.modules[__name__])

VERSION_COLUMNS = ["store_id", "order_type", "order_id", "v1", "v2", "v3", "cents"]
BUCKET_STATE = ("store_id array<string>, order_type array<int>, order_id array<string>, "
                "v1 array<bigint>, v2 array<bigint>, v3 array<bigint>, cents array<bigint>")
CHANGE_SCHEMA = "store_id string, order_type int, order_date string, orders bigint, cents bigint"


def _restart_timer(handle, timer_values, timeout_ms: int | None) -> None:
    if timeout_ms:
        for timer in list(handle.listTimers()):
            handle.deleteTimer(timer)
        handle.registerTimer(timer_values.getCurrentProcessingTimeInMs() + int(timeout_ms))


class OrderVersions(StatefulProcessor):
    """Keeps the newest version of each order of a bucket; yields the change of each group's totals."""

    def __init__(self, timeout_ms: int | None = None):
        self.timeout_ms = timeout_ms

    def init(self, handle) -> None:
        self.handle = handle
        self.orders = handle.getValueState("orders", BUCKET_STATE)

    def handleInitialState(self, key, initialState, timerValues) -> None:
        self.orders.update(tuple(initialState[name] for name in VERSION_COLUMNS))
        _restart_timer(self.handle, timerValues, self.timeout_ms)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        known = {tuple(order[:3]): tuple(order[3:]) for order in zip(*(self.orders.get() or ()))}
        changes, changed = {}, False
        for row in rows:
            order, version = (row.store_id, row.order_type, row.order_id), (row.v1, row.v2, row.v3, row.cents)
            change = changes.setdefault(order[:2], [0, 0])
            old = known.get(order)
            if old is None or version[:3] > old[:3]:
                change[0] += old is None
                change[1] += version[3] - (old[3] if old else 0)
                known[order], changed = version, True
        if changed:
            self.orders.update(tuple(map(list, zip(*(order + version for order, version in known.items())))))
        _restart_timer(self.handle, timerValues, self.timeout_ms)
        for (store_id, order_type), (orders, cents) in changes.items():
            yield Row(store_id=store_id, order_type=order_type, order_date=key[0], orders=orders, cents=cents)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        self.orders.clear()
        return iter(())

    def close(self) -> None:
        pass


class GroupTotals(StatefulProcessor):
    """Adds up the changes of a group's buckets."""

    def __init__(self, timeout_ms: int | None = None):
        self.timeout_ms = timeout_ms

    def init(self, handle) -> None:
        self.handle = handle
        self.totals = handle.getValueState("totals", "orders bigint, cents bigint")

    def handleInitialState(self, key, initialState, timerValues) -> None:
        self.totals.update((initialState.orders, initialState.cents))
        _restart_timer(self.handle, timerValues, self.timeout_ms)

    def _row(self, key, orders: int, cents: int, expired: bool) -> Row:
        return Row(store_id=key[0], order_type=key[1], order_date=key[2],
                   order_count=orders, order_amount=Decimal(cents).scaleb(-2), expired=expired)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        orders, cents = self.totals.get() or (0, 0)
        for row in rows:
            orders, cents = orders + row.orders, cents + row.cents
        self.totals.update((orders, cents))
        _restart_timer(self.handle, timerValues, self.timeout_ms)
        yield self._row(key, orders, cents, False)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        orders, cents = self.totals.get() or (0, 0)
        self.totals.clear()
        yield self._row(key, orders, cents, True)

    def close(self) -> None:
        pass


def _newest(versions: DataFrame) -> DataFrame:
    """The newest version of each order."""
    version = F.struct("v1", "v2", "v3", "cents")
    return versions.groupBy(*GROUP_KEYS, "order_id").agg(F.max(version).alias("newest")).select(*GROUP_KEYS, "order_id", "newest.*")


def running_totals_by_day(versions: DataFrame, timeout_ms: int | None = None, buckets: int = 64,
                          seed: DataFrame | None = None) -> DataFrame:
    """Running (count, amount, expired) per group, with each day's orders in ``buckets`` state values.

    ``seed`` holds order versions, with the columns of ``versions``, that the query starts from as if it
    had already seen them.  A bucket expires when no store sends orders for its day any more, so the
    timeout must be a day or longer, or none.
    """
    bucket = F.pmod(F.xxhash64("store_id", "order_type", "order_id"), F.lit(buckets)).alias("bucket")
    known = totals = None
    if seed is not None:
        newest = _newest(seed.select(*LEDGER_INPUT))
        order = F.struct(*VERSION_COLUMNS)
        known = newest.groupBy("order_date", bucket).agg(F.collect_list(order).alias("o")).select(
            "order_date", "bucket", *[F.col(f"o.{name}").alias(name) for name in VERSION_COLUMNS]).groupBy("order_date", "bucket")
        totals = newest.groupBy(*GROUP_KEYS).agg(F.count(F.lit(1)).alias("orders"), F.sum("cents").alias("cents")).groupBy(*GROUP_KEYS)
    time_mode = "ProcessingTime" if timeout_ms else "None"
    changes = versions.select(*LEDGER_INPUT, bucket).groupBy("order_date", "bucket").transformWithState(
        statefulProcessor=OrderVersions(timeout_ms), outputStructType=CHANGE_SCHEMA, outputMode="Append", timeMode=time_mode, initialState=known)
    return with_rocksdb(changes.groupBy(*GROUP_KEYS).transformWithState(
        statefulProcessor=GroupTotals(timeout_ms), outputStructType=OUTPUT_SCHEMA, outputMode="Append", timeMode=time_mode, initialState=totals))
