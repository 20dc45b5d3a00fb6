"""Per-group ledger of order versions kept across micro-batches (``applyInPandasWithState``).

Each group (store, order type, day) keeps, per order id, the version key and amount (in cents) of
the newest version seen.  A batch replaces an order's amount only with a newer version, so repeated
or older versions change nothing however the input is split.  After each batch with input the group
emits its order count and amount total with ``expired = false``; after the idle timeout (processing
time) it emits its final totals once with ``expired = true`` and drops its state.

The version key is three integers compared in order: ``(seq, 0, 0)`` for the event channel, or
``(timestamp micros, partition, offset)`` for gateway messages.
"""

from __future__ import annotations

import sys
from decimal import Decimal
from typing import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark import cloudpickle
from pyspark.sql.streaming.state import GroupStateTimeout

# The state function is the only Python code shipped to executors; pickling this module by value
# lets workers run it without the package being installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DAY_MS = 24 * 60 * 60 * 1000
GROUP_KEYS = ["store_id", "order_type", "order_date"]
LEDGER_INPUT = GROUP_KEYS + ["order_id", "v1", "v2", "v3", "cents"]
STATE_SCHEMA = ("order_ids array<string>, v1 array<bigint>, v2 array<bigint>, v3 array<bigint>, "
                "cents array<bigint>")
OUTPUT_SCHEMA = ("store_id string, order_type int, order_date string, order_count bigint, "
                 "order_amount decimal(28,2), expired boolean")


def _row(key, count: int, cents: int, expired: bool) -> pd.DataFrame:
    return pd.DataFrame({
        "store_id": [key[0]], "order_type": [int(key[1])], "order_date": [key[2]],
        "order_count": [int(count)], "order_amount": [Decimal(int(cents)).scaleb(-2)],
        "expired": [expired]})


def apply_batch(ledger: dict, batch: pd.DataFrame) -> None:
    """Fold one batch of versions into ``ledger`` (order id -> (version, cents)), newest wins."""
    if batch.empty:
        return
    newest = batch.sort_values(["v1", "v2", "v3"]).drop_duplicates("order_id", keep="last")
    for oid, v1, v2, v3, cents in zip(newest["order_id"], newest["v1"], newest["v2"],
                                      newest["v3"], newest["cents"]):
        ver = (int(v1), int(v2), int(v3))
        old = ledger.get(oid)
        if old is None or ver > old[0]:
            ledger[oid] = (ver, int(cents))


def make_update(timeout_ms: int | None):
    """The state function for ``applyInPandasWithState``."""

    def update(key, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            ids, _, _, _, cents = state.get
            state.remove()
            yield _row(key, len(ids), sum(int(c) for c in cents), True)
            return
        ledger = {}
        if state.exists:
            ids, v1, v2, v3, cents = state.get
            ledger = {i: ((int(a), int(b), int(c)), int(m))
                      for i, a, b, c, m in zip(ids, v1, v2, v3, cents)}
        for batch in batches:
            apply_batch(ledger, batch)
        items = list(ledger.items())
        state.update(([i for i, _ in items], [v[0][0] for _, v in items],
                      [v[0][1] for _, v in items], [v[0][2] for _, v in items],
                      [v[1] for _, v in items]))
        if timeout_ms:
            state.setTimeoutDuration(int(timeout_ms))
        yield _row(key, len(items), sum(v[1] for _, v in items), False)

    return update


def running_totals(versions: DataFrame, timeout_ms: int | None = None) -> DataFrame:
    """Running (count, amount, expired) per group from a stream of order versions.

    ``versions`` has the columns of ``LEDGER_INPUT``.  With ``timeout_ms`` a group idle that long
    (processing time) expires; without it groups never expire (for bounded runs).
    """
    timeout = GroupStateTimeout.ProcessingTimeTimeout if timeout_ms else GroupStateTimeout.NoTimeout
    return versions.select(*LEDGER_INPUT).groupBy(*GROUP_KEYS).applyInPandasWithState(
        make_update(timeout_ms), OUTPUT_SCHEMA, STATE_SCHEMA, "append", timeout)


def cents(amount: Column) -> Column:
    """Two-place decimal amount as integer cents (exact)."""
    return (amount * 100).cast("bigint")


def event_versions(events: DataFrame) -> DataFrame:
    """Ledger input from the structured event channel: valid events, version = seq."""
    valid = events.where(F.col("store_id").isNotNull())
    amount = F.coalesce(F.col("amount"), F.lit(0).cast("decimal(18,2)"))
    zero = F.lit(0).cast("bigint")
    return valid.select(*GROUP_KEYS, "order_id", F.col("seq").alias("v1"), zero.alias("v2"),
                        zero.alias("v3"), cents(amount).alias("cents"))


def gateway_versions(accepted: DataFrame) -> DataFrame:
    """Ledger input from accepted gateway orders: version = (ts, partition, offset)."""
    return accepted.select(*GROUP_KEYS, "order_id", F.unix_micros("ts").alias("v1"),
                           F.col("partition").cast("bigint").alias("v2"),
                           F.col("offset").alias("v3"), cents(F.col("amount")).alias("cents"))


def ledger_totals(versions: DataFrame, timeout_ms: int | None = None, ledger: str = "days",
                  buckets: int = 64, seed: DataFrame | None = None) -> DataFrame:
    """Running group totals with the chosen state layout; the query's output mode is append.

    ``days`` (default) keeps the orders of all stores by day, dealt over ``buckets`` state values, so a
    large store is spread over many tasks and a batch touches few values.  It can start from ``seed``,
    versions already seen.  ``arrays`` keeps each group's ledger in a value of its own; groups that may
    expire within a day need it, which is what ``buckets=1`` asks for.
    """
    short = timeout_ms is not None and timeout_ms < DAY_MS
    if short and ledger == "days" and buckets > 1:
        raise ValueError("groups that expire within a day can't share state; use buckets=1")
    if ledger == "arrays" or short:
        if seed is not None:
            raise ValueError("only ledgers by day start from given versions")
        return running_totals(versions, timeout_ms)
    if ledger == "days":
        from ordermill.streaming.day_ledger import running_totals_by_day
        return running_totals_by_day(versions, timeout_ms, buckets, seed)
    raise ValueError(f"unknown ledger layout {ledger!r}")
