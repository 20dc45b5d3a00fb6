"""Alerts for stores that stop calling during the day, corrected when late messages arrive.

Per store and local day the state keeps the first and last message time of each time slot as long as
the shortest silence.  A silence always spans at least two slots, so nothing else is needed, however
many messages a store sends.  Whatever the order of arrival, the silences follow from these times;
each change of a day emits all of its silences anew, which shortens, splits or withdraws earlier ones.

While a store is silent, a processing-time timer raises the alert: the day is emitted with an open
silence, one without ``resumed_at``.
"""

from __future__ import annotations

import sys
from datetime import datetime, timezone
from typing import Iterator

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor

from ordermill.functions.text import utf8_text
from ordermill.operators.orders import DEFAULT_TZ, local_day, local_time

cloudpickle.register_pickle_by_value(sys.modules[__name__])

DAY_KEYS = ["store_id", "day"]
DAY_SCHEMA = "store_id string, day string, silences array<struct<silent_from: timestamp, resumed_at: timestamp>>"


class StoreDay(StatefulProcessor):
    """Silences of one store and day, from message times in microseconds."""

    def __init__(self, shortest_s: int):
        self.shortest = shortest_s * 1_000_000

    def init(self, handle) -> None:
        self.handle = handle
        self.slots = handle.getValueState("slots", "first array<bigint>, last array<bigint>, day_end bigint")

    def _row(self, key, slots: list[tuple[int, int]], is_open: bool) -> Row:
        time = lambda micros: datetime.fromtimestamp(micros // 1_000_000, timezone.utc).replace(microsecond=micros % 1_000_000)
        silences = [Row(silent_from=time(last), resumed_at=time(first)) for (_, last), (first, _) in zip(slots, slots[1:])
                    if first - last >= self.shortest]
        if is_open:
            silences.append(Row(silent_from=time(slots[-1][1]), resumed_at=None))
        return Row(store_id=key[0], day=key[1], silences=silences)

    def _silent_now(self, last: int, day_end: int, now_ms: int) -> bool:
        return last + self.shortest <= now_ms * 1000 < day_end

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        state = self.slots.get()
        known = dict(zip((first // self.shortest for first in state[0]), zip(*state[:2]))) if state else {}
        before, day_end = dict(known), 0
        for row in rows:
            first, last = known.get(row.at // self.shortest, (row.at, row.at))
            known[row.at // self.shortest] = min(first, row.at), max(last, row.at)
            day_end = row.day_end
        if known == before:
            return
        slots = [known[slot] for slot in sorted(known)]
        self.slots.update(([s[0] for s in slots], [s[1] for s in slots], day_end))
        for timer in list(self.handle.listTimers()):
            self.handle.deleteTimer(timer)
        now, due = timerValues.getCurrentProcessingTimeInMs(), (slots[-1][1] + self.shortest) // 1000 + 1
        if now < due and due * 1000 < day_end:
            self.handle.registerTimer(due)
        yield self._row(key, slots, self._silent_now(slots[-1][1], day_end, now))

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        first, last, day_end = self.slots.get()
        if self._silent_now(last[-1], day_end, timerValues.getCurrentProcessingTimeInMs()):
            yield self._row(key, list(zip(first, last)), True)

    def close(self) -> None:
        pass


def store_silences(records: DataFrame, shortest_s: int = 2 * 3600, tz: str = DEFAULT_TZ) -> DataFrame:
    """Per changed store and day of a message stream: all its ``silences`` of at least ``shortest_s``
    seconds between neighbouring messages.  The last row of a day is right; the last silence has no
    ``resumed_at`` while the store is still silent.  The query's output mode is append.

    Messages without a key don't count, and repeated ones change nothing.  ``tz`` sets the stores' days;
    the night between two days is no silence.
    """
    midnight = F.date_trunc("day", local_time(F.col("timestamp"), tz))
    since_midnight = F.unix_micros(local_time(F.col("timestamp"), tz).cast("timestamp")) - F.unix_micros(midnight.cast("timestamp"))
    at = F.unix_micros("timestamp")
    calls = records.where(F.col("key").isNotNull() & F.col("timestamp").isNotNull()).select(
        utf8_text(F.col("key")).alias("store_id"), local_day(F.col("timestamp"), tz).alias("day"), at.alias("at"),
        (at - since_midnight + 86_400_000_000).alias("day_end"))
    return calls.groupBy(*DAY_KEYS).transformWithState(statefulProcessor=StoreDay(shortest_s), outputStructType=DAY_SCHEMA,
                                                       outputMode="Append", timeMode="ProcessingTime")


def finished_silences(days: DataFrame) -> DataFrame:
    """One row per silence that ended, from the last row of each store and day."""
    return days.select("store_id", F.inline("silences")).where("resumed_at is not null")
