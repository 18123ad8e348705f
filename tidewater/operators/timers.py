"""Keyed timer state machines replayed over key-sorted partitions.

Some per-key logic is inherently sequential (a timer armed by one tick can be
cancelled by the next).  The feed is hash-partitioned by key and sorted by
``(key, time, id)`` inside each partition; ``mapInPandas`` then walks the
sorted batches holding only the current key's state, so memory is bounded by
that state, not by the size of the key's history.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame

PRICE_ALERT_SCHEMA = "stock_name string, fire_time bigint, prices array<bigint>"


@dataclass
class PriceAlertState:
    """Per-stock state of the rising-price alert.

    Ticks come in order of time, so ``armed`` ascends, and the remembered timer is its last one.
    """

    key: str
    delay_ms: int
    last_price: int | None = None
    max_time: int | None = None
    buffer: list[int] = field(default_factory=list)
    remembered: int | None = None
    armed: deque[int] = field(default_factory=deque)

    def fire_due(self, out: list[tuple[str, int, list[int]]], until: int | None) -> None:
        while self.armed and (until is None or self.armed[0] <= until):
            out.append((self.key, self.armed.popleft(), list(self.buffer)))
            self.buffer.clear()
            self.remembered = None

    def tick(self, time: int, price: int, out: list[tuple[str, int, list[int]]]) -> None:
        if self.last_price is None:
            self.last_price = price
        else:
            self.buffer.append(price)
            if price < self.last_price:
                if self.remembered is not None:
                    self.armed.pop()
                    self.remembered = None
            else:
                timer = time + self.delay_ms
                if not self.armed or self.armed[-1] != timer:
                    self.armed.append(timer)
                self.remembered = timer
            self.last_price = price
        self.max_time = time if self.max_time is None else max(self.max_time, time)
        self.fire_due(out, self.max_time)


def _price_alert_batches(delay_ms: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        state: PriceAlertState | None = None
        for pdf in batches:
            out: list[tuple[str, int, list[int]]] = []
            for key, time, price in zip(pdf["stock_name"], pdf["time"], pdf["stock_price"]):
                if state is None or state.key != key:
                    if state is not None:
                        state.fire_due(out, None)
                    state = PriceAlertState(key=key, delay_ms=delay_ms)
                state.tick(int(time), int(price), out)
            if out:
                yield pd.DataFrame(out, columns=["stock_name", "fire_time", "prices"])
        if state is not None:
            out = []
            state.fire_due(out, None)
            if out:
                yield pd.DataFrame(out, columns=["stock_name", "fire_time", "prices"])

    return run


def rising_price_timers(ticks: DataFrame, partitions: int, delay_ms: int = 5000) -> DataFrame:
    """Replay the rising-price timer rule per stock over ``(stock_name, time, stock_price, tick_id)``.

    A stock's first tick only sets its last price.  Each later tick is
    buffered; a price below the last one cancels the remembered timer, any
    other arms ``time + delay`` and becomes the remembered timer.  After every
    tick, armed timers up to the greatest time seen fire in time order; a
    firing emits and clears the buffer.  Remaining timers fire at the end.
    """
    ordered = (
        ticks.select("stock_name", "time", "stock_price", "tick_id")
        .repartition(partitions, "stock_name")
        .sortWithinPartitions("stock_name", "time", "tick_id")
    )
    return ordered.mapInPandas(_price_alert_batches(delay_ms), PRICE_ALERT_SCHEMA)
