"""Alerts on orders that nobody ships: they fire because time passes, not because a change arrives.

Per order the stream keeps the changes that can still matter. Orders with
neighbouring numbers share one state and one event-time timer, set for the moment
at which the first of them becomes overdue if nothing else happens; a call per
order would cost far more than the work in it. The watermark trails the newest change by the longest delay of
delivery, so when a timer fires, no earlier change can still be on its way.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from cashlane.streaming.feeds import LATENESS, _batch_writer, _read_batches, _run, read_feed

#: Status values, trimmed and in small letters, of orders that can't become overdue any more.
SETTLED = ("shipped", "cancelled")

ALERT_SCHEMA = "order_number bigint, customer_number bigint, required_date date, overdue_at timestamp"
_FIELDS = ("order_number", "changed", "change_id", "due", "customer_number", "required")
_FOUND = ("order_number", "customer_number", "required", "due")
_STATE = ", ".join(f"{name} array<bigint>" for name in (*_FIELDS, "alerted"))
_NEVER = -1
#: Consecutive order numbers that share one state.
BLOCK_ORDERS = 1000


def _with_due_moment(changes: DataFrame) -> DataFrame:
    """Each change with its order's block and the microsecond at which the order is overdue while it holds; ``_NEVER`` if it settles the order."""
    status = F.coalesce(F.lower(F.regexp_replace("status", r"^\s+|\s+$", "")), F.lit(""))
    is_open = (F.col("op") != "D") & F.col("shipped_date").isNull() & F.col("required_date").isNotNull() & ~status.isin(*SETTLED)
    changed, required = F.unix_micros("changed_at"), F.unix_date("required_date").cast("bigint")
    due = F.when(is_open, F.greatest(changed, (required + 1) * 86_400_000_000)).otherwise(_NEVER)
    return changes.select(F.expr(f"order_number div {BLOCK_ORDERS}").alias("block"), "order_number", "changed_at", changed.alias("changed"), "change_id", due.alias("due"),
                          "customer_number", F.coalesce(required, F.lit(0)).alias("required"))


def first_overdue(changes: list[tuple[int, ...]]) -> tuple[int, ...] | None:
    """Of one order's changes in order, the first that still holds when its due moment comes."""
    ends = [change[0] for change in changes[1:]] + [None]
    return next((change for change, end in zip(changes, ends) if change[2] != _NEVER and (end is None or change[2] < end)), None)


def _watch(key: tuple, batches: Iterable[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Alert on the block's orders that are overdue for certain; for the others wait for the moment at which they would be."""
    *columns, alerted = state.get if state.exists else [[]] * (len(_FIELDS) + 1)
    changes, alerted = set(zip(*columns)), set(alerted)
    for batch in batches:
        changes.update(zip(*(batch[name].tolist() for name in _FIELDS)))
    watermark = max(state.getCurrentWatermarkMs(), 0)
    alerts, waiting, moments = [], [], []
    for order, own in groupby(sorted(changes), itemgetter(0)):
        if order in alerted:
            continue
        ordered = [change[1:] for change in own]
        found = first_overdue(ordered)
        moment = -(-found[2] // 1000) if found else None
        if found and moment <= watermark:
            alerted.add(order)
            alerts.append((order, found[3], found[4], found[2]))
            continue
        # Of the changes that the watermark has passed, only the last still holds.
        passed = sum(change[0] <= watermark * 1000 for change in ordered)
        kept = ordered[max(passed - 1, 0):]
        if len(kept) == 1 and passed and kept[0][2] == _NEVER:
            continue
        waiting += [(order, *change) for change in kept]
        moments.append(moment or kept[-1][0] // 1000 + 1)
    if waiting or alerted:
        state.update((*(map(list, zip(*waiting)) if waiting else [[]] * len(_FIELDS)), sorted(alerted)))
    elif state.exists:
        state.remove()
    if moments:
        # A timer fires once the watermark is beyond it.
        state.setTimeoutTimestamp(max(min(moments) - 1, watermark, 1))
    if alerts:
        yield pd.DataFrame(alerts, columns=_FOUND)


def stream_overdue_orders(spark: SparkSession, changes_path: str, out_dir: str, checkpoint: str, files_per_batch: int = 100) -> DataFrame:
    """Orders that were past their required date unshipped, with the first such moment.

    A change holds until the order's next one; copies count once. Moments within
    ``LATENESS`` of the newest change are left open, as older changes may still
    arrive. Later changes do not remove an alert.
    """
    alerts = f"{out_dir.rstrip('/')}/overdue_orders"
    changes = _with_due_moment(read_feed(spark, changes_path, "order_changes", files_per_batch).withWatermark("changed_at", LATENESS))
    found = changes.groupBy("block").applyInPandasWithState(
        _watch, "order_number bigint, customer_number bigint, required bigint, due bigint", _STATE, "append", GroupStateTimeout.EventTimeTimeout)
    rows = found.select("order_number", "customer_number", F.date_from_unix_date(F.col("required").cast("int")).alias("required_date"),
                        F.timestamp_micros("due").alias("overdue_at"))
    _run(rows.writeStream.outputMode("append").foreachBatch(_batch_writer(alerts)), checkpoint)
    return _read_batches(spark, alerts, ALERT_SCHEMA).select("order_number", "customer_number", "required_date", "overdue_at")
