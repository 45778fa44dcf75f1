"""Incrementally update monthly payment totals from a stream of payment pages.

An earlier copy of a record may arrive late with a different amount, month or state, so totals can
decrease as well as increase. Streaming aggregations do not emit retractions, so the counted copy
of each record is kept in Spark's state store. An earlier copy then produces two deltas: one that
retracts the old copy and one that adds the new. State is sharded by the hash of the record id, so
a batch needs one Python call per shard instead of one per record.
"""

from __future__ import annotations

import io
from collections.abc import Iterable, Iterator
from functools import partial

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    from_json,
    lit,
    pmod,
    struct,
    to_json,
    trunc,
    when,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from caregrid.access.payments import payment_records, to_specialist
from caregrid.functions.columns import fill_null
from caregrid.functions.numbers import total
from caregrid.functions.text import is_not_blank
from caregrid.operators.rows import union_all
from caregrid.sources.store import TableStore
from caregrid.streaming.live_table import LiveTable, build_upsert_writer

# Existing checkpoints depend on this value. A billion records gives about 500,000 per shard.
_SHARDS = 2048
_MONTHLY_KEY = ("state_code", "month_start")
_LEDGER_ENTRY_SCHEMA = "state_code string, month_start date, amount double"
# Totals are decimals so that retracting a payment leaves no rounding error. Amounts that
# overflow the decimal type are summed separately as doubles.
_AMOUNT_TYPE = "decimal(28,12)"
_TOTAL_TYPE = "decimal(38,12)"


def maintain_monthly_payments(pages: DataFrame, store: TableStore) -> DataStreamWriter:
    """Build a writer that updates :func:`monthly_payments` from a stream of pages.

    Records are deduplicated to their first copy in record order and counted in the month paid.
    """
    return build_upsert_writer(
        build_payment_deltas(pages),
        _get_totals_table(store),
        partial(_update_totals, _get_totals_table(store)),
    )


def build_payment_deltas(pages: DataFrame) -> DataFrame:
    """Return a delta stream: ``state_code``, ``month_start``, ``amount``, ``sign`` (1 or -1)."""

    def emit_deltas(
        _: tuple, chunks: Iterable[pd.DataFrame], state: GroupState
    ) -> Iterator:
        frames = [chunk.drop(columns="shard") for chunk in chunks]
        if state.exists:
            frames.append(pd.read_feather(io.BytesIO(state.get[0]), use_threads=False))
        # Rows from state have sign -1, so they sort ahead of identical incoming rows.
        candidates = pd.concat(frames, ignore_index=True)
        candidates = candidates.sort_values(["page_id", "record_no", "entry", "sign"])
        is_first = ~candidates["record_id"].duplicated().to_numpy()
        changes = candidates[is_first == (candidates["sign"].to_numpy() == 1)]
        if len(changes):
            new_state = candidates[is_first].assign(sign=-1)
            buffer = io.BytesIO()
            new_state.reset_index(drop=True).to_feather(buffer, compression="zstd")
            state.update((buffer.getvalue(),))
            yield changes[["sign", "entry"]]

    # An entry is a row's contribution to the totals as JSON, or empty if the row is ineligible.
    is_eligible = (
        to_specialist() & is_not_blank("state_code") & col("paid_on").isNotNull()
    )
    month = trunc("paid_on", "month").alias("month_start")
    entry = fill_null(
        when(is_eligible, to_json(struct("state_code", month, "amount"))), ""
    )
    records = payment_records(pages).where(is_not_blank("record_id"))
    sharded_records = records.select(
        "record_id",
        "page_id",
        "record_no",
        entry.alias("entry"),
        lit(1).cast("long").alias("sign"),
        pmod(xxhash64("record_id"), lit(_SHARDS)).alias("shard"),
    )
    deltas = sharded_records.groupBy("shard").applyInPandasWithState(
        emit_deltas,
        outputStructType="sign long, entry string",
        stateStructType="counted binary",
        outputMode="update",
        timeoutConf=GroupStateTimeout.NoTimeout,
    )
    parsed = deltas.where(col("entry") != "").withColumn(
        "entry", from_json("entry", _LEDGER_ENTRY_SCHEMA)
    )
    return parsed.select("sign", "entry.*")


def monthly_payments(store: TableStore) -> DataFrame:
    """Return the count and total amount of payments to eye doctors per state and month."""
    amount = col("amount").cast("double") + col("outsized")
    totals = _get_totals_table(store).read().where(col("n_payments") > 0)
    return totals.select(*_MONTHLY_KEY, "n_payments", amount.alias("total_amount"))


def _get_totals_table(store: TableStore) -> LiveTable:
    return LiveTable(store, "monthly_payments", _MONTHLY_KEY, buckets=1)


def _update_totals(totals: LiveTable, booked: DataFrame, batch_id: int) -> None:
    """Apply a batch of deltas to the totals. A replayed batch only updates the state store."""
    if totals.last_batch() == batch_id:
        booked.write.format("noop").mode("append").save()
        return
    signed_amount = col("amount") * col("sign")
    decimal_amount = signed_amount.try_cast(_AMOUNT_TYPE)
    entries = booked.select(
        *_MONTHLY_KEY,
        col("sign").alias("n_payments"),
        decimal_amount.alias("amount"),
        when(decimal_amount.isNull(), signed_amount).alias("outsized"),
    )
    totals.merge(
        _aggregate_monthly_totals(entries), batch_id, _aggregate_monthly_totals
    )


def _aggregate_monthly_totals(*entries: DataFrame) -> DataFrame:
    return (
        union_all(entries)
        .groupBy(*_MONTHLY_KEY)
        .agg(
            F.sum("n_payments").alias("n_payments"),
            total("amount").cast(_TOTAL_TYPE).alias("amount"),
            total("outsized").alias("outsized"),
        )
    )
