"""Continuous payment admission with Structured Streaming.

Payments arrive as a file stream, mostly but not always in ``seq`` order, and pass two steps of
keyed state in one streaming query:

1. Copy flagging, by payment id: the state is the row with the lowest seq seen for the
   id. Rows under a later seq are flagged 'duplicate' wherever they point. When a row with a lower
   seq turns up, the former first row is sent on once more, now flagged.
2. Admission, by invoice. The state starts from the invoice table, which is read once, by
   the first batch, and then holds the current ledger and the payments judged so far. Payments
   that come in order only advance the ledger. A late or newly flagged one makes the
   invoice's payments be judged again from its opening state, and the verdicts that follow it
   are written again; of several verdicts for one seq the newest counts.

Both steps keep their state for groups of ids or invoices. So the result does not depend on the order
in which files arrive. Payments in order are appended to the state, which costs the same however many
the invoice has; only a late one reads those of its group. There is no watermark or timeout: an invoice can be paid or refunded at
any time. Micro-batches are bounded by ``files_per_batch``.

Every admission batch writes its verdicts and the new state of the invoices it touched to
folders named by batch id, overwriting only that batch's folder, so a batch replayed after a
failure writes the same files again. With its checkpoint, a stopped query resumes where it
left off and admits no payment twice.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from carepulse import schema
from carepulse.functions import columns as C
from carepulse.operators.payments import (
    FOLD_SCHEMA,
    InvoiceLedger,
    _money,
    cents,
    invoice_opening,
    settled_invoices,
)
from carepulse.sources.snapshots import path_exists
from carepulse.streaming.keyed_state import PACKED, by_key, key_group, keyed_state, packed, rows_by_key, rows_of

_FLAGGED_SCHEMA = (
    "seq long, payment_id string, invoice_key string, amount_cents long, method string, "
    "duplicate boolean"
)
_FLAGGED_COLUMNS = ["seq", "payment_id", "invoice_key", "amount_cents", "method", "duplicate"]
_JUDGED_COLUMNS = ["seq", "payment_id", "amount_cents", "method", "duplicate"]
_FOLD_COLUMNS = ["kind", "seq", "payment_id", "invoice_key", "verdict", "paid_cents", "status"]


class _Copies(StatefulProcessor):
    """Flags rows whose seq is later than the lowest seq of their payment id, for a group of ids."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        # By payment id, the rest of its row with the lowest seq.
        self._first = handle.getValueState("first", PACKED)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        first = by_key(self._first)
        for part in rows:
            out = []
            for seq, payment_id, *fields in rows_of(part, _FLAGGED_COLUMNS[:-1]):
                former = first.get(payment_id)
                if payment_id is None:  # rows without an id are no copies of each other
                    out.append((seq, None, *fields, False))
                elif former is None or seq < former[0]:
                    if former is not None:
                        out.append((former[0], payment_id, *former[1:], True))
                    first[payment_id] = (seq, *fields)
                    out.append((seq, payment_id, *fields, False))
                elif seq > former[0]:
                    out.append((seq, payment_id, *fields, True))
            if out:
                yield pd.DataFrame(out, columns=_FLAGGED_COLUMNS)
        self._first.update(packed(first.items()))

    def close(self) -> None:
        pass


def flag_copies(payments_stream: DataFrame) -> DataFrame:
    """The payment stream with ``duplicate``: the id was seen under a lower seq.

    A row is sent again, flagged, when a lower seq of its id arrives after it.
    """
    feed = payments_stream.select(
        "seq",
        "payment_id",
        F.col("invoice_id").alias("invoice_key"),
        cents(F.col("amount")).alias("amount_cents"),
        F.col("payment_method").alias("method"),
    )
    # Rows without an id need not meet.
    group = key_group(F.coalesce("payment_id", F.col("seq").cast("string"))).alias("key_group")
    return feed.select("*", group).groupBy("key_group").transformWithStateInPandas(
        _Copies(), _FLAGGED_SCHEMA, "append", "None"
    ).withColumn("invoice_key", C.uuid_key("invoice_key"))


class _Admission(StatefulProcessor):
    """Judges the payments of a group of invoices; see the module's description."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        # By invoice: whether it is known, its total, its opening amount paid and status, then the
        # current amount paid, status, net and last seq.
        self._ledgers = handle.getValueState("ledgers", PACKED)
        self._judged = handle.getListState("judged", PACKED)

    def handleInitialState(self, key, initialState: pd.DataFrame, timerValues) -> None:
        ledgers = by_key(self._ledgers)
        for invoice, total, paid, status in rows_of(
                initialState, ["invoice_key", "total_cents", "open_paid_cents", "open_status"]):
            ledgers[invoice] = (True, total, paid, status, paid, status, 0, None)
        self._ledgers.update(packed(ledgers.items()))

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        ledgers = by_key(self._ledgers)
        arrived: dict[str | None, list[tuple]] = defaultdict(list)
        for part in rows:
            for invoice, seq, *payment in rows_of(part, ["invoice_key", *_JUDGED_COLUMNS]):
                arrived[invoice].append((int(seq), *payment))
        late = {invoice for invoice, payments in arrived.items()
                if invoice in ledgers and ledgers[invoice][-1] is not None
                and min(p[0] for p in payments) <= ledgers[invoice][-1]}
        judged = rows_by_key(self._judged, late)
        out, added = [], []
        for invoice, payments in arrived.items():
            found, total, open_paid, open_status, paid, status, net, last_seq = ledgers.get(
                invoice, (False, 0, 0, None, 0, None, 0, None))
            known = set(judged[invoice])
            payments = [p for p in _one_row_per_seq(payments) if p not in known]
            if not payments:
                continue
            added += [(invoice, *payment) for payment in payments]
            since = payments[0][0]
            if invoice in late:
                ledger = InvoiceLedger(found, total, open_paid, open_status)
                payments = _one_row_per_seq([*judged[invoice], *payments])
            else:
                ledger = InvoiceLedger(found, total, paid, status)
                ledger.net, ledger.last_seq = net, last_seq
            for seq, payment_id, amount, method, duplicate in payments:
                verdict = ledger.admit(seq, payment_id, amount, method, duplicate)
                if seq >= since:
                    out.append(("verdict", seq, payment_id, invoice, verdict,
                                ledger.paid if found else None, ledger.status))
            if found:
                out.append(("state", None, None, invoice, None, ledger.paid, ledger.status))
            ledgers[invoice] = (found, total, open_paid, open_status,
                                ledger.paid, ledger.status, ledger.net, ledger.last_seq)
        if out:
            self._judged.appendValue(packed(added))
            self._ledgers.update(packed(ledgers.items()))
            yield pd.DataFrame(out, columns=_FOLD_COLUMNS, dtype=object)

    def close(self) -> None:
        pass


def _one_row_per_seq(rows: Iterable[tuple]) -> list[tuple]:
    """Payments in ``seq`` order; of several versions of one, a flagged one counts."""
    latest: dict[int, tuple] = {}
    for seq, payment_id, amount, method, duplicate in rows:
        if duplicate or seq not in latest:
            latest[int(seq)] = (int(seq), payment_id, int(amount), method, bool(duplicate))
    return [latest[seq] for seq in sorted(latest)]


def ledger_stream(flagged_stream: DataFrame, invoices: DataFrame) -> DataFrame:
    """The streaming fold of flagged payments: verdict rows and per-batch invoice state rows."""
    group = key_group("invoice_key").alias("key_group")
    # As text: beside the initial state, pandas gets whole numbers as floats, which are too coarse for a seq.
    return flagged_stream.withColumn("seq", F.col("seq").cast("string")).select("*", group).groupBy("key_group").transformWithStateInPandas(
        _Admission(), FOLD_SCHEMA, "append", "None",
        initialState=invoice_opening(invoices).select("*", group).groupBy("key_group"),
    )


def _latest_states(spark: SparkSession, out_folder: str, upto: int | None = None) -> DataFrame:
    """Each invoice's latest streamed state (``invoice_key, paid_cents, status``).

    Starts from the newest base (a committed folder below ``invoice_base``) and lays the later
    per-batch states over it, picking the latest per invoice by an aggregate that combines
    map-side, so an invoice touched by every batch is not sorted whole in one task.
    """
    states = spark.read.parquet(f"{out_folder}/invoice_state")
    if upto is not None:
        states = states.filter(F.col("batch") <= upto)
    rows = states.select("invoice_key", "paid_cents", "status", "batch")
    if path_exists(spark, f"{out_folder}/invoice_base"):
        bases = spark.read.parquet(f"{out_folder}/invoice_base")
        if upto is not None:
            bases = bases.filter(F.col("batch_id") <= upto)
        newest = bases.agg(F.max("batch_id")).first()[0]
        if newest is not None:
            rows = bases.filter(F.col("batch_id") == newest).select(
                "invoice_key", "paid_cents", "status", F.col("batch_id").alias("batch")
            ).unionByName(rows.filter(F.col("batch") > newest))
    latest = rows.groupBy("invoice_key").agg(
        F.max_by(F.struct("paid_cents", "status"), "batch").alias("s")
    )
    return latest.select("invoice_key", "s.paid_cents", "s.status")


def _write_batch(out_folder: str, compact_every: int | None = None):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        batch.filter(F.col("kind") == "verdict").drop("kind").write.mode("overwrite").parquet(
            f"{out_folder}/verdicts/batch_id={batch_id}"
        )
        batch.filter(F.col("kind") == "state").select(
            "invoice_key", "paid_cents", "status", F.lit(batch_id).alias("batch")
        ).write.mode("overwrite").parquet(f"{out_folder}/invoice_state/batch_id={batch_id}")
        batch.unpersist()
        if compact_every and (batch_id + 1) % compact_every == 0:
            # A whole base of the latest states, so readers need not go back further.
            _latest_states(batch.sparkSession, out_folder, batch_id).write.mode(
                "overwrite").parquet(f"{out_folder}/invoice_base/batch_id={batch_id}")
    return write


def start_payment_ledger(spark: SparkSession, source: str, invoices: DataFrame, out_folder: str,
                         checkpoint: str, files_per_batch: int | None = None,
                         available_now: bool = True, compact_every: int | None = 32,
                         state_partitions: int | None = None) -> StreamingQuery:
    """Start the ledger query over the payment files at ``source``; returns the query.

    Every ``compact_every`` batches the latest invoice states are written whole.
    """
    reader = spark.readStream.schema(schema.struct("payment"))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    writer = (
        ledger_stream(flag_copies(reader.parquet(source)), invoices).writeStream.foreachBatch(
            _write_batch(out_folder, compact_every))
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    with keyed_state(spark, state_partitions):
        return writer.start()


def ledger_verdicts(spark: SparkSession, out_folder: str) -> DataFrame:
    """The newest verdict on every seq so far, in the batch admission's columns."""
    written = spark.read.parquet(f"{out_folder}/verdicts")
    newest = written.groupBy("seq").agg(F.max_by(
        F.struct("payment_id", "invoice_key", "verdict", "paid_cents", "status"), "batch_id"
    ).alias("v")).select("seq", "v.*")
    return newest.select(
        "seq",
        "payment_id",
        F.col("invoice_key").alias("invoice_id"),
        "verdict",
        _money("paid_cents").alias("amount_paid"),
        "status",
    )


def current_invoices(spark: SparkSession, out_folder: str, invoices: DataFrame) -> DataFrame:
    """The invoice table kept current: each invoice's latest streamed state over the opening one."""
    folded = _latest_states(spark, out_folder).select(
        F.lit("state").alias("kind"), "invoice_key", "paid_cents", "status")
    return settled_invoices(invoices, folded)
