"""Invoice totals kept current while a feed of service-line changes arrives.

One streaming query with two steps of keyed state:

1. By line: the line's opening rows, the changes applied so far and its present state. Changes in
   ``seq`` order are applied to the present state; a late one makes its line be replayed from the
   opening. Copies of a change are ignored. The step sends on by how much the line's amount at each
   visit changed, and whether the line began or ceased to touch the visit.
2. By visit: the sum of its lines and the number of lines that touched it. Both only add up what the
   first step sends, so a visit's state has the same size however many lines it has.

Both keep their state for groups of lines or visits. The starting tables are read once, by the first
batch, as initial state. The result does not depend
on how changes were grouped into batches. Each batch writes the lines and invoices it changed to one
folder named by its id, and overwrites only that folder when it is run again after a failure.
Readers take each key's latest row.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from carepulse import schema
from carepulse.functions import columns as C
from carepulse.operators.changes import LineState, apply_line_change, cents, whole_number
from carepulse.sources.snapshots import path_exists
from carepulse.streaming.keyed_state import PACKED, by_key, key_group, keyed_state, packed, rows_by_key, rows_of

_LINE = "appointment_service_id"
_FIELDS = ["appointment_id", "service_id", "quantity", "price_cents", "notes", "recorded"]
_FIELD_TYPES = ("appointment_id string, service_id string, quantity int, price_cents long, "
                "notes string, recorded long")
_CHANGE = ["seq", "op", *_FIELDS]
# Rows between the steps: a changed line, or a change of what one line adds to a visit.
_MOVES = ["visit", "cents", "touches", _LINE, "present", *_FIELDS]
_MOVES_SCHEMA = ("visit string, cents long, touches long, appointment_service_id string, "
                 f"present boolean, {_FIELD_TYPES}")
# Rows of a batch: changed lines and changed invoices, told apart by which id they have.
_CHANGED = [_LINE, "present", *_FIELDS, "invoice_id", "subtotal_cents", "total_cents", "refreshed"]
_CHANGED_SCHEMA = (f"appointment_service_id string, present boolean, {_FIELD_TYPES}, "
                   "invoice_id string, subtotal_cents long, total_cents long, refreshed boolean")


def _state(present: bool, fields: tuple) -> LineState:
    visit, service, quantity, price, notes, recorded = fields
    return {"present": present, "appointment_id": visit, "service_id": service,
            "quantity": whole_number(quantity), "price": whole_number(price), "notes": notes,
            "created_at": whole_number(recorded)}


def _fields(state: LineState) -> tuple:
    return tuple(state[k] for k in ("appointment_id", "service_id", "quantity", "price", "notes",
                                    "created_at"))


def _add(shares: dict, visit: str | None, state: LineState) -> None:
    """Add a line's amount to its visit's share."""
    amount, touched = shares.get(visit, (0, False))
    shares[visit] = (amount + (state["quantity"] or 0) * (state["price"] or 0), touched)


class _Lines(StatefulProcessor):
    """Applies the changes of a group of lines; see the module's description."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._opening = handle.getListState("opening", PACKED)
        self._changes = handle.getListState("changes", PACKED)
        # By changed line: its last seq, whether it is present, its fields, and what the visits were
        # told about it: its amount there, and whether it touched them.
        self._changed = handle.getValueState("changed", PACKED)

    def handleInitialState(self, key, initialState: pd.DataFrame, timerValues) -> None:
        self._opening.appendValue(packed(rows_of(initialState, [_LINE, *_FIELDS])))

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        arrived: dict[str, dict[int, tuple]] = defaultdict(dict)
        for part in rows:
            for line, seq, *change in rows_of(part, [_LINE, *_CHANGE]):
                arrived[line][int(seq)] = (int(seq), *change)
        changed = by_key(self._changed)
        late = {line for line, changes in arrived.items()
                if line in changed and min(changes) <= changed[line][0]}
        applied = rows_by_key(self._changes, late)
        opening = rows_by_key(self._opening, late | (arrived.keys() - changed.keys()))
        out, added = [], []
        for line, changes in arrived.items():
            for row in applied[line]:
                changes.pop(row[0], None)
            if changes:
                fresh = [changes[seq] for seq in sorted(changes)]
                added += [(line, *change) for change in fresh]
                changed[line], moves = _changed_line(
                    line, changed.get(line), opening[line], applied[line], fresh)
                out += moves
        if out:
            self._changes.appendValue(packed(added))
            self._changed.update(packed(changed.items()))
            yield pd.DataFrame(out, columns=_MOVES, dtype=object)

    def close(self) -> None:
        pass


def _changed_line(line: str, before: list | None, opening: list[tuple], applied: list[tuple],
                  fresh: list[tuple]) -> tuple[tuple, list[tuple]]:
    """A line's state after its ``fresh`` changes, and the rows that tell of it.

    ``applied`` has its earlier changes if one of the fresh ones is late. They are then replayed
    from the line's ``opening`` rows.
    """
    if before is None:
        last_seq, told = fresh[0][0], {}
        for row in opening:
            _add(told, row[0], _state(True, row))
    else:
        last_seq, present, fields, shares = before
        told = {visit: (amount, touched) for visit, amount, touched in shares}
    if before is None or fresh[0][0] < last_seq:
        state = _state(bool(opening), opening[0] if opening else (None,) * len(_FIELDS))
        touched = set()
        fresh = sorted([*applied, *fresh], key=lambda row: row[0])
    else:
        state = _state(present, fields)
        touched = {visit for visit, (_, touches) in told.items() if touches}
    for _, op, *fields in fresh:
        new = _state(True, tuple(fields))
        touched.update(apply_line_change(state, op, new, new["created_at"]))
    shares = {visit: (0, True) for visit in touched}
    if state["present"]:
        _add(shares, state["appointment_id"], state)
    row = (line, state["present"], *_fields(state))
    out = [(state["appointment_id"] or "", None, None, *row)]
    for visit in {*told, *shares} - {None}:
        (was, had), (now, has) = told.get(visit, (0, False)), shares.get(visit, (0, False))
        if (was, had) != (now, has):
            out.append((visit, now - was, int(has) - int(had), *(None,) * len(row)))
    return (max(fresh[-1][0], last_seq), state["present"], _fields(state),
            [(visit, *share) for visit, share in shares.items()]), out


class _Visits(StatefulProcessor):
    """Adds up what lines send to a group of visits; see the module's description."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        # By visit: its invoice, the sum of its lines, how many touched it, and tax less discount.
        self._visits = handle.getValueState("visits", PACKED)

    def handleInitialState(self, key, initialState: pd.DataFrame, timerValues) -> None:
        visits = by_key(self._visits)
        for visit, invoice, amount, extra in rows_of(
                initialState, ["visit", "invoice_id", "cents", "extra_cents"]):
            visits[visit] = (invoice, int(amount), 0, whole_number(extra))
        self._visits.update(packed(visits.items()))

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        moved: dict[str, tuple[int, int]] = {}
        for part in rows:
            lines = part[part[_LINE].notna()]
            if len(lines):
                yield lines.reindex(columns=_CHANGED).astype(object).where(lambda x: x.notna(), None)
            for visit, amount, touches in rows_of(part[part[_LINE].isna()], ["visit", "cents", "touches"]):
                before = moved.get(visit, (0, 0))
                moved[visit] = (before[0] + int(amount), before[1] + int(touches))
        visits = by_key(self._visits) if moved else {}
        out = []
        for visit in moved.keys() & visits.keys():  # others have no invoice
            invoice, amount, touches, extra = visits[visit]
            amount, touches = amount + moved[visit][0], touches + moved[visit][1]
            visits[visit] = (invoice, amount, touches, extra)
            total = 0 if extra is None else max(amount + extra, 0)
            out.append((*(None,) * (len(_CHANGED) - 4), invoice, amount, total, touches > 0))
        if out:
            self._visits.update(packed(visits.items()))
            yield pd.DataFrame(out, columns=_CHANGED, dtype=object)

    def close(self) -> None:
        pass


def _opening_lines(lines: DataFrame) -> DataFrame:
    return lines.where(F.col(_LINE).isNotNull()).select(
        _LINE, "appointment_id", "service_id", F.col("quantity").cast("int").alias("quantity"),
        cents(F.col("unit_price")).alias("price_cents"), "notes",
        F.unix_micros("created_at").alias("recorded"))


def _opening_visits(lines: DataFrame, invoices: DataFrame) -> DataFrame:
    """Each invoiced visit's first invoice, sum of lines, and tax less discount."""
    extra = cents(F.col("tax") - F.col("discount"))
    first = invoices.where("appointment_id is not null").groupBy("appointment_id").agg(
        F.min_by(F.struct("invoice_id", extra.alias("extra_cents")), "invoice_id").alias("i"))
    sums = lines.groupBy("appointment_id").agg(cents(F.sum(C.line_amount())).alias("cents"))
    return first.join(sums, "appointment_id", "left").select(
        F.col("appointment_id").alias("visit"), "i.invoice_id",
        F.coalesce("cents", F.lit(0)).alias("cents"), "i.extra_cents")


def changed_rows(feed: DataFrame, lines: DataFrame, invoices: DataFrame) -> DataFrame:
    """The lines and invoices that each batch of the streamed ``feed`` changes.

    Changes without a line id are ignored.
    """
    changes = feed.where(F.col(_LINE).isNotNull()).select(
        # As text: beside the initial state, pandas gets whole numbers as floats, which are too coarse for a seq.
        _LINE, F.col("seq").cast("string").alias("seq"), "op", "appointment_id", "service_id",
        F.col("quantity").cast("int").alias("quantity"),
        cents(F.col("unit_price")).alias("price_cents"), "notes",
        F.unix_micros("changed_at").alias("recorded"))
    line_group, visit_group = key_group(_LINE).alias("key_group"), key_group("visit").alias("key_group")
    moves = changes.select("*", line_group).groupBy("key_group").transformWithStateInPandas(
        _Lines(), _MOVES_SCHEMA, "append", "None",
        initialState=_opening_lines(lines).select("*", line_group).groupBy("key_group"))
    return moves.select("*", visit_group).groupBy("key_group").transformWithStateInPandas(
        _Visits(), _CHANGED_SCHEMA, "append", "None",
        initialState=_opening_visits(lines, invoices).select("*", visit_group).groupBy("key_group"))


def start_invoice_totals(spark: SparkSession, source: str, lines: DataFrame, invoices: DataFrame,
                         out_folder: str, checkpoint: str, files_per_batch: int | None = None,
                         available_now: bool = True,
                         state_partitions: int | None = None) -> StreamingQuery:
    """Start the query over the change files at ``source``; returns the query."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_folder}/batch_id={batch_id}")

    reader = spark.readStream.schema(schema.struct("line_change"))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    writer = (
        changed_rows(reader.parquet(source), lines, invoices).writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    with keyed_state(spark, state_partitions):
        return writer.start()


def _latest(spark: SparkSession, out_folder: str, key: str, fields: list[str]) -> DataFrame:
    """Each changed line's or invoice's ``fields`` after the last batch that changed it."""
    columns = f"{_CHANGED_SCHEMA}, batch_id long"
    if path_exists(spark, out_folder):
        rows = spark.read.schema(columns).parquet(out_folder)
    else:
        rows = spark.createDataFrame([], columns)
    return rows.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.max_by(F.struct(*fields), "batch_id").alias("s")).select(key, "s.*")


def _money(column: str) -> Column:
    return F.col(column).cast("decimal(20,0)") / 100


def latest_invoice_totals(spark: SparkSession, out_folder: str, invoices: DataFrame) -> DataFrame:
    """Every invoice's totals after the last batch, with ``refreshed``."""
    latest = _latest(spark, out_folder, "invoice_id", ["subtotal_cents", "total_cents", "refreshed"])
    hit = F.coalesce("refreshed", F.lit(False))
    return invoices.select("invoice_id", "subtotal", "total_amount").join(
        latest, "invoice_id", "left").select(
        "invoice_id",
        C.amount(F.when(hit, _money("subtotal_cents")).otherwise(F.col("subtotal"))).alias("subtotal"),
        C.amount(F.when(hit, _money("total_cents")).otherwise(F.col("total_amount"))).alias("total_amount"),
        hit.alias("refreshed"),
    )


def latest_lines(spark: SparkSession, out_folder: str, lines: DataFrame) -> DataFrame:
    """The service-line table after the last batch."""
    latest = _latest(spark, out_folder, _LINE, ["present", *_FIELDS])
    changed = latest.where("present").select(
        _LINE, "appointment_id", "service_id", F.col("quantity").cast("short").alias("quantity"),
        _money("price_cents").cast(schema.MONEY).alias("unit_price"), "notes",
        F.timestamp_micros("recorded").alias("created_at"))
    kept = lines.select(*schema.columns("appointment_service"))
    return kept.join(latest.select(_LINE), _LINE, "left_anti").unionByName(changed)
