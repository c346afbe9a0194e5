"""Ready-to-run jobs: each takes a session and a snapshot folder and returns its result.

These are the entry points a scheduler calls. Each opens the snapshot's tables with their
declared schemas, runs one report or rule with the standard parameters below and returns a
DataFrame. Jobs whose purpose is to produce new tables write them to a fresh folder below the
session's shared folder (``spark.checkpoint.dir``) and return what they read back, so the result
never depends on recomputing non-deterministic steps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse import schema
from carepulse.operators import (
    billing,
    changes,
    deletes,
    integrity,
    patients,
    payments,
    revenue,
    scheduling,
)
from carepulse.plans import pipelines
from carepulse.session import new_run_dir, use_utc
from carepulse.sources.snapshots import APPLIED_CHANGES, pending_changes, write_result, write_snapshot
from carepulse.sources.tables import Tables, feed_path, load_tables, table_row_counts
from carepulse.streaming import invoice_totals as invoice_stream
from carepulse.streaming import payment_ledger

# Standard parameters of the scheduled reports.
SLOT_RANGE = ("2026-07-01", "2026-07-14")
SLOT_MIN_HOURS = 2
LEADERBOARD_RANGE = ("2026-01-01", "2026-03-31")
BALANCE_THRESHOLD = 500
MONTH_START_AS_OF = "2026-07-01T00:00:00Z"
MID_MONTH_AS_OF = "2026-07-15T12:00:00Z"
FREQUENT_MIN_VISITS = 5
TOP_K = 10
PRESCRIBER_K = 3
PRESCRIBER_SITE = "Harborview Family Clinic"
PAYMENT_MONTHS = (5, 6)
# Old cancelled visits are purged when scheduled before this instant.
PURGE_BEFORE = "2025-01-01T00:00:00Z"
# Checks paid in since this instant have bounced.
BOUNCED_SINCE = "2026-01-01T00:00:00Z"
# Files a streaming micro-batch takes at most, which bounds the rows one batch holds.
STREAM_FILES_PER_BATCH = 64


def _db(spark: SparkSession, path: str) -> Tables:
    use_utc(spark)
    return Tables(spark, path)


def _written_at(folder: str):
    """A stage that writes a DataFrame once to ``folder`` and reads it back.

    Jobs that write several outputs from one expensive step (a replayed change feed) use it so
    the step runs once; the written table also cuts the lineage a lost executor would replay.
    """
    def stage(df: DataFrame) -> DataFrame:
        df.write.mode("errorifexists").parquet(folder)
        return df.sparkSession.read.parquet(folder)
    return stage


# --- sources and snapshots -------------------------------------------------------------------

def load_tables_job(spark: SparkSession, path: str) -> DataFrame:
    """Scan every table with its declared schema, register it for SQL and count its rows."""
    use_utc(spark)
    return table_row_counts(load_tables(spark, path, schema.SNAPSHOT_TABLES), schema.SNAPSHOT_TABLES)


def write_snapshot_job(spark: SparkSession, path: str) -> DataFrame:
    """Copy every table unchanged into a new, complete snapshot folder; count what was written."""
    db = _db(spark, path)
    folder = new_run_dir(spark, "snapshot")
    snap = write_snapshot(spark, {t: db[t] for t in schema.SNAPSHOT_TABLES}, folder)
    return table_row_counts(snap, schema.SNAPSHOT_TABLES)


# --- integrity -------------------------------------------------------------------------------

def column_violations(spark, path):
    return integrity.column_violations(_db(spark, path))


def check_violations(spark, path):
    return integrity.check_violations(_db(spark, path))


def key_violations(spark, path):
    return integrity.key_violations(_db(spark, path))


def orphan_rows(spark, path):
    return integrity.orphan_rows(_db(spark, path))


def _delete(db: Tables, requests: dict[str, DataFrame], folder: str, **counted: F.Column) -> DataFrame:
    """Run a delete, write every changed table and the report, and return the report."""
    outcomes, effects, snapshots = deletes.delete_rows(db, requests, folder)
    write_snapshot(db.spark, snapshots, f"{folder}/snapshot")
    write_result(deletes.effect_counts(outcomes, effects, **counted), f"{folder}/report")
    return db.spark.read.parquet(f"{folder}/report")


def delete_old_cancelled_visits(spark: SparkSession, path: str) -> DataFrame:
    """Delete cancelled visits scheduled before the purge date, with all that belongs to them alone.

    Writes new snapshots of the visits, their lines and ratings, and of the prescriptions and lab
    orders that lose their visit. Returns one row per requested visit with its outcome.
    """
    db = _db(spark, path)
    cutoff = F.lit(PURGE_BEFORE.replace("Z", "+00:00")).cast("timestamp")
    old = db.appointment.filter((F.col("status") == "cancelled") & (F.col("scheduled_at") < cutoff))
    changed = F.col("changed_table")
    report = _delete(db, {"appointment": old}, new_run_dir(spark, "delete"),
                     deleted_lines=changed == "appointment_service",
                     nulled_prescriptions=changed == "prescription")
    return report.withColumnRenamed("row_key", "appointment_id").drop("table_name")


def retire_inactive(spark: SparkSession, path: str) -> DataFrame:
    """Delete inactive sites, rooms, doctors and services, unless other records still need them.

    Writes new snapshots of all tables that change. Returns one row per inactive row: its outcome,
    the rows deleted with it and the references to deleted rows that were cleared.
    """
    db = _db(spark, path)
    inactive = {t: db[t].where(~F.col("is_active")) for t in ("clinic_location", "room", "doctor", "service")}
    cleared = F.col("cleared_column").isNotNull()
    return _delete(db, inactive, new_run_dir(spark, "retire"), deleted_rows=~cleared, cleared_references=cleared)


def intake_care_records(spark: SparkSession, path: str) -> DataFrame:
    """Take in lab orders, insurance claims and ratings: bad rows are set aside, the rest published."""
    return pipelines.intake_care_records(_db(spark, path), new_run_dir(spark, "intake"))


def apply_line_changes_last_wins(spark: SparkSession, path: str) -> DataFrame:
    """Upsert the service-line feed so the last change per line wins; write the new table.

    A line that exists already keeps the time it was recorded.
    """
    db = _db(spark, path)
    feed = db.line_change.select("seq", "op", "appointment_service_id", "appointment_id",
                                 "service_id", "quantity", "unit_price", "notes", "changed_at")
    out = changes.apply_changes(
        db.appointment_service.select(*schema.columns("appointment_service")),
        feed.withColumnRenamed("changed_at", "created_at"),
        "appointment_service_id",
        ["appointment_id", "service_id", "quantity", "unit_price", "notes", "created_at"],
    )
    recorded = db.appointment_service.groupBy("appointment_service_id").agg(F.min("created_at").alias("_recorded"))
    out = out.join(recorded, "appointment_service_id", "left").withColumn(
        "created_at", F.coalesce("_recorded", "created_at")
    ).drop("_recorded")
    folder = new_run_dir(spark, "lines")
    snap = write_snapshot(spark, {"appointment_service": out}, folder)
    return snap.appointment_service.select(
        "appointment_service_id", "appointment_id", "service_id", "quantity", "unit_price", "notes"
    )


# --- scheduling ------------------------------------------------------------------------------

def available_slots(spark, path):
    return scheduling.available_slots(_db(spark, path), *SLOT_RANGE, SLOT_MIN_HOURS)


def available_slots_unbooked(spark, path):
    return scheduling.available_slots_unbooked(_db(spark, path), *SLOT_RANGE, SLOT_MIN_HOURS)


def clinic_utilization(spark, path):
    return scheduling.clinic_utilization(_db(spark, path))


def clinic_utilization_local_days(spark, path):
    return scheduling.clinic_utilization(_db(spark, path), local_days=True)


def doctor_schedule(spark, path):
    return scheduling.doctor_schedule(_db(spark, path))


def latest_open_slot(spark, path):
    return scheduling.latest_open_slot(_db(spark, path))


def earliest_open_slot(spark, path):
    return scheduling.latest_open_slot(_db(spark, path), earliest=True)


def weekday_utilization(spark, path):
    return scheduling.weekday_utilization(_db(spark, path))


def fixed_day_utilization(spark, path):
    return scheduling.fixed_day_utilization(_db(spark, path))


def slot_conflicts(spark, path):
    return scheduling.slot_conflicts(_db(spark, path))


def appointment_conflicts(spark, path):
    return scheduling.appointment_conflicts(_db(spark, path))


def upcoming_appointments(spark, path):
    return scheduling.upcoming_appointments(_db(spark, path), MONTH_START_AS_OF)


# --- revenue and rates -----------------------------------------------------------------------

def revenue_by_service_type(spark, path):
    return revenue.revenue_by_service_type(_db(spark, path))


def doctor_leaderboard(spark, path):
    return revenue.doctor_leaderboard(_db(spark, path), *LEADERBOARD_RANGE)


def doctor_leaderboard_by_visit(spark, path):
    return revenue.doctor_leaderboard(_db(spark, path), *LEADERBOARD_RANGE, by_visit=True)


def no_show_rates(spark, path):
    return revenue.no_show_rates(_db(spark, path))


def cancellation_rates(spark, path):
    return revenue.cancellation_rates(_db(spark, path))


def appointment_counts(spark, path):
    return revenue.appointment_counts(_db(spark, path))


def doctor_growth(spark, path):
    return revenue.doctor_growth(_db(spark, path), MID_MONTH_AS_OF, TOP_K)


def doctor_growth_by_growth(spark, path):
    return revenue.doctor_growth(_db(spark, path), MID_MONTH_AS_OF, TOP_K, rank_by="growth")


def top_prescribers(spark, path):
    return revenue.top_prescribers(_db(spark, path), PRESCRIBER_K)


def prescribers_at_location(spark, path):
    return revenue.prescribers_at_location(_db(spark, path), PRESCRIBER_SITE, PRESCRIBER_K)


def top_prescribers_at_location(spark, path):
    return revenue.prescribers_at_location(_db(spark, path), PRESCRIBER_SITE, PRESCRIBER_K,
                                           descending=True)


def doctor_revenue_rank(spark, path):
    return revenue.doctor_revenue_rank(_db(spark, path))


def doctor_revenue_position(spark, path):
    return revenue.doctor_revenue_position(_db(spark, path))


def invoiced_revenue_by_month(spark, path):
    return revenue.invoiced_revenue_by_month(_db(spark, path))


def invoiced_revenue_per_invoice(spark, path):
    return revenue.invoiced_revenue_by_month(_db(spark, path), once_per_invoice=True)


def payment_growth(spark, path):
    return revenue.payment_growth(_db(spark, path), TOP_K, *PAYMENT_MONTHS)


def payment_growth_net(spark, path):
    return revenue.payment_growth(_db(spark, path), TOP_K, *PAYMENT_MONTHS, net_refunds=True)


# --- patients --------------------------------------------------------------------------------

def outstanding_balances(spark, path):
    return patients.outstanding_balances(_db(spark, path), BALANCE_THRESHOLD)


def outstanding_balances_per_invoice(spark, path):
    return patients.outstanding_balances(_db(spark, path), BALANCE_THRESHOLD,
                                         once_per_invoice=True)


def frequent_patients(spark, path):
    return patients.frequent_patients(_db(spark, path), MONTH_START_AS_OF, FREQUENT_MIN_VISITS)


def frequent_patients_common_services(spark, path):
    return patients.frequent_patients(_db(spark, path), MONTH_START_AS_OF, FREQUENT_MIN_VISITS,
                                      common_services=True)


def patient_service_history(spark, path):
    return patients.patient_service_history(_db(spark, path), MID_MONTH_AS_OF,
                                            FREQUENT_MIN_VISITS)


def invoice_balances(spark, path):
    return patients.invoice_balances(_db(spark, path), 0)


def patient_balances(spark, path):
    return patients.patient_balances(_db(spark, path))


def invoice_statement(spark, path):
    return patients.invoice_statement(_db(spark, path))


# --- billing rules ---------------------------------------------------------------------------

def normalize_telehealth(spark: SparkSession, path: str) -> DataFrame:
    """Apply the telehealth rule to the visits and write the normalised appointment snapshot."""
    db = _db(spark, path)
    folder = new_run_dir(spark, "appointments")
    snap = write_snapshot(spark, {"appointment": billing.normalize_telehealth(db.appointment)},
                          folder)
    return snap.appointment.select("appointment_id", "mode", "room_id", "telehealth_url")


def _publish_invoices(spark: SparkSession, invoices: DataFrame, folder: str) -> DataFrame:
    """Write ``invoices`` with full amounts, then their snapshot from what was written."""
    write_result(invoices, f"{folder}/invoices")
    written = spark.read.parquet(f"{folder}/invoices")
    write_snapshot(spark, {"invoice": written}, f"{folder}/snapshot")
    return written


def recompute_invoice_totals(spark: SparkSession, path: str) -> DataFrame:
    """Recompute every invoice's amounts from its lines and write the invoice snapshot."""
    db = _db(spark, path)
    folder = new_run_dir(spark, "invoices")
    new = billing.with_recomputed_totals(db.invoice, db.appointment_service)
    return _publish_invoices(spark, new, folder).select("invoice_id", "subtotal", "total_amount")


def settle_invoices(spark: SparkSession, path: str) -> DataFrame:
    """Settle every invoice against its stored payments and write the settled snapshot."""
    db = _db(spark, path)
    folder = new_run_dir(spark, "invoices")
    new = billing.with_settlement(db.invoice, db.payment)
    return _publish_invoices(spark, new, folder).select("invoice_id", "amount_paid", "status")


def reopen_paid_invoices(spark: SparkSession, path: str) -> DataFrame:
    """Recompute totals, then settle against them; write the settled invoice snapshot."""
    db = _db(spark, path)
    folder = new_run_dir(spark, "invoices")
    new = billing.with_settlement(
        billing.with_recomputed_totals(db.invoice, db.appointment_service), db.payment
    )
    return _publish_invoices(spark, new, folder).select(
        "invoice_id", "total_amount", "amount_paid", "status")


def audit_invoices(spark, path):
    return billing.audit_invoices(_db(spark, path).invoice)


def admit_payments(spark: SparkSession, path: str) -> DataFrame:
    """Admit the payment feed in ``seq`` order against the invoices.

    Writes accepted payments, rejected payments with their reason and the settled invoice
    snapshot; returns one verdict row per seq.
    """
    db = _db(spark, path)
    folder = new_run_dir(spark, "payments")
    folded = payments.fold_payments(db.invoice, db.payment)
    write_result(folded, f"{folder}/fold")
    folded = spark.read.parquet(f"{folder}/fold")
    verdicts = payments.verdicts(folded)
    write_result(verdicts.filter(F.col("verdict") == "accepted"), f"{folder}/accepted")
    write_result(verdicts.filter(F.col("verdict") != "accepted"), f"{folder}/rejected")
    write_snapshot(spark, {"invoice": payments.settled_invoices(db.invoice, folded)},
                   f"{folder}/snapshot")
    return verdicts


def apply_service_changes(spark: SparkSession, path: str) -> DataFrame:
    """Apply the service-line feed, refresh touched invoices, write both snapshots.

    The new snapshot records how far the feed was applied. The same feed changes nothing there.
    """
    db = _db(spark, path)
    folder = new_run_dir(spark, "line-changes")
    feed, applied = pending_changes(db)
    new_lines, invoices = changes.apply_service_changes(
        db.appointment_service, feed, db.invoice, _written_at(f"{folder}/replay")
    )
    write_result(invoices, f"{folder}/invoices")
    invoices = spark.read.parquet(f"{folder}/invoices")
    write_snapshot(spark, {"appointment_service": new_lines, "invoice": invoices, APPLIED_CHANGES: applied},
                   f"{folder}/snapshot")
    return invoices.select("invoice_id", "subtotal", "total_amount", "refreshed")


def billing_close(spark: SparkSession, path: str) -> DataFrame:
    """Month-end close over the snapshot; writes the new lines and the closed invoices."""
    db = _db(spark, path)
    folder = new_run_dir(spark, "billing-close")
    feed, applied = pending_changes(db)
    result, new_lines, closed = pipelines.billing_close(
        db.appointment_service, feed, db.invoice, db.payment,
        _written_at(f"{folder}/replay"),
    )
    write_result(result, f"{folder}/close")
    write_snapshot(spark, {"appointment_service": new_lines, "invoice": closed, APPLIED_CHANGES: applied},
                   f"{folder}/snapshot")
    return spark.read.parquet(f"{folder}/close")


def rebuild_billing(spark: SparkSession, path: str) -> DataFrame:
    """Rebuild every invoice from its lines and payments alone, and compare the amount paid.

    Stored totals and payment states are not trusted: each invoice opens unpaid with the total of
    its lines, and all payments are admitted again in ``seq`` order. Writes the rebuilt invoices and the
    rejected payments with their reason.
    """
    db = _db(spark, path)
    folder = new_run_dir(spark, "rebuild")
    write_result(payments.unpaid_invoices(db.invoice, db.appointment_service), f"{folder}/unpaid")
    unpaid = spark.read.parquet(f"{folder}/unpaid")
    write_result(payments.fold_payments(unpaid, db.payment), f"{folder}/fold")
    folded = spark.read.parquet(f"{folder}/fold")
    write_result(payments.verdicts(folded).filter(F.col("verdict") != "accepted"), f"{folder}/rejected")
    rebuilt = _publish_invoices(spark, payments.rebuilt_invoices(db.invoice, unpaid, folded), folder)
    return rebuilt.select("invoice_id", "subtotal", "total_amount", "amount_paid", "status",
                          "accepted_payments", "rejected_payments", "paid_differs")


def reverse_payments(spark: SparkSession, path: str) -> DataFrame:
    """Withdraw the bounced check payments and settle every invoice that they had paid."""
    db = _db(spark, path)
    folder = new_run_dir(spark, "reversal")
    since = F.lit(BOUNCED_SINCE.replace("Z", "+00:00")).cast("timestamp")
    bounced = (F.col("payment_method") == "check") & (F.col("payment_date") >= since)
    report, remaining, invoices = billing.withdraw_payments(db.invoice, db.payment, bounced)
    write_result(report, f"{folder}/report")
    write_snapshot(spark, {"payment": remaining, "invoice": invoices}, f"{folder}/snapshot")
    return spark.read.parquet(f"{folder}/report")


# --- pipelines -------------------------------------------------------------------------------

def ingest_with_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """Validate the snapshot, quarantine bad rows and publish a clean snapshot."""
    db = _db(spark, path)
    folder = new_run_dir(spark, "ingest")
    return pipelines.ingest_with_quarantine(db, f"{folder}/clean", f"{folder}/quarantine")


def nightly_report_set(db: Tables) -> dict[str, DataFrame]:
    """The ten standard reports with their standard parameters, all over one snapshot."""
    return {
        "available_slots": scheduling.available_slots(db, *SLOT_RANGE, SLOT_MIN_HOURS),
        "clinic_utilization": scheduling.clinic_utilization(db),
        "doctor_leaderboard": revenue.doctor_leaderboard(db, *LEADERBOARD_RANGE),
        "no_show_rates": revenue.no_show_rates(db),
        "appointment_conflicts": scheduling.appointment_conflicts(db),
        "outstanding_balances": patients.outstanding_balances(db, BALANCE_THRESHOLD),
        "revenue_by_service_type": revenue.revenue_by_service_type(db),
        "frequent_patients": patients.frequent_patients(db, MONTH_START_AS_OF,
                                                        FREQUENT_MIN_VISITS),
        "doctor_growth": revenue.doctor_growth(db, MID_MONTH_AS_OF, TOP_K),
        "top_prescribers": revenue.top_prescribers(db, PRESCRIBER_K),
    }


def nightly_reports(spark: SparkSession, path: str) -> DataFrame:
    """Run the ten standard reports over one snapshot, each written to its own folder."""
    db = _db(spark, path)
    return pipelines.run_reports(nightly_report_set(db), new_run_dir(spark, "nightly"))


# --- streaming -------------------------------------------------------------------------------

def stream_payment_ledger(spark: SparkSession, path: str) -> DataFrame:
    """Admit the payment table as a stream until it is drained; return every verdict."""
    db = _db(spark, path)
    folder = new_run_dir(spark, "ledger")
    query = payment_ledger.start_payment_ledger(
        spark, feed_path(path, "payment"), db.invoice, f"{folder}/out", f"{folder}/checkpoint",
        files_per_batch=STREAM_FILES_PER_BATCH,
    )
    query.awaitTermination()
    return payment_ledger.ledger_verdicts(spark, f"{folder}/out")


def stream_invoice_totals(spark: SparkSession, path: str) -> DataFrame:
    """Apply the line-change table as a stream until it is drained; return the invoice totals."""
    db = _db(spark, path)
    folder = new_run_dir(spark, "totals")
    query = invoice_stream.start_invoice_totals(
        spark, feed_path(path, "line_change"), db.appointment_service, db.invoice,
        f"{folder}/out", f"{folder}/checkpoint", files_per_batch=STREAM_FILES_PER_BATCH,
    )
    query.awaitTermination()
    return invoice_stream.latest_invoice_totals(spark, f"{folder}/out", db.invoice)

