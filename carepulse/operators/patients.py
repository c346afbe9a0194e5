"""Patient reports: balances owed, frequent visitors and their services, invoice statements."""

from __future__ import annotations

import calendar as _cal
import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepulse import schema
from carepulse.functions import columns as C
from carepulse.functions.dimensions import services
from carepulse.operators.revenue import _instant, _utc_literal


def months_before(ts: dt.datetime, months: int) -> dt.datetime:
    """``ts`` minus calendar months, the day clamped to the target month's length."""
    y, m = divmod(ts.year * 12 + (ts.month - 1) - months, 12)
    day = min(ts.day, _cal.monthrange(y, m + 1)[1])
    return ts.replace(year=y, month=m + 1, day=day)


def _open_invoices(db) -> DataFrame:
    return db.invoice.filter(~F.col("status").isin("voided", "paid")).select(
        C.uuid_key("invoice_id").alias("invoice_key"),
        "patient_id",
        (F.col("total_amount") - F.col("amount_paid")).alias("balance"),
    )


def outstanding_balances(db, min_balance=500, once_per_invoice: bool = False) -> DataFrame:
    """Patients whose open invoice balances exceed ``min_balance``, with their last payment date.

    Open invoices are those not voided or paid. By default an invoice's balance counts once per
    payment it has (at least once), as the standard report sums it; ``once_per_invoice=True``
    counts each open invoice once. The last payment date covers the open invoices' payments,
    refunds included. Payments are reduced to one row per invoice before the join.
    """
    pays = (
        db.payment.select("payment_id", C.uuid_key("invoice_id").alias("invoice_key"),
                          "payment_date")
        .groupBy("invoice_key")
        .agg(
            F.count_distinct("payment_id").alias("n_payments"),
            F.max("payment_date").alias("last_payment"),
        )
    )
    rows = _open_invoices(db).join(pays, "invoice_key", "left")
    weight = F.lit(1) if once_per_invoice else F.greatest(
        F.coalesce(F.col("n_payments"), F.lit(0)), F.lit(1)
    )
    per_patient = rows.groupBy("patient_id").agg(
        F.sum(F.col("balance") * weight.cast("decimal(20,0)")).alias("total"),
        F.max("last_payment").alias("last_payment_date"),
    ).filter(F.col("total") > F.lit(min_balance).cast("decimal(20,2)"))
    patients = db.patient.select("patient_id", "first_name", "last_name", "email", "phone")
    return (
        per_patient.join(patients, "patient_id")
        .select(
            C.full_name().alias("patient_name"),
            "email",
            "phone",
            C.amount(F.col("total")).alias("total_outstanding"),
            "last_payment_date",
        )
        .orderBy(F.col("total_outstanding").desc())
    )


def frequent_patients(db, as_of, min_appointments: int = 5, common_services: bool = False) -> DataFrame:
    """Patients with many visits since six months before ``as_of``, with their services.

    By default visits of any status from ``as_of`` minus six months count, with no upper bound,
    and ``services`` lists distinct service names in code-point order (a visit without lines,
    or a line of an unknown service, adds an empty name). ``common_services=True`` counts only
    visits before ``as_of`` and lists names by number of lines, most used first.
    """
    as_of = _instant(as_of)
    start = months_before(as_of, 6)
    cond = F.col("scheduled_at") >= _utc_literal(start)
    if common_services:
        cond = cond & (F.col("scheduled_at") < _utc_literal(as_of))
    visits = db.appointment.filter(cond).select("appointment_id", "patient_id")
    counts = (
        visits.groupBy("patient_id")
        .agg(F.count_distinct("appointment_id").alias("appointment_count"))
        .filter(F.col("appointment_count") >= min_appointments)
    )
    frequent_visits = visits.join(counts.select("patient_id"), "patient_id", "left_semi").distinct()
    names = services(db, "service_id", "name")
    lines = db.appointment_service.select("appointment_id", "service_id")
    if common_services:
        used = (
            frequent_visits.join(lines, "appointment_id")
            .join(names, "service_id")
            .groupBy("patient_id", "name")
            .agg(F.count(F.lit(1)).alias("n"))
        )
        listed = used.groupBy("patient_id").agg(
            F.array_join(
                F.transform(
                    F.array_sort(F.collect_list(F.struct((-F.col("n")).alias("k"), "name"))),
                    lambda s: s["name"],
                ),
                ", ",
            ).alias("services")
        )
    else:
        used = (
            frequent_visits.join(lines, "appointment_id", "left")
            .join(names, "service_id", "left")
            .select("patient_id", F.coalesce(F.col("name"), F.lit("")).alias("name"))
        )
        listed = used.groupBy("patient_id").agg(
            F.array_join(F.array_sort(F.collect_set("name")), ", ").alias("services")
        )
    patients = db.patient.select("patient_id", "first_name", "last_name", "email", "phone")
    return (
        counts.join(listed, "patient_id", "left")
        .join(patients, "patient_id")
        .select(
            C.full_name().alias("patient_name"),
            "email",
            "phone",
            F.col("appointment_count").cast("long"),
            F.coalesce(F.col("services"), F.lit("")).alias("services"),
        )
        .orderBy(F.col("appointment_count").desc())
    )


def patient_service_history(db, as_of, min_appointments: int = 5) -> DataFrame:
    """Frequent patients since midnight (UTC) six months before ``as_of``'s date, with service ids.

    ``service_list`` holds the service id of every line of the counted visits, repeats kept, in
    text order, joined by ', '; null when the visits have no lines. Lines are first counted per
    patient and service, so a patient's list is built from one row per distinct service.
    """
    as_of = _instant(as_of)
    day = as_of.astimezone(dt.timezone.utc).date()
    cutoff = dt.datetime.combine(months_before(dt.datetime.combine(day, dt.time()), 6).date(),
                                 dt.time(), dt.timezone.utc)
    visits = db.appointment.filter(F.col("scheduled_at") >= _utc_literal(cutoff)).select(
        "appointment_id", "patient_id"
    )
    counts = (
        visits.groupBy("patient_id")
        .agg(F.count_distinct("appointment_id").alias("n_appt"))
        .filter(F.col("n_appt") >= min_appointments)
    )
    frequent_visits = visits.join(counts.select("patient_id"), "patient_id", "left_semi").distinct()
    per_service = (
        frequent_visits.join(db.appointment_service.select("appointment_id", "service_id"),
                             "appointment_id")
        .groupBy("patient_id", "service_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    listed = per_service.groupBy("patient_id").agg(
        F.array_sort(F.collect_list(F.struct("service_id", "n"))).alias("ids")
    ).select(
        "patient_id",
        F.array_join(
            F.flatten(F.transform("ids", lambda s: F.array_repeat(s["service_id"], s["n"].cast("int")))),
            ", ",
        ).alias("service_list"),
    )
    return counts.join(listed, "patient_id", "left").select(
        "patient_id", F.col("n_appt").cast("long"), "service_list"
    )


def invoice_balances(db, min_balance=0) -> DataFrame:
    """Per invoice patient, the balance over all invoices of any status and the latest issue time."""
    return (
        db.invoice.groupBy("patient_id")
        .agg(
            F.max("issued_at").alias("payment_date"),
            C.amount(F.sum(F.col("total_amount") - F.col("amount_paid"))).alias(
                "outstanding_balance"
            ),
        )
        .filter(F.col("outstanding_balance") > F.lit(min_balance).cast("decimal(20,2)"))
    )


def patient_balances(db) -> DataFrame:
    """Open invoice balance per patient (invoices not voided or paid), no payment join or threshold."""
    per_patient = _open_invoices(db).groupBy("patient_id").agg(
        C.amount(F.sum("balance")).alias("outstanding_balance")
    )
    patients = db.patient.select("patient_id", C.full_name().alias("patient_name"))
    return per_patient.join(patients, "patient_id").select(
        "patient_id", "patient_name", "outstanding_balance"
    )


def invoice_statement(db) -> DataFrame:
    """Every invoice of a known patient with stored amounts and remaining balance, by creation."""
    patients = db.patient.select("patient_id", C.full_name().alias("patient"))
    return (
        db.invoice.join(patients, "patient_id")
        .select(
            "invoice_id",
            "patient",
            "subtotal",
            "discount",
            "tax",
            "total_amount",
            "amount_paid",
            (F.col("total_amount") - F.col("amount_paid"))
            .cast(schema.T.DecimalType(11, 2))
            .alias("balance_remaining"),
            "status",
            "created_at",
        )
        .orderBy("created_at")
        .drop("created_at")
    )
