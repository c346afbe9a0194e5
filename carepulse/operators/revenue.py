"""Revenue, ranking and rate reports over visits, service lines, invoices and payments.

Every report aggregates its fact table before joining dimensions, so joins see one row per
key rather than one per fact, and ranks run only after the data is reduced to one row per doctor.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carepulse import schema
from carepulse.functions import columns as C
from carepulse.functions.dimensions import services, sites
from carepulse.functions.ranking import rank_all, rank_top

# Margin added around a local-date range when filtering raw UTC instants, so the filter can be
# pushed to the Parquet scan: no zone is more than 14 hours from UTC.
_ZONE_MARGIN = dt.timedelta(days=1)


def _date(d) -> dt.date:
    if isinstance(d, dt.datetime):
        return d.date()
    if isinstance(d, dt.date):
        return d
    return dt.date.fromisoformat(str(d))


def _instant(ts) -> dt.datetime:
    if isinstance(ts, dt.datetime):
        return ts if ts.tzinfo else ts.replace(tzinfo=dt.timezone.utc)
    text = str(ts).replace("Z", "+00:00")
    out = dt.datetime.fromisoformat(text)
    return out if out.tzinfo else out.replace(tzinfo=dt.timezone.utc)


def _utc_literal(ts: dt.datetime):
    """A timestamp literal for an instant, independent of the session zone."""
    return F.lit(ts.astimezone(dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S.%f+00:00")).cast(
        "timestamp"
    )


def revenue_by_service_type(db) -> DataFrame:
    """Monthly service-line count and revenue per service category over live visits.

    ``month`` is the first day of the visit site's local month; future visits count. Categories
    are ``service_type`` exactly as stored. Revenue is quantity times line price, before
    discount and tax; every line counts, repeated ones too.
    """
    visits = db.appointment.filter(C.live()).select("appointment_id", "location_id", "scheduled_at")
    lines = db.appointment_service.select("appointment_id", "service_id", "quantity", "unit_price")
    rows = (
        lines.join(visits, "appointment_id")
        .join(services(db, "service_id", "service_type"), "service_id")
        .join(sites(db, "location_id", "timezone"), "location_id")
    )
    return (
        rows.groupBy(
            F.trunc(C.local_date("scheduled_at", F.col("timezone")), "month").alias("month"),
            F.col("service_type").alias("service_category"),
        )
        .agg(
            F.count(F.lit(1)).alias("total_services"),
            C.amount(F.sum(C.line_amount())).alias("total_revenue"),
        )
        .orderBy(F.col("month"), F.col("total_revenue").desc(), F.col("service_category"))
    )


def _invoices_per_visit(db, exclude_voided: bool, visits: DataFrame | None = None) -> DataFrame:
    """Number and total of invoices per visit; only those of ``visits`` are read on, if given."""
    inv = db.invoice
    if visits is not None:
        inv = inv.join(visits.select("appointment_id"), "appointment_id", "left_semi")
    if exclude_voided:
        inv = inv.filter(F.col("status") != "voided")
    return inv.groupBy("appointment_id").agg(
        F.count(F.lit(1)).alias("n_invoices"), F.sum("total_amount").alias("billed")
    )


def doctor_leaderboard(db, start_date, end_date, by_visit: bool = False) -> DataFrame:
    """Rank every active doctor by billed invoice totals of live visits in a date range.

    By default a visit is dated in the doctor's home site's zone (doctors without a home site
    get no visits), and a visit with several non-voided invoices counts once per invoice.
    ``by_visit=True`` dates visits in the visit site's zone and counts each visit once.
    """
    start, end = _date(start_date), _date(end_date)
    doctors = db.doctor.filter(F.col("is_active")).select(
        "doctor_id", "first_name", "last_name", "specialty", F.col("location_id").alias("home_id")
    )
    home = sites(db, F.col("location_id").alias("home_id"), F.col("name").alias("primary_location"),
                 F.col("timezone").alias("home_tz"))
    doctors = doctors.join(home, "home_id", "left")

    lo = dt.datetime.combine(start - _ZONE_MARGIN, dt.time(), dt.timezone.utc)
    hi = dt.datetime.combine(end + 2 * _ZONE_MARGIN, dt.time(), dt.timezone.utc)
    visits = db.appointment.filter(
        C.live()
        & (F.col("scheduled_at") >= _utc_literal(lo))
        & (F.col("scheduled_at") < _utc_literal(hi))
    ).select("appointment_id", "doctor_id", "scheduled_at", "location_id")
    if by_visit:
        visits = visits.join(sites(db, "location_id", F.col("timezone").alias("tz")), "location_id")
    else:
        tz = doctors.filter(F.col("home_tz").isNotNull()).select(
            "doctor_id", F.col("home_tz").alias("tz")
        )
        visits = visits.join(tz, "doctor_id")
    visits = visits.filter(
        C.local_date("scheduled_at", F.col("tz")).between(F.lit(start), F.lit(end))
    )
    billed = visits.join(_invoices_per_visit(db, exclude_voided=True, visits=visits), "appointment_id", "left")
    if by_visit:
        visit_count = F.count_distinct("appointment_id")
    else:
        visit_count = F.sum(F.greatest(F.coalesce(F.col("n_invoices"), F.lit(0)), F.lit(1)))
    per_doctor = billed.groupBy("doctor_id").agg(
        visit_count.cast("long").alias("total_appointments"),
        F.sum("billed").alias("billed"),
    )
    out = doctors.join(per_doctor, "doctor_id", "left").select(
        C.full_name().alias("doctor_name"),
        "specialty",
        "primary_location",
        F.coalesce(F.col("total_appointments"), F.lit(0)).cast("long").alias("total_appointments"),
        C.amount(F.coalesce(F.round(F.col("billed"), 2), F.lit(0))).alias("total_billed"),
    )
    ranked = rank_all(out, [F.col("total_billed").desc()], "revenue_rank")
    return ranked.select("revenue_rank", *out.columns).orderBy("revenue_rank")


def no_show_rates(db) -> DataFrame:
    """Monthly share of cancelled and missed visits per doctor and visit site (UTC months)."""
    visits = db.appointment.select(
        "doctor_id",
        "location_id",
        F.year(C.utc_wall("scheduled_at")).alias("year"),
        F.month(C.utc_wall("scheduled_at")).alias("month"),
        "status",
    )
    counts = visits.groupBy("doctor_id", "location_id", "year", "month").agg(
        F.count(F.lit(1)).alias("total_appointments"),
        F.count_if(F.col("status").isin(*schema.NOT_LIVE_STATUSES)).alias("cancelled_appointments"),
    )
    doctors = db.doctor.select("doctor_id", "first_name", "last_name", "specialty")
    pct = F.round(
        F.col("cancelled_appointments").cast("decimal(20,0)") * 100 / F.col("total_appointments"), 0
    )
    return (
        counts.join(doctors, "doctor_id")
        .join(sites(db, "location_id", F.col("name").alias("location_name")), "location_id")
        .select(
            "location_name",
            F.col("year").cast("int"),
            F.col("month").cast("int"),
            C.full_name().alias("doctor_name"),
            "specialty",
            F.col("total_appointments").cast("long"),
            F.col("cancelled_appointments").cast("long"),
            pct.cast("int").alias("no_show_percentage"),
            "doctor_id",
        )
        .orderBy("year", "month", "location_name", "doctor_id")
        .drop("doctor_id")
    )


def cancellation_rates(db) -> DataFrame:
    """Monthly share of cancelled visits per doctor and site, unrounded; missed visits not counted."""
    visits = db.appointment.select(
        "doctor_id",
        "location_id",
        F.year(C.utc_wall("scheduled_at")).cast("int").alias("year"),
        F.month(C.utc_wall("scheduled_at")).cast("int").alias("month"),
        "status",
    )
    out = visits.groupBy("doctor_id", "location_id", "year", "month").agg(
        F.count(F.lit(1)).alias("total_appointments"),
        F.count_if(F.col("status") == "cancelled").alias("cancelled_appointments"),
    )
    return out.withColumn(
        "no_show_percentage",
        F.col("cancelled_appointments").cast("double") * 100.0 / F.col("total_appointments"),
    )


def appointment_counts(db) -> DataFrame:
    """Number of visits of any status per doctor found in the visits."""
    return db.appointment.groupBy("doctor_id").agg(
        F.count(F.lit(1)).cast("long").alias("total_appointments")
    )


def _month_bounds(as_of: dt.datetime) -> tuple[dt.date, dt.date, dt.date]:
    this_start = as_of.astimezone(dt.timezone.utc).date().replace(day=1)
    last_start = (this_start - dt.timedelta(days=1)).replace(day=1)
    next_start = (this_start + dt.timedelta(days=32)).replace(day=1)
    return last_start, this_start, next_start


def _doctor_month_revenue(db, as_of: dt.datetime) -> DataFrame:
    """This and last month's line revenue per doctor, months taken in the visit site's zone."""
    last_start, this_start, next_start = _month_bounds(as_of)
    lo = dt.datetime.combine(last_start - _ZONE_MARGIN, dt.time(), dt.timezone.utc)
    hi = dt.datetime.combine(next_start + _ZONE_MARGIN, dt.time(), dt.timezone.utc)
    visits = db.appointment.filter(
        C.live()
        & (F.col("scheduled_at") >= _utc_literal(lo))
        & (F.col("scheduled_at") < _utc_literal(hi))
    ).select("appointment_id", "doctor_id", "location_id", "scheduled_at")
    visits = visits.join(sites(db, "location_id", "timezone"), "location_id").select(
        "appointment_id",
        "doctor_id",
        F.trunc(C.local_date("scheduled_at", F.col("timezone")), "month").alias("m"),
    ).filter(F.col("m").isin(F.lit(this_start), F.lit(last_start)))
    lines = db.appointment_service.select("appointment_id", C.line_amount().alias("revenue"))
    rows = visits.join(lines, "appointment_id")
    return rows.groupBy("doctor_id").agg(
        F.sum(F.when(F.col("m") == F.lit(this_start), F.col("revenue"))).alias("this_m"),
        F.sum(F.when(F.col("m") == F.lit(last_start), F.col("revenue"))).alias("last_m"),
    )


def doctor_growth(db, as_of, k: int = 10, rank_by: str = "revenue") -> DataFrame:
    """Top ``k`` doctors by this month's line revenue, compared with last month's.

    ``rank_by="growth"`` ranks and picks by month-over-month growth instead, doctors without
    growth (no revenue last month) after all others.
    """
    as_of = _instant(as_of)
    revenue = _doctor_month_revenue(db, as_of)
    doctors = db.doctor.filter(F.col("is_active")).select(
        "doctor_id", "first_name", "last_name", "specialty", "location_id"
    ).join(sites(db, "location_id"), "location_id", "left_semi")
    money = "decimal(18,2)"
    this_m = F.round(F.coalesce(F.col("this_m"), F.lit(0)), 2).cast(money)
    last_m = F.round(F.coalesce(F.col("last_m"), F.lit(0)), 2).cast(money)
    rows = (
        doctors.join(revenue, "doctor_id")
        .select(
            "doctor_id",
            C.full_name().alias("doctor_name"),
            "specialty",
            this_m.alias("this_m"),
            last_m.alias("last_m"),
        )
        .filter(F.col("this_m") > 0)
    )
    growth = F.when(
        F.col("last_m") != 0,
        F.round((F.col("this_m") - F.col("last_m")) * 100 / F.col("last_m"), 1),
    )
    rows = rows.select(
        "doctor_id",
        "doctor_name",
        "specialty",
        C.amount(F.col("this_m")).alias("revenue_this_month"),
        C.amount(F.col("last_m")).alias("revenue_last_month"),
        C.amount(F.col("this_m") - F.col("last_m")).alias("revenue_delta"),
        growth.cast("decimal(20,1)").alias("growth_pct"),
    )
    if rank_by == "growth":
        order = [F.col("growth_pct").desc_nulls_last()]
    elif rank_by == "revenue":
        order = [F.col("revenue_this_month").desc()]
    else:
        raise ValueError(f"rank_by must be 'revenue' or 'growth', not {rank_by!r}")
    tie_break = [F.col("doctor_id")]
    ranked = rank_top(rows, order, k, "revenue_rank", tie_break)
    return ranked.orderBy(*order, *tie_break).drop("doctor_id")


def top_prescribers(db, k: int = 3) -> DataFrame:
    """Per home site, the active doctors with the most prescriptions, ties kept (rank <= k)."""
    counts = db.prescription.groupBy("doctor_id").agg(
        F.count(F.lit(1)).alias("total_prescriptions")
    )
    doctors = db.doctor.filter(F.col("is_active")).select(
        "doctor_id", "first_name", "last_name", "specialty", "location_id"
    )
    rows = (
        counts.join(doctors, "doctor_id")
        .join(sites(db, "location_id", F.col("name").alias("location_name")), "location_id")
    )
    rank = F.rank().over(
        Window.partitionBy("location_id").orderBy(F.col("total_prescriptions").desc())
    )
    return (
        rows.withColumn("location_rank", rank.cast("int"))
        .filter(F.col("location_rank") <= k)
        .select(
            "location_name",
            C.full_name().alias("doctor_name"),
            "specialty",
            F.col("total_prescriptions").cast("long"),
            "location_rank",
        )
        .orderBy("location_name", "location_rank")
    )


def prescribers_at_location(db, location_name: str, k: int = 3, descending: bool = False) -> DataFrame:
    """At one site, the ``k`` doctors with the fewest (or most) visit-linked prescriptions.

    Prescriptions count under the prescribing doctor and the linked visit's site; those without
    a matching visit are skipped.
    """
    site = sites(db, "location_id", "name").filter(F.col("name") == location_name).select(
        "location_id"
    )
    visits = db.appointment.select("appointment_id", "location_id").join(site, "location_id",
                                                                          "left_semi")
    counts = (
        db.prescription.filter(F.col("appointment_id").isNotNull())
        .select("appointment_id", "doctor_id")
        .join(visits, "appointment_id")
        .groupBy("doctor_id", "location_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    order = F.col("n").desc() if descending else F.col("n").asc()
    return counts.orderBy(order, F.col("doctor_id")).limit(k).select("doctor_id")


def doctor_revenue_rank(db) -> DataFrame:
    """All-time invoice totals per visit doctor, voided included, ranked with shared ranks."""
    per_visit = _invoices_per_visit(db, exclude_voided=False)
    totals = (
        per_visit.join(db.appointment.select("appointment_id", "doctor_id"), "appointment_id")
        .groupBy("doctor_id")
        .agg(C.amount(F.sum("billed")).alias("total_revenue"))
    )
    return rank_all(totals, [F.col("total_revenue").desc()], "doctor_rank")


def doctor_revenue_position(db) -> DataFrame:
    """Invoice totals per doctor where the invoice's patient is the visit's, unique positions."""
    per_visit = db.invoice.groupBy("appointment_id", "patient_id").agg(
        F.sum("total_amount").alias("billed")
    )
    totals = (
        per_visit.join(
            db.appointment.select("appointment_id", "patient_id", "doctor_id"),
            ["appointment_id", "patient_id"],
        )
        .groupBy("doctor_id")
        .agg(C.amount(F.sum("billed")).alias("total_revenue"))
    )
    return rank_all(totals, [F.col("total_revenue").desc(), F.col("doctor_id")], "rank",
                    unique=True)


def invoiced_revenue_by_month(db, once_per_invoice: bool = False) -> DataFrame:
    """Invoice totals by month-of-year of issue (UTC, years merged).

    By default an invoice counts once per service line of its visit (lines with an existing
    service); ``once_per_invoice=True`` counts each invoice of an existing visit once.
    """
    inv = db.invoice.select("appointment_id", "issued_at", "total_amount")
    visits = db.appointment.select("appointment_id")
    if once_per_invoice:
        rows = inv.join(visits, "appointment_id", "left_semi").withColumn("weight", F.lit(1))
    else:
        lines = (
            db.appointment_service.select("appointment_id", "service_id")
            .join(services(db, "service_id"), "service_id", "left_semi")
            .groupBy("appointment_id")
            .agg(F.count(F.lit(1)).alias("weight"))
        )
        rows = inv.join(visits, "appointment_id", "left_semi").join(lines, "appointment_id")
    return rows.groupBy(F.month(C.utc_wall("issued_at")).cast("int").alias("month")).agg(
        C.amount(F.sum(F.col("total_amount") * F.col("weight").cast("decimal(20,0)"))).alias(
            "total_revenue"
        )
    )


def distinct_payments(db) -> DataFrame:
    """Payments with copies of one ``payment_id`` kept once, keyed by lower-case invoice id."""
    return db.payment.dropDuplicates(["payment_id"]).withColumn(
        "invoice_key", C.uuid_key("invoice_id")
    )


def payment_growth(db, k: int = 10, first_month: int = 5, second_month: int = 6,
                   net_refunds: bool = False) -> DataFrame:
    """Doctors ranked by growth of payments between two month numbers (UTC, years merged).

    By default every method adds its amount, refunds too; ``net_refunds=True`` subtracts refunds.
    Doctors without first-month payments have null growth and come first.
    """
    pay = distinct_payments(db)
    signed = F.col("amount")
    if net_refunds:
        signed = F.when(F.col("payment_method") == "refund", -F.col("amount")).otherwise(
            F.col("amount")
        )
    m = F.month(C.utc_wall("payment_date"))
    per_invoice = pay.groupBy("invoice_key").agg(
        F.sum(F.when(m == first_month, signed)).alias("m1"),
        F.sum(F.when(m == second_month, signed)).alias("m2"),
    )
    invoices = db.invoice.select(
        C.uuid_key("invoice_id").alias("invoice_key"), "appointment_id"
    )
    per_doctor = (
        per_invoice.join(invoices, "invoice_key")
        .join(db.appointment.select("appointment_id", "doctor_id"), "appointment_id")
        .groupBy("doctor_id")
        .agg(
            C.amount(F.coalesce(F.sum("m1"), F.lit(0))).alias("first_month"),
            C.amount(F.coalesce(F.sum("m2"), F.lit(0))).alias("second_month"),
        )
    )
    growth = F.when(
        F.col("first_month") != 0,
        (F.col("second_month") - F.col("first_month")).cast("double")
        / F.col("first_month").cast("double")
        * 100.0,
    )
    return (
        per_doctor.withColumn("growth_rate", growth)
        .orderBy(F.col("growth_rate").desc_nulls_first(), F.col("doctor_id"))
        .limit(k)
    )
