"""Scheduling reports: open slots, utilisation, schedules and double bookings."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepulse.functions import columns as C
from carepulse.functions.dimensions import sites
from carepulse.functions.intervals import overlapping_pairs, spans_meeting
from carepulse.operators.revenue import _date, _instant, _utc_literal

# Zone in which the standard utilisation report picks its report days.
REPORT_DAY_ZONE = "America/Los_Angeles"
# Bucket widths of the overlap joins: one hour, in microseconds and in seconds.
HOUR_MICROS = 3_600_000_000
HOUR_SECONDS = 3_600
# Longest visit a SMALLINT of minutes can hold, plus a day: bounds how early an overlapping
# visit can start, so the visit scan can be pruned by date.
_LONGEST_VISIT = dt.timedelta(minutes=32767) + dt.timedelta(days=1)


def _on_each_date(slots: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """One row per slot and ``calendar_date`` from ``start`` to ``end`` on the slot's weekday.

    A reversed range gives no rows.
    """
    first = F.date_add(F.lit(start), F.pmod(F.col("day_of_week") - F.lit(start.isoweekday() % 7), F.lit(7)).cast("int"))
    dates = F.when(first <= F.lit(end), F.sequence(first, F.greatest(first, F.lit(end)), F.expr("INTERVAL 7 DAYS")))
    return slots.select("*", F.explode(dates).alias("calendar_date"))


def _open_slots(db, min_hours, doctor_id=None) -> DataFrame:
    slots = db.doctor_availability.filter(
        ~F.col("is_booked")
        & ~F.col("is_blocked")
        & (F.col("slot_end") > F.col("slot_start"))
        & ((F.col("slot_end") - F.col("slot_start")) >= F.lit(float(min_hours) * 3600))
        & F.col("day_of_week").between(0, 6)
    )
    if doctor_id is not None:
        slots = slots.filter(F.col("doctor_id") == doctor_id)
    return slots


def available_slots(db, start_date, end_date, min_hours=2, doctor_id=None) -> DataFrame:
    """Expand open weekly slots over a date range into dated slot rows.

    A slot is open when neither booked nor blocked and at least ``min_hours`` long. It matches
    every date of the range whose weekday is its ``day_of_week``; its one-off ``slot_date`` is
    not consulted and existing visits are not consulted. ``doctor_id=None`` means all doctors.
    """
    slots = _open_slots(db, min_hours, doctor_id)
    return _on_each_date(slots, _date(start_date), _date(end_date)).select(
        "doctor_id", "availability_id", "slot_start", "slot_end", "calendar_date"
    )


def available_slots_unbooked(db, start_date, end_date, min_hours=2, doctor_id=None) -> DataFrame:
    """Open slots that honour one-off dates and exclude times taken by the doctor's live visits.

    A dated slot matches only its own date (when in range and on its weekday). A slot-date row
    is dropped when a live visit of the same doctor, at any site, overlaps the slot's span,
    taken as wall-clock time in the slot site's zone; touching does not overlap.
    """
    start, end = _date(start_date), _date(end_date)
    slots = _open_slots(db, min_hours, doctor_id)
    cand = _on_each_date(slots, start, end).filter(
        F.col("slot_date").isNull() | (F.col("slot_date") == F.col("calendar_date"))
    )
    cand = cand.join(sites(db, "location_id", "timezone"), "location_id")
    midnight = F.col("calendar_date").cast("timestamp_ntz")
    cand = cand.select(
        "doctor_id",
        "availability_id",
        "slot_start",
        "slot_end",
        "calendar_date",
        F.unix_micros(
            C.instant_of_wall(midnight + F.make_dt_interval(secs=F.col("slot_start")),
                              F.col("timezone"))
        ).alias("span_start"),
        F.unix_micros(
            C.instant_of_wall(midnight + F.make_dt_interval(secs=F.col("slot_end")),
                              F.col("timezone"))
        ).alias("span_end"),
    )
    lo = dt.datetime.combine(start, dt.time(), dt.timezone.utc) - _LONGEST_VISIT
    hi = dt.datetime.combine(end, dt.time(), dt.timezone.utc) + dt.timedelta(days=3)
    visits = db.appointment.filter(
        C.live()
        & (F.col("scheduled_at") >= _utc_literal(lo))
        & (F.col("scheduled_at") < _utc_literal(hi))
    ).select(
        "doctor_id",
        F.unix_micros("scheduled_at").alias("v_start"),
        F.unix_micros(C.minutes_after("scheduled_at", "duration_mins")).alias("v_end"),
    )
    taken = (
        spans_meeting(
            cand.select("doctor_id", "availability_id", "calendar_date", "span_start", "span_end"),
            visits,
            ["doctor_id"],
            "span_start",
            "span_end",
            "v_start",
            "v_end",
            HOUR_MICROS,
        )
        .select("availability_id", "calendar_date")
    )
    return cand.join(taken, ["availability_id", "calendar_date"], "left_anti").select(
        "doctor_id", "availability_id", "slot_start", "slot_end", "calendar_date"
    )


def _clock(seconds: str) -> F.Column:
    """Seconds after midnight as 12-hour 'hh:mm AM' text."""
    h = (F.col(seconds) / 3600).cast("int")
    m = ((F.col(seconds) % 3600) / 60).cast("int")
    h12 = ((h + 11) % 12) + 1
    half = F.when((h % 24) < 12, F.lit("AM")).otherwise(F.lit("PM"))
    return F.format_string("%02d:%02d %s", h12, m, half)


def clinic_utilization(db, local_days: bool = False) -> DataFrame:
    """Booked versus available room-hours per site and day.

    Opening hours per site and weekday run from the earliest start to the latest end of its
    unblocked slots, gaps included; available hours are active rooms times opening hours. Report
    days are the dates with a live visit, taken in Los Angeles time by default or in each
    site's own zone with ``local_days=True``; booked hours are live in-person minutes on the
    site's local date. The percentage divides the already rounded hours.
    """
    hours = (
        db.doctor_availability.filter(~F.col("is_blocked"))
        .groupBy("location_id", "day_of_week")
        .agg(F.min("slot_start").alias("open_s"), F.max("slot_end").alias("close_s"))
    )
    rooms = (
        db.room.filter(F.col("is_active"))
        .groupBy("location_id")
        .agg(F.count(F.lit(1)).alias("active_rooms"))
    )
    site = sites(db, "location_id", F.col("name").alias("location_name"), "timezone")
    live_visits = db.appointment.filter(C.live())
    if local_days:
        days = live_visits.select("location_id", "scheduled_at").join(site, "location_id").select(
            "location_id", C.local_date("scheduled_at", F.col("timezone")).alias("report_date")
        )
    else:
        days = live_visits.select(
            "location_id", C.local_date("scheduled_at", REPORT_DAY_ZONE).alias("report_date")
        )
    days = days.distinct().withColumn("dow", C.weekday_sun0(F.col("report_date")))
    available = days.join(rooms, "location_id").join(
        hours,
        (days["location_id"] == hours["location_id"]) & (days["dow"] == hours["day_of_week"]),
    ).drop(hours["location_id"])
    avail_hrs = F.round(
        F.col("active_rooms").cast("decimal(20,0)")
        * (F.col("close_s") - F.col("open_s")).cast("decimal(20,0)")
        / F.lit(3600),
        2,
    )
    available = available.withColumn("available_room_hrs", avail_hrs.cast("decimal(20,2)"))

    booked = (
        live_visits.filter(F.col("mode") == "in_person")
        .select("location_id", "scheduled_at", "duration_mins")
        .join(site.select("location_id", "timezone"), "location_id")
        .groupBy("location_id",
                 C.local_date("scheduled_at", F.col("timezone")).alias("report_date"))
        .agg(F.sum("duration_mins").alias("mins"))
        .select(
            "location_id",
            "report_date",
            F.round(F.col("mins").cast("decimal(20,0)") / F.lit(60), 2)
            .cast("decimal(20,2)")
            .alias("booked_room_hrs"),
        )
    )
    out = available.join(booked, ["location_id", "report_date"], "left").join(
        site.select("location_id", "location_name"), "location_id"
    )
    booked_hrs = F.coalesce(F.col("booked_room_hrs"), F.lit(0).cast("decimal(20,2)"))
    pct = F.round(
        booked_hrs * 100 / F.when(F.col("available_room_hrs") != 0, F.col("available_room_hrs")), 1
    )
    return out.select(
        "location_name",
        "report_date",
        F.rpad(F.date_format("report_date", "EEEE"), 9, " ").alias("day_of_week"),
        _clock("open_s").alias("opens_at"),
        _clock("close_s").alias("closes_at"),
        F.col("active_rooms").cast("long"),
        "available_room_hrs",
        booked_hrs.cast("decimal(20,2)").alias("booked_room_hrs"),
        pct.cast("decimal(20,1)").alias("utilization_pct"),
    ).orderBy("report_date", "location_name")


def doctor_schedule(db, doctor_id=None) -> DataFrame:
    """All availability rows of one doctor, booked, blocked and malformed ones included.

    Without ``doctor_id`` the doctor with the smallest id among the availability rows is used;
    that id is found by a one-row aggregate joined back, not by collecting to the driver.
    """
    slots = db.doctor_availability
    if doctor_id is not None:
        return slots.filter(F.col("doctor_id") == doctor_id)
    first = slots.agg(F.min("doctor_id").alias("_pick"))
    return slots.join(F.broadcast(first), slots["doctor_id"] == F.col("_pick")).drop("_pick")


def latest_open_slot(db, earliest: bool = False) -> DataFrame:
    """One open slot per doctor.

    By default the latest by date then start time, undated slots first; ``earliest=True``
    picks the earliest, undated slots last. Found with a per-doctor min/max of an ordering
    struct, which combines partially before the shuffle.
    """
    slots = db.doctor_availability.filter(~F.col("is_booked") & ~F.col("is_blocked"))
    order = F.struct(
        F.col("slot_date").isNull().alias("undated"),
        F.col("slot_date"),
        F.col("slot_start"),
        F.col("availability_id"),
        F.col("slot_end"),
    )
    pick = F.min(order) if earliest else F.max(order)
    return slots.groupBy("doctor_id").agg(pick.alias("s")).select(
        F.col("s.availability_id").alias("open_slot_id"),
        "doctor_id",
        (F.col("s.slot_end") - F.col("s.slot_start")).cast("int").alias("duration"),
        F.col("s.slot_date").alias("slot_date"),
    )


def weekday_utilization(db) -> DataFrame:
    """Draft utilisation per site and schedule weekday from slots paired with visits.

    Every slot is paired with every visit of the same doctor and site (any status), or kept
    once unpaired; weekdays and dates are never compared. Visits are first reduced to a count
    and in-person minutes per doctor and site, so no pair is materialised: a slot's minutes
    count once per paired visit and every paired visit's minutes count once per slot.
    """
    per_pair = db.appointment.groupBy("doctor_id", "location_id").agg(
        F.count(F.lit(1)).alias("n_visits"),
        F.sum(F.when(F.col("mode") == "in_person", F.col("duration_mins"))).alias("in_person"),
    )
    slots = db.doctor_availability.select(
        "doctor_id", "location_id", "day_of_week", "slot_start", "slot_end"
    )
    rows = slots.join(per_pair, ["doctor_id", "location_id"], "left")
    weight = F.greatest(F.coalesce(F.col("n_visits"), F.lit(0)), F.lit(1)).cast("double")
    agg = rows.groupBy("location_id", "day_of_week").agg(
        F.sum((F.col("slot_end") - F.col("slot_start")).cast("double") / 60.0 * weight).alias(
            "available_time"
        ),
        F.coalesce(F.sum(F.col("in_person").cast("double")), F.lit(0.0)).alias("duration_mins"),
    )
    avail, used = F.col("available_time"), F.col("duration_mins")
    pct = (
        F.when(avail != 0, used / avail * 100.0)
        .when(used > 0, F.lit(float("inf")))
        .when(used < 0, F.lit(float("-inf")))
        .otherwise(F.lit(float("nan")))
    )
    return agg.withColumn("utilization_pct", pct)


def fixed_day_utilization(db, room_hours: int = 8) -> DataFrame:
    """Draft utilisation assuming ``room_hours`` per room, by site and exact start instant.

    Counts visits without a telehealth URL, any status. Booked minutes per room and instant are
    integer-divided by 60 before summing, and the percentage is 100 times an integer quotient.
    """
    visits = db.appointment.filter(F.col("telehealth_url").isNull())
    per_room = visits.groupBy("location_id", "room_id", "scheduled_at").agg(
        F.expr("sum(duration_mins) div 60").alias("booked")
    )
    per_start = per_room.groupBy("location_id", "scheduled_at").agg(
        (F.count(F.lit(1)) * room_hours).cast("long").alias("total_room_hours"),
        F.sum("booked").cast("long").alias("booked_hours"),
    )
    return per_start.withColumn(
        "utilization_pct",
        (F.expr("booked_hours div total_room_hours") * 100).cast("decimal(20,1)"),
    )


def slot_conflicts(db) -> DataFrame:
    """Pairs of booked slots of one doctor that overlap on the same (non-null) date."""
    slots = db.doctor_availability.filter(
        F.col("is_booked") & F.col("slot_date").isNotNull()
    ).select("availability_id", "doctor_id", "slot_date", "slot_start", "slot_end")
    pairs = overlapping_pairs(
        slots, ["doctor_id", "slot_date"], "availability_id", "slot_start", "slot_end",
        HOUR_SECONDS,
    )
    return pairs.select(
        F.col("a_availability_id").alias("appointment1"),
        F.col("b_availability_id").alias("appointment2"),
        F.lit("Overlapping Appointment").alias("status"),
    )


def appointment_conflicts(db) -> DataFrame:
    """Pairs of live visits that double-book a doctor or a room.

    Two visits conflict when each starts strictly before the other ends. ``appointment_1`` is
    the smaller id. Pairs are found per resource and hour bucket (see ``functions.intervals``).
    """
    visits = db.appointment.filter(C.live()).select(
        "appointment_id",
        "doctor_id",
        "room_id",
        F.unix_micros("scheduled_at").alias("s"),
        F.unix_micros(C.minutes_after("scheduled_at", "duration_mins")).alias("e"),
    )

    def shaped(pairs: DataFrame, kind: str, label) -> DataFrame:
        return pairs.select(
            F.lit(kind).alias("conflict_type"),
            F.col("a_appointment_id").alias("appointment_1"),
            F.col("b_appointment_id").alias("appointment_2"),
            label.alias("conflict_on"),
            F.timestamp_micros(F.col("a_s")).alias("appt_1_start"),
            F.timestamp_micros(F.col("a_e")).alias("appt_1_end"),
            F.timestamp_micros(F.col("b_s")).alias("appt_2_start"),
            F.timestamp_micros(F.col("b_e")).alias("appt_2_end"),
        )

    by_doctor = overlapping_pairs(
        visits, ["doctor_id"], "appointment_id", "s", "e", HOUR_MICROS
    ).join(db.doctor.select("doctor_id", "first_name", "last_name"), "doctor_id")
    by_room = overlapping_pairs(
        visits.filter(F.col("room_id").isNotNull()), ["room_id"], "appointment_id", "s", "e",
        HOUR_MICROS,
    )
    rooms = db.room.select("room_id", "location_id", "room_number").join(
        sites(db, "location_id", F.col("name").alias("site_name")), "location_id"
    )
    by_room = by_room.join(rooms, "room_id")
    room_label = F.concat(F.col("site_name"), F.lit(" — Room "), F.col("room_number"))
    return (
        shaped(by_doctor, "doctor", C.full_name())
        .unionByName(shaped(by_room, "room", room_label))
        .orderBy("conflict_type", "appt_1_start")
    )


def upcoming_appointments(db, as_of) -> DataFrame:
    """Live visits strictly after ``as_of`` with patient, doctor, site and room, by time."""
    as_of = _instant(as_of)
    visits = db.appointment.filter(
        C.live() & (F.col("scheduled_at") > _utc_literal(as_of))
    ).select("appointment_id", "scheduled_at", "mode", "status", "patient_id", "doctor_id",
             "location_id", "room_id")
    patients = db.patient.select(
        "patient_id", C.full_name().alias("patient_name")
    )
    doctors = db.doctor.select("doctor_id", C.full_name().alias("doctor_name"))
    rooms = db.room.select("room_id", "room_number")
    return (
        visits.join(patients, "patient_id")
        .join(doctors, "doctor_id")
        .join(sites(db, "location_id", F.col("name").alias("location_name")), "location_id")
        .join(rooms, "room_id", "left")
        .select("appointment_id", "scheduled_at", "mode", "status", "patient_name",
                "doctor_name", "location_name", "room_number")
        .orderBy("scheduled_at")
    )
