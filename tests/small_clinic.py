"""A small clinic made up for tests: ten visits, each with its own patient, and what they cost."""

from __future__ import annotations

from pyspark.sql import SparkSession

from carepulse.sources.tables import Tables
from tests.frames import money, table, ts

PRICES = {"s1": 250, "s2": 150, "s3": 120, "s10": 200, "s4": 85, "s5": 55, "s6": 65, "s9": 45, "s7": 180, "s8": 95}
KINDS = {"s4": "lab", "s5": "lab", "s6": "lab", "s9": "lab", "s7": "imaging", "s8": "procedure"}
# Visit: doctor, site, room, start, minutes, mode, status, services.
VISITS = {
    1: ("d1", "L1", "r1", "2025-05-12T09:00", 60, "in_person", "completed", "s1 s5 s4"),
    2: ("d3", "L2", None, "2025-05-14T10:00", 30, "telehealth", "completed", "s3"),
    3: ("d2", "L1", "r2", "2025-05-20T14:00", 45, "in_person", "completed", "s2 s8 s6"),
    4: ("d4", "L2", None, "2025-05-21T11:00", 30, "telehealth", "completed", "s3 s9"),
    5: ("d1", "L1", "r1", "2025-05-28T09:30", 30, "in_person", "completed", "s10"),
    6: ("d3", "L2", "r5", "2025-06-02T08:30", 60, "in_person", "completed", "s1 s5 s7"),
    7: ("d3", "L2", None, "2026-06-10T09:00", 30, "telehealth", "confirmed", ""),
    8: ("d2", "L1", "r2", "2026-06-12T14:30", 45, "in_person", "confirmed", ""),
    9: ("d4", "L2", None, "2025-06-05T10:00", 30, "telehealth", "cancelled", ""),
    10: ("d1", "L1", "r1", "2025-06-04T10:00", 30, "in_person", "completed", "s2 s5"),
}
# Invoice: subtotal, discount, tax, paid, status.
INVOICES = {1: (390, 0, 0, 390, "paid"), 2: (120, 0, 0, 120, "paid"), 3: (310, 0, 0, 248, "partially_paid"), 4: (165, 16.5, 0, 148.5, "paid"),
            5: (200, 0, 15, 100, "partially_paid"), 6: (485, 0, 0, 388, "partially_paid"), 10: (205, 0, 0, 150, "partially_paid")}
PAYMENTS = [(1, 312, "2025-05-26T00:00"), (1, 78, "2025-05-28T10:15"), (2, 120, "2025-05-20T00:00"), (3, 248, "2025-05-27T00:00"), (4, 148.5, "2025-05-21T12:00"),
            (5, 100, "2025-05-28T11:00"), (6, 388, "2025-06-09T00:00"), (10, 205, "2025-06-05T09:00"), (10, -55, "2025-06-10T11:00")]
# Doctor: home site, weekdays (0 is Sunday), first and last hour, blocked.
SLOTS = {"d1": ("L1", [1, 3, 5], 9, 12, False), "d2": ("L1", [2, 4], 13, 17, False), "d3": ("L2", [1, 2, 3, 4, 5], 8, 17, False), "d4": ("L2", [5], 8, 17, True)}


def local(text: str):
    """An instant by the clinic's summer clocks."""
    return ts(text + "-07:00")


def small_clinic(spark: SparkSession) -> Tables:
    sites, rooms = ("L1", "L2"), {f"r{k}": "L1" if k < 5 else "L2" for k in range(1, 8)}
    rows = {
        "clinic_location": [{"location_id": k, "name": k, "timezone": "America/Los_Angeles", "is_active": True} for k in sites],
        "room": [{"room_id": k, "location_id": at, "room_number": k, "is_active": True} for k, at in rooms.items()],
        "doctor": [{"doctor_id": d, "first_name": d, "last_name": "Roe", "specialty": "GP", "location_id": own[0], "is_active": True} for d, own in SLOTS.items()],
        "doctor_availability": [
            {"availability_id": f"{d}-{day}", "doctor_id": d, "location_id": site, "day_of_week": day, "slot_start": a * 3600, "slot_end": b * 3600, "is_booked": False, "is_blocked": blocked}
            for d, (site, days, a, b, blocked) in SLOTS.items() for day in days],
        "patient": [{"patient_id": f"p{k}", "first_name": f"p{k}", "last_name": "Lee"} for k in VISITS],
        "service": [{"service_id": s, "name": s, "service_type": KINDS.get(s, "consultation"), "duration_mins": 30, "base_price": money(p), "is_active": True} for s, p in PRICES.items()],
        "appointment": [{"appointment_id": f"v{k}", "patient_id": f"p{k}", "doctor_id": d, "location_id": site, "room_id": room, "scheduled_at": local(at), "duration_mins": n, "mode": mode, "status": status}
                        for k, (d, site, room, at, n, mode, status, _) in VISITS.items()],
        "appointment_service": [{"appointment_service_id": f"v{k}-{s}", "appointment_id": f"v{k}", "service_id": s, "quantity": 1, "unit_price": money(PRICES[s])}
                                for k, v in VISITS.items() for s in v[-1].split()],
        "prescription": [{"prescription_id": f"x{k}", "patient_id": f"p{k}", "doctor_id": VISITS[k][0], "appointment_id": f"v{k}"} for k in (1, 2, 3, 4, 10)],
        "invoice": [{"invoice_id": f"i{k}", "appointment_id": f"v{k}", "patient_id": f"p{k}", "subtotal": money(sub), "discount": money(less), "tax": money(tax),
                     "total_amount": money(sub - less + tax), "amount_paid": money(paid), "status": status, "issued_at": local(VISITS[k][3][:11] + "17:00")}
                    for k, (sub, less, tax, paid, status) in INVOICES.items()],
        "payment": [{"payment_id": f"m{n}", "invoice_id": f"i{k}", "amount": money(abs(sum_)), "payment_method": "cash" if sum_ > 0 else "refund", "payment_date": local(at), "seq": n}
                    for n, (k, sum_, at) in enumerate(PAYMENTS)],
    }
    return Tables.of(spark, **{name: table(spark, name, own) for name, own in rows.items()})
