"""The streaming jobs end where the batch rules end, across micro-batches and a restart."""

from __future__ import annotations

import os
import random

import pytest
from carepulse.plans import jobs

from .frames import money, table, ts


def _invoices(spark):
    return table(spark, "invoice", [
        {"invoice_id": f"i{n}", "appointment_id": f"v{n}", "patient_id": "p1",
         "subtotal": money(t), "discount": money(0), "tax": money(0), "total_amount": money(t),
         "amount_paid": money(0), "status": s}
        for n, (t, s) in enumerate([("100", "issued"), ("250", "issued"), ("80", "voided"),
                                    ("40", "paid"), ("60", "collections")])
    ])


def _payment_rows(seed=5, n=90):
    rng = random.Random(seed)
    rows = []
    for seq in range(1, n + 1):
        rows.append({
            "seq": seq, "payment_id": f"pay-{rng.randint(1, 70)}",
            "invoice_id": rng.choice(["i0", "i0", "i1", "I1", "i2", "i3", "i4", "zz"]),
            "amount": money(rng.choice(["10", "35", "60", "0"])),
            "payment_method": rng.choice(["cash", "refund", "ach", "gift"]),
            "payment_date": ts("2025-05-01T00:00:00"),
        })
    return rows


def _write_parts(spark, rows, folder, parts, schema_table, start=0):
    size = (len(rows) + parts - 1) // parts
    for i in range(parts):
        chunk = rows[i * size:(i + 1) * size]
        table(spark, schema_table, chunk).coalesce(1).write.parquet(f"{folder}/part-{start + i:03d}")


def _state_rows(query):
    """How many entries the keyed steps of a drained query keep."""
    return [op.numRowsTotal for p in query.recentProgress for op in p.stateOperators]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stream_jobs_end_where_batch_jobs_end(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    for streamed, batch in [(jobs.stream_payment_ledger, jobs.admit_payments),
                            (jobs.stream_invoice_totals, jobs.apply_service_changes)]:
        got, want = streamed(spark, path), batch(spark, path)
        assert got.columns == want.columns
        assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()
