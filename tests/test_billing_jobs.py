"""Billing jobs that rebuild, reverse or repeat what was done before, on small tables written by the test."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from carepulse import schema
from carepulse.plans import jobs
from carepulse.sources.inserts import filled_columns, insert_rows
from carepulse.sources.snapshots import read_snapshot, write_snapshot
from carepulse.sources.tables import Tables

from .frames import money, table, ts


def _invoice(key, visit, total="0", paid="0", status="issued", **own):
    return {"invoice_id": key, "appointment_id": visit, "patient_id": "p1", "subtotal": money(total), "discount": money(0), "tax": money(0),
            "total_amount": money(total), "amount_paid": money(paid), "status": status, **own}


def _line(key, visit, price, quantity=1):
    return {"appointment_service_id": key, "appointment_id": visit, "service_id": "s1", "quantity": quantity, "unit_price": money(price)}


def _payment(seq, invoice, amount, method="cash", day="2026-02-01"):
    return {"seq": seq, "payment_id": f"pay{seq}", "invoice_id": invoice, "amount": money(amount), "payment_method": method, "payment_date": ts(day)}


@pytest.mark.parametrize("job", [jobs.apply_service_changes, jobs.billing_close])
def test_a_feed_applied_again_changes_nothing(spark, tmp_path, monkeypatch, job):
    change = lambda seq, op, quantity: {"seq": seq, "op": op, "appointment_service_id": "l1", "appointment_id": "v1", "service_id": "s1",
                                        "quantity": quantity, "unit_price": money(10), "changed_at": ts("2026-07-02")}
    # The update comes before its line exists, so only the insert counts.
    feed = [change(1, "update", 5), change(2, "insert", 1)]
    tables = {"appointment_service": table(spark, "appointment_service", []), "line_change": table(spark, "line_change", feed),
              "invoice": table(spark, "invoice", [_invoice("i1", "v1")]), "payment": table(spark, "payment", [])}
    write_snapshot(spark, tables, f"{tmp_path}/0")

    def run(number: int) -> tuple:
        monkeypatch.setattr(jobs, "new_run_dir", lambda spark, name: f"{tmp_path}/run{number}")
        result = job(spark, f"{tmp_path}/{number}").collect()
        new = read_snapshot(spark, f"{tmp_path}/run{number}/snapshot")
        applied = spark.read.parquet(f"{tmp_path}/run{number}/snapshot/applied_changes.parquet")
        # The next run starts from the new snapshot and is given the same feed and payments.
        write_snapshot(spark, {**tables, "appointment_service": new.appointment_service, "invoice": new.invoice, "applied_changes": applied}, f"{tmp_path}/{number + 1}")
        return [(r.subtotal, r.total_amount) for r in result], [(r.quantity, r.unit_price) for r in new.appointment_service.collect()]

    assert run(0) == run(1) == run(2) == ([(money(10), money(10))], [(1, money(10))])


def test_inserts_fill_defaults_and_keep_their_keys(spark, data_root, tmp_path):
    db = Tables(spark, f"{data_root}/odd")
    batches = {t: db[t].drop(schema.key_column(t), *schema.defaults(t)) for t in schema.DEFAULTS}
    written = insert_rows(spark, batches, "2026-07-01T00:00:00Z", f"{tmp_path}/new")
    report = {(r.table_name, r.column_name): (r.filled_rows, r.distinct_values) for r in filled_columns(batches, written).collect()}
    assert len(report) == 2 * len(batches) + sum(len(own) for own in schema.DEFAULTS.values())
    for t in batches:
        n = db[t].count()
        assert report[t, schema.key_column(t)] == (n, n) and report[t, "created_at"] == (n, 1)
        # Ids are written in lower case, everything else as given.
        given = [F.lower(c.name).alias(c.name) if c.uuid else F.col(c.name) for c in schema.TABLES[t] if c.name in batches[t].columns]
        assert written[t].select(given).exceptAll(db[t].select(given)).isEmpty()
    row = written.lab_order.first()
    assert (row.priority, row.status, row.ordered_at) == ("routine", "ordered", row.created_at)
