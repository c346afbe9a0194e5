"""Loading tables of several files, one of which is not as declared."""

from __future__ import annotations

import pytest

from carepulse import schema
from carepulse.sources.tables import load_tables
from tests.frames import table

ROOMS = [{"room_id": f"r{k}", "location_id": "L1", "room_number": str(k), "room_type": "exam", "capacity": k, "is_active": k % 2 == 0} for k in range(4)]


def write_parts(folder, *parts):
    for part in parts:
        part.coalesce(1).write.mode("append").parquet(f"{folder}/room.parquet")


@pytest.mark.parametrize("turned", [False, True])
@pytest.mark.parametrize("change, said", [
    (lambda df: df.drop("capacity"), "missing column capacity"),
    (lambda df: df.drop("is_active"), "missing column is_active"),
    (lambda df: df.drop("created_at", "room_type"), "missing column room_type; missing column created_at"),
    (lambda df: df.withColumn("capacity", df.capacity.cast("string")), "different types"),
])
def test_a_part_file_that_differs_fails_the_load_wherever_it_stands(spark, tmp_path, change, said, turned):
    rooms = table(spark, "room", ROOMS)
    parts = [rooms, change(rooms)]
    write_parts(tmp_path, *(parts[::-1] if turned else parts))
    with pytest.raises(ValueError, match=said):
        load_tables(spark, str(tmp_path), ["room"], register=False)


def test_parts_with_nulls_unlikely_values_and_no_rows_load(spark, tmp_path):
    odd = [{"room_id": "r9"}, {"room_id": "r10", "capacity": -32768, "is_active": False}]
    write_parts(tmp_path, table(spark, "room", ROOMS), table(spark, "room", odd), table(spark, "room", []))
    assert load_tables(spark, str(tmp_path), ["room"]).room.count() == 6
    assert spark.sql("SELECT count(*) FROM room WHERE capacity < 0").first()[0] == 1


def test_every_declared_type_is_checked(spark, data_root):
    tables = load_tables(spark, f"{data_root}/odd", register=False)
    assert {t: tables[t].columns for t in schema.TABLES} == {t: schema.columns(t) for t in schema.TABLES}
