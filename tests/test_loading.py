"""Loading the source tables: fixed schemas, quarantine, repeatable counts."""

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from marquee.plans import loading
from marquee.sources.tables import SchemaMismatch, read_table


def test_load_counts_add_up_and_repeat(spark, odd, tmp_path):
    first = {r.table_name: r for r in loading.load_venue_tables(spark, odd, str(tmp_path / "a")).collect()}
    again = {r.table_name: r for r in loading.load_venue_tables(spark, odd, str(tmp_path / "b")).collect()}
    assert first == again and len(first) == 12
    for r in first.values():
        assert r.rows_read == r.rows_loaded + r.rows_quarantined
        assert r.rows_read == pq.read_metadata(os.path.join(odd, f"{r.table_name}.parquet")).num_rows


def test_rows_missing_required_values_are_quarantined(spark, sf001, tmp_path):
    src = tmp_path / "src"
    src.mkdir()
    for name in loading.SOURCE_TABLES:
        t = pq.read_table(os.path.join(sf001, f"{name}.parquet"))
        if name == "users":
            # Made-up damage for the test: two users lose their e-mail address.
            emails = t.column("email").to_pylist()
            emails[0] = None
            emails[1] = None
            t = t.set_column(t.schema.get_field_index("email"), "email", pa.array(emails, pa.string()))
        pq.write_table(t, src / f"{name}.parquet")
    out = tmp_path / "out"
    counts = {r.table_name: r for r in loading.load_venue_tables(spark, str(src), str(out)).collect()}
    assert counts["users"].rows_quarantined == 2
    bad = spark.read.parquet(str(out / "quarantine" / "users.parquet"))
    assert {r.failing_column for r in bad.collect()} == {"email"}


def test_schema_mismatch_fails(spark, sf001, tmp_path):
    t = pq.read_table(os.path.join(sf001, "dico_tables.parquet"))
    t = t.set_column(t.schema.get_field_index("number"), "number", t.column("number").cast(pa.int64()))
    pq.write_table(t, tmp_path / "dico_tables.parquet")
    with pytest.raises(SchemaMismatch):
        read_table(spark, str(tmp_path), "dico_tables")
