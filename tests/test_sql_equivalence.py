"""Each report with result SQL gives the same rows as DuckDB over the same tables."""

from __future__ import annotations

from pathlib import Path

import duckdb
import pytest

from ledgerloom.jobs import delivery, payments, pricing, quality, retail, streaming
from tests.helpers import same_rows

SQL_DIR = Path(__file__).resolve().parents[1] / "ledgerloom" / "plans" / "sql"
TABLES = ["merchants", "payment_methods", "default_pricing", "custom_pricing", "transactions", "payments", "retail", "deliveries"]
MODULES = [pricing, payments, retail, delivery, quality, streaming]


def _job(name: str):
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn):
            return fn
    raise LookupError(name)


JOBS = {p.stem: _job(p.stem) for p in sorted(SQL_DIR.glob("*.sql"))}


def test_every_sql_file_has_a_job():
    assert {p.stem for p in SQL_DIR.glob("*.sql")} == set(JOBS)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_result_sql(spark, data_root, store_dir, folder, name):
    data = str(data_root / folder)
    df = JOBS[name](spark, data)
    got = df.collect()
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data}/{t}.parquet')")
    res = con.execute((SQL_DIR / f"{name}.sql").read_text())
    cols = [d[0] for d in res.description]
    want = res.fetchall()
    assert cols == df.columns
    assert got or not want, "report is empty"
    assert same_rows(got, want)
