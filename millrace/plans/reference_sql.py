"""Reference SQL for DuckDB, one file per query in ``sql/``, used as a second implementation in tests.

The SQL runs over views named after the tables (bucket_objects, object_lines,
schema_registry, stg_cd, ...).  Shared fragments live in files starting with
'_' and are spliced in where a file writes their marker.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")

FRAGMENTS = {
    "/*RUN_TS*/": "_run_ts.sql",
    "/*EF_SOURCE*/": "_ef_source.sql",
    "/*CD_SOURCE*/": "_cd_source.sql",
    "/*STAGING_UNION*/": "_staging_union.sql",
    "/*KEY_ROWS*/": "_key_rows.sql",
    "/*CD_LONG*/": "_cd_long.sql",
    "/*RECORDS*/": "_records.sql",
}

# prod_as_of replays CD loads up to the midpoint between the first and last load.
AS_OF_MIDPOINT = ("WHERE processing_ts <= (SELECT make_timestamptz(CAST((epoch_us(min(processing_ts)) + "
                  "(epoch_us(max(processing_ts)) - epoch_us(min(processing_ts))) // 2) AS BIGINT)) FROM stg_cd)")


def _expand(text: str) -> str:
    for _ in range(4):
        for marker, name in FRAGMENTS.items():
            if marker in text:
                text = text.replace(marker, (SQL_DIR / name).read_text().strip())
    return text


def available() -> list[str]:
    """Names of the queries that have reference SQL."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if not p.stem.startswith("_"))


def reference_sql(name: str) -> str:
    """The DuckDB SQL that states what query ``name`` returns."""
    text = _expand((SQL_DIR / f"{name}.sql").read_text())
    text = text.replace("/*CD_FILTER*/", AS_OF_MIDPOINT if name == "prod_as_of" else "")
    return text.strip().rstrip(";")
