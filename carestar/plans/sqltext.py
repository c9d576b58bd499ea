"""Small builders for the reference SQL kept beside each query.

The reference SQL states in plain SQL (DuckDB dialect) what a query returns, so
tests can compare the Spark plan with an independent formulation over the same
raw and silver tables. These helpers only assemble SQL text from column lists.
"""

from __future__ import annotations

from carestar import schemas

AS_OF = "DATE '2026-07-01'"


def cols(names) -> str:
    return ", ".join(names)


def silver(feed: str) -> str:
    """Rows of a silver table; with ``_by_load`` after the name, cleansed at the day of each load."""
    return f"SELECT * FROM silver_{feed}"


def raw_cols(table: str) -> list[str]:
    return schemas.raw_columns(table)


def latest(source_sql: str, key: str, columns: list[str], alias: str = "t") -> str:
    """One row per non-NULL key: greatest _batch_id, _source_file, then row as text."""
    tie = ", ".join(f"CAST({c} AS VARCHAR) DESC NULLS LAST" for c in columns)
    return (
        f"(SELECT {cols(columns)} FROM (SELECT *, row_number() OVER (PARTITION BY {key} "
        f"ORDER BY _batch_id DESC, _source_file DESC, {tie}) AS _rn FROM ({source_sql}) _s "
        f"WHERE {key} IS NOT NULL) _l WHERE _rn = 1) {alias}"
    )


def esc(c: str) -> str:
    return f"replace(replace(CAST({c} AS VARCHAR), '\\', '\\\\'), '|', '\\|')"


def row_hash(tracked, null_token: str) -> str:
    parts = ", ".join(f"coalesce({esc(c)}, '{null_token}')" for c in tracked)
    return f"md5(concat_ws('|', {parts}))"


def scd2_first_run(latest_sql: str, spec) -> str:
    return (
        f"SELECT row_number() OVER (ORDER BY {spec.key}) AS {spec.sk}, {spec.key}, "
        f"{cols(spec.attributes)}, TIMESTAMP '2024-01-01 00:00:00' AS effective_from, "
        f"TIMESTAMP '9999-12-31 00:00:00' AS effective_to, TRUE AS is_current, "
        f"{row_hash(spec.tracked, spec.null_token)} AS hash_value FROM {latest_sql}"
    )


def lookup(source_sql: str, column: str, sk: str) -> str:
    return (
        f"SELECT row_number() OVER (ORDER BY {column}) AS {sk}, {column} FROM "
        f"(SELECT DISTINCT {column} FROM ({source_sql}) _s WHERE {column} IS NOT NULL) _d"
    )
