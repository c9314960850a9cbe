"""DuckDB side of the tests: tables as views, the whole-run expected-result script, row multisets."""

from __future__ import annotations

import collections
import os
from importlib import resources

import duckdb
from pyspark.sql import DataFrame

SWITCHES = ("guarded", "pcp_left_pcp", "retired_both", "medicare_cross", "rx_no_blank")


def connect(root: str) -> duckdb.DuckDBPyConnection:
    """A connection with every Parquet table of ``root`` registered as a view of its name."""
    con = duckdb.connect()
    for entry in sorted(os.listdir(root)):
        if entry.endswith(".parquet"):
            path = os.path.join(root, entry)
            if os.path.isdir(path):
                path = os.path.join(path, "*.parquet")
            con.execute(f"CREATE VIEW {entry[:-8]} AS SELECT * FROM read_parquet('{path}')")
    return con


def run_expected_script(root: str, name_codes: list[tuple[str, str | None]], **switches: bool):
    """Run the whole-run expected-result script over ``root`` and return the connection.

    ``name_codes`` is the ``(name, code)`` dictionary; DuckDB has no phonetic
    encoder, so the codes are an input here and are checked separately.
    """
    con = connect(root)
    con.execute("CREATE TABLE name_code (name VARCHAR, code VARCHAR)")
    if name_codes:
        con.executemany("INSERT INTO name_code VALUES (?, ?)", name_codes)
    for key in SWITCHES:
        con.execute(f"SET VARIABLE {key} = {'true' if switches.get(key) else 'false'}")
    script = (resources.files("memberlink.plans") / "adjudication.sql").read_text()
    con.execute(script)
    return con


def spark_rows(df: DataFrame) -> collections.Counter:
    return collections.Counter(tuple(row) for row in df.collect())


def duck_rows(con: duckdb.DuckDBPyConnection, sql_or_view: str, columns: list[str]) -> collections.Counter:
    source = sql_or_view if " " in sql_or_view.strip() else f"SELECT * FROM {sql_or_view}"
    query = f"SELECT {', '.join(columns)} FROM ({source})"
    return collections.Counter(tuple(row) for row in con.execute(query).fetchall())


def assert_same_rows(df: DataFrame, con: duckdb.DuckDBPyConnection, sql_or_view: str) -> None:
    """The Spark frame and the DuckDB query hold the same multiset of rows."""
    got = spark_rows(df)
    want = duck_rows(con, sql_or_view, df.columns)
    missing, extra = want - got, got - want
    assert not missing and not extra, (
        f"{sum(got.values())} rows vs {sum(want.values())}; missing {list(missing.items())[:3]}; "
        f"extra {list(extra.items())[:3]}")
