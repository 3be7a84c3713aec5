"""DuckDB SQL reference implementations of the queries, for verifying results without Spark.

Each statement is in the ``sql`` directory next to its query's code. It reads the tables of a
Parquet data directory, registered as views under their names, and may use the shared CTEs in this
package's ``sql`` directory. Timestamps are in UTC. The statements favour readability over speed.
"""

from __future__ import annotations

from importlib.resources import files

from tallydesk.schema import CONTACT_LOG, COUNT, DATE, NUMBER, TABLES, TEXT, TIME, Table

# SQL to parse a raw value of each data type. "@" is the placeholder for the column.
_CAST_TEMPLATES = {
    COUNT: "@",
    TEXT: "CASE WHEN @ NOT IN ('', 'NA', 'N/A', 'NULL', 'NaN') THEN @ END",
    NUMBER: r"CASE WHEN regexp_full_match(@, ' *[+-]?\d+(\.\d+)? *') THEN trim(@)::DOUBLE END",
    DATE: r"CASE WHEN regexp_full_match(@, ' *\d{4}-\d\d-\d\d *') THEN try_cast(@ AS DATE) END",
    TIME: r"""
        CASE WHEN regexp_full_match(
            @, ' *\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(Z|[+-]\d\d:\d\d)? *')
        THEN timezone('UTC', try_cast(rpad(trim(@), greatest(length(trim(@)), 20)::INT, 'Z')
            AS TIMESTAMPTZ)) END""",
}


def load_statement(package: str, name: str) -> str:
    """Load the SQL file ``name`` from a subpackage as one statement including the shared CTEs."""
    return with_ctes(_read_resource(f"{package}/sql/{name}.sql"))


def with_ctes(query: str) -> str:
    """Wrap ``query`` with the CTEs for the current rows, the final rows and the report."""
    contacts_sql = _read_resource("sql/contacts.sql").format(
        typed=_build_typed_columns_sql(CONTACT_LOG)
    )
    ctes = ",\n".join(
        [
            *map(_build_table_states_sql, TABLES),
            contacts_sql,
            _read_resource("sql/star_and_report.sql"),
        ]
    )
    return f"WITH\n{ctes}\nSELECT * FROM (\n{query}\n)"


def _build_typed_columns_sql(table: Table) -> str:
    templates = {
        f'"{name}"': _CAST_TEMPLATES[dtype] for name, dtype in table.columns.items()
    }
    return ", ".join(
        f"{template.replace('@', name)} AS {name}"
        for name, template in templates.items()
    )


def _build_table_states_sql(table: Table) -> str:
    fill_exprs = [
        f'coalesce("{name}", blank) AS "{name}"' for name in table.columns_of(TEXT)
    ]
    return _read_resource("sql/table_states.sql").format(
        table=table.name,
        key=table.key,
        typed=_build_typed_columns_sql(table),
        filled=", ".join(fill_exprs),
    )


def _read_resource(path: str) -> str:
    return files(__package__).joinpath(path).read_text(encoding="utf-8")
