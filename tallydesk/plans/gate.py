"""Validation that fails a run on invalid change actions before anything is written."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallydesk.functions.changes import normalized_action
from tallydesk.functions.expressions import literal, to_sql_literals, aliased_exprs
from tallydesk.operators.joins import union_all
from tallydesk.operators.replay import invalid_changes
from tallydesk.schema import TABLES, Table
from tallydesk.sources.deliveries import DataSource
from tallydesk.sources.workspace import materialize

# Cap the error message: a file with shifted columns can have a distinct invalid action per row.
MAX_ACTIONS_IN_MESSAGE = 200


class InvalidActionsError(ValueError):
    """Raised when selected change files contain actions other than add, update or delete.

    The message gives the number of distinct invalid actions and lists them, ordered by the first
    file each appears in. ``findings`` is a DataFrame with the full list, per table and file.
    """

    def __init__(self, findings: DataFrame, tables: Sequence[Table]) -> None:
        table_order = f"array_position(array({to_sql_literals(table.name for table in tables)}), table_name)"
        actions = findings.groupBy("action").agg(
            *aliased_exprs(
                first=f"min(struct({table_order}, file_name))",
                row_count="sum(row_count)",
            )
        )
        sample_rows = actions.orderBy("first", "action").take(MAX_ACTIONS_IN_MESSAGE)
        self.findings = findings
        self.first_file = sample_rows[0].first.file_name
        self.distinct_actions, self.invalid_rows = actions.selectExpr(
            "count(*)", "sum(row_count)"
        ).first()
        labels = [
            "(missing)" if row.action is None else repr(row.action)
            for row in sample_rows
        ]
        if omitted_count := self.distinct_actions - len(sample_rows):
            labels.append(f"and {omitted_count} more, which the findings list")
        super().__init__(
            f"{self.invalid_rows} change rows have {self.distinct_actions} distinct invalid "
            f"actions, first in {self.first_file}: {', '.join(labels)}"
        )


def count_invalid_actions(
    source: DataSource, tables: Sequence[Table] = TABLES
) -> DataFrame:
    """Count invalid change rows by table, file and normalized action."""
    invalid_df = union_all(
        invalid_changes(source.change_log(table)).selectExpr(
            f"{literal(table.name)} AS table_name", "file_name", "action"
        )
        for table in tables
    )
    return (
        invalid_df.withColumn("action", normalized_action())
        .groupBy("table_name", "file_name", "action")
        .agg(*aliased_exprs(row_count="count(*)"))
    )


def validate_actions(source: DataSource, tables: Sequence[Table] = TABLES) -> None:
    """Raise `InvalidActionsError` unless every selected change of ``tables`` is valid."""
    findings = count_invalid_actions(source, tables)
    if not findings.isEmpty():
        raise InvalidActionsError(materialize(findings), tables)
