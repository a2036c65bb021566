"""SQL string builders for expressions over many columns.

A schema-wide check has hundreds of terms. Passing them to Spark as a SQL string takes one call,
whereas building them as ``Column`` objects takes thousands.
"""

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence


def stack(rows: Iterable[Sequence[object]], *column_names: str) -> str:
    """Build a ``stack`` call that unpivots one row into ``rows``, each with one expression per output column."""
    rows = list(rows)
    values_sql = ", ".join(str(value) for row in rows for value in row)
    return f"stack({len(rows)}, {values_sql}) AS ({', '.join(column_names)})"


def case_when(selector: str, cases: Mapping[int, object]) -> str:
    """Build a CASE expression from ``cases``. ``selector`` must evaluate to one of its keys."""
    keys_by_expr = defaultdict(list)
    for key, expression in cases.items():
        keys_by_expr[str(expression)].append(str(key))
    *branch_exprs, default_expr = sorted(
        keys_by_expr, key=lambda expression: len(keys_by_expr[expression])
    )
    when_clauses = " ".join(
        f"WHEN {selector} IN ({', '.join(keys_by_expr[expr])}) THEN {expr}"
        for expr in branch_exprs
    )
    return (
        f"CASE {when_clauses} ELSE {default_expr} END" if branch_exprs else default_expr
    )


def key_text(columns: Iterable[str]) -> str:
    """Build SQL that concatenates key columns with '|', treating nulls as empty strings."""
    parts = [f"coalesce(string({identifier(column)}), '')" for column in columns]
    return f"concat_ws('|', {', '.join(parts)})" if parts else "''"


def identifier(name: str) -> str:
    """Quote and escape a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def quote_literal(text: str) -> str:
    """Quote and escape a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
