"""SQL expression helpers shared by the ``sql`` modules.

Those modules define each job's expected output as a DuckDB reference query, written for clarity
rather than scale. The tests compare the job results against these queries.
"""

from dialbook.functions.cells import MISSING_TOKENS

_MISSING_TOKENS_SQL = ", ".join(f"'{token}'" for token in MISSING_TOKENS)

YEAR_PATTERN = r"(000[1-9]|00[1-9]\d|0[1-9]\d\d|[1-9]\d{3})"
TIME_PATTERN = r"([01]\d|2[0-3]):[0-5]\d:[0-5]\d"


def is_missing_sql(expr: str) -> str:
    """Build a predicate that checks whether ``expr`` is null or a missing-value token."""
    return f"({expr} IS NULL OR {expr} IN ({_MISSING_TOKENS_SQL}))"


def value(expr: str) -> str:
    """Build an expression that replaces missing-value tokens in ``expr`` with null."""
    return f"(CASE WHEN NOT {is_missing_sql(expr)} THEN {expr} END)"


def is_integer_sql(expr: str) -> str:
    """Build a predicate that checks whether ``expr`` represents an integer."""
    return rf"regexp_full_match({expr}, '[+-]?[0-9]{{1,18}}(\.0+)?')"


def is_invalid_integer_sql(expr: str) -> str:
    """Build a predicate that checks whether ``expr`` is present but not a valid integer."""
    return f"(NOT {is_missing_sql(expr)} AND NOT {is_integer_sql(expr)})"


def date(expr: str) -> str:
    """Build an expression that parses ``expr`` as a timestamp, yielding null if it is invalid."""
    return rf"""(CASE
        WHEN regexp_full_match({expr}, '{YEAR_PATTERN}-\d\d-\d\d( {TIME_PATTERN})?')
            THEN try_strptime({expr}, ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S'])
        WHEN regexp_full_match({expr}, '\d\d/\d\d/{YEAR_PATTERN}') THEN try_strptime({expr}, '%m/%d/%Y')
    END)"""


def expand_template(
    names: tuple[str, ...], template: str, separator: str = ", "
) -> str:
    """Substitute each name for ``<name>`` in the template and join the results."""
    return separator.join(template.replace("<name>", name) for name in names)
