"""Helpers for selecting, renaming, splitting and unpivoting columns."""

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote a column name so that Spark treats any dots or backticks in it literally."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Return the column with this literal name, without parsing dots as nested field access."""
    return F.col(quoted(name))


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    """Raise a ``ValueError`` listing all of ``names`` that are missing from ``df``."""
    missing = [name for name in names if name not in df.columns]
    if missing:
        raise ValueError(f"required columns are absent: {', '.join(missing)}")


def conform_columns(
    df: DataFrame, names: Sequence[str], renames: Mapping[str, str] | None = None
) -> DataFrame:
    """Apply ``renames``, then select exactly ``names``, in that order."""
    renamed_df = df.withColumnsRenamed(dict(renames)) if renames else df
    require_columns(renamed_df, names)
    return renamed_df.select(*map(quoted, names))


def prepend_constant_columns(df: DataFrame, **constants: int) -> DataFrame:
    """Prepend literal bigint columns for file-level identifiers, such as the campaign ID."""
    literal_cols = (
        F.lit(value).cast("bigint").alias(name) for name, value in constants.items()
    )
    return df.select(*literal_cols, "*")


def split_columns(
    df: DataFrame, count: int, ignore: Iterable[str] = ()
) -> tuple[list[str], list[str]]:
    """Split the column names not in ``ignore`` into the first ``count`` and the rest."""
    ignored = set(ignore)
    names = [name for name in df.columns if name not in ignored]
    return names[:count], names[count:]


def pack_attributes(columns: Mapping[str, Column]) -> Column:
    """Pack named columns into a ``map<string, string>`` so that all files share one schema."""
    entries = (
        expr
        for name, col in columns.items()
        for expr in (F.lit(name), col.cast("string"))
    )
    return F.create_map(*entries).cast("map<string, string>")


def unpivot_attributes(
    df: DataFrame,
    id_columns: Sequence[str],
    map_column: str,
    name_column: str,
    value_column: str,
) -> DataFrame:
    """Explode ``map_column`` into one row per map entry, including entries with null values."""
    return df.select(
        *id_columns,
        F.inline(F.map_entries(map_column)).alias(name_column, value_column),
    )


def unpivot_differences(
    df: DataFrame,
    id_columns: Sequence[str],
    names: Sequence[str],
    old: str,
    new: str,
    format_value: Callable[[str, Column], Column] = lambda name, value: value.cast(
        "string"
    ),
) -> DataFrame:
    """Return a ``column_name``, ``old``, ``new`` row for each value that differs between two sides.

    ``old`` and ``new`` each name a struct column or the alias of a joined table. Values are
    compared in their original type with null-safe equality, then formatted with ``format_value``.
    """

    def build_diff(name: str) -> Column:
        before = F.col(f"{old}.{name}")
        after = F.col(f"{new}.{name}")
        formatted = format_value(name, before).alias("old"), format_value(
            name, after
        ).alias("new")
        return F.when(
            ~before.eqNullSafe(after),
            F.struct(F.lit(name).alias("column_name"), *formatted),
        )

    diff_df = df.select(*id_columns, F.inline(F.array(*map(build_diff, names))))
    return diff_df.filter(F.isnotnull("column_name"))


def add_column_with_pushdown_barrier(
    df: DataFrame, name: str, value: Column
) -> DataFrame:
    """Add an expensive column and prevent downstream filters from re-evaluating it.

    Predicate pushdown inlines a projected expression into the filter once per reference. Filters
    on a generator's output cannot be pushed down, so the value is passed through ``explode``.
    """
    return df.withColumn(name, value).withColumn(name, F.explode(F.array(name)))
