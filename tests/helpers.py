import hashlib
import hmac
from collections import Counter
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialbook.sample_feed import SAMPLE_KEY
from dialbook.tables import INPUT_SCHEMAS, PERSONAL_COLUMNS

SCHEMAS = {
    **INPUT_SCHEMAS,
    "partner_rows": INPUT_SCHEMAS["campaign_rows"],
    "paises": "id_pais bigint, nombre string",
    "centros": "id_centro bigint, id_pais bigint, nombre_centro string",
    "campanias_paises": "id_pais bigint, id_campania bigint",
    "empresarios": """
        id_empresario string, nombre string, mail string, telefono string, celular string,
        id_pais bigint, descuento bigint, fecha_alta timestamp_ntz, sexo string,
        id_centro_alta bigint""",
    "campania_eos": "id_campania_eo bigint, id_empresario string, id_campania bigint",
    "detalle_contactos": "nombre_detalle string, valor_detalle string, id_campania_eo bigint",
    "usuarios": "id_usuario bigint, nombre string, correo string, contrasena_encriptada string",
    "registro_llamadas": """
        id_registro bigint, id_campania_eo bigint, id_usuario bigint, inicio timestamp_ntz,
        duracion bigint, resultado string, en_llamada boolean""",
}
HEADER = ",".join(PERSONAL_COLUMNS)
NOON = datetime(2024, 9, 5, 12)

_ARROW_TYPES = {"bigint": "int64", "timestamp_ntz": "timestamp[us]"}


def build_arrow_table(schema_ddl, rows):
    """Build an Arrow table from dicts or tuples of the leading columns; omitted columns are null."""
    fields = (field.split() for field in schema_ddl.split(","))
    schema = pa.schema({name: _ARROW_TYPES.get(dtype, dtype) for name, dtype in fields})
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, schema)


def create_df(spark, schema_ddl, rows):
    return spark.createDataFrame(build_arrow_table(schema_ddl, rows), schema_ddl)


def write_tables(source_dir, **rows):
    """Write every table to a source directory as Parquet; unspecified tables are empty."""
    Path(source_dir).mkdir(exist_ok=True)
    for table, schema_ddl in SCHEMAS.items():
        pq.write_table(
            build_arrow_table(schema_ddl, rows.get(table, [])),
            f"{source_dir}/{table}.parquet",
        )
    return str(source_dir)


def read_table_rows(source, table):
    return pq.read_table(f"{source}/{table}.parquet").to_pylist()


def run_sql(source, statement):
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.read_parquet(f"{source}/{table}.parquet").create_view(table)
        return connection.sql(statement).to_arrow_table()


def records(rows):
    """Collect a DataFrame as a list of dicts."""
    return rows.toArrow().to_pylist()


def to_multiset(rows):
    """Convert rows to a multiset of tuples, rounding floats to twelve significant digits."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = rows.to_pylist()
    tuples = (row.values() if isinstance(row, dict) else row for row in rows)
    return Counter(
        tuple(float(f"{v:.12g}") if isinstance(v, float) else v for v in row)
        for row in tuples
    )


def get_largest_partition_share(rows):
    sizes = [
        row["count"] for row in rows.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


def get_physical_plan(rows):
    return rows._jdf.queryExecution().executedPlan().toString()


def with_read_counter(rows):
    """Return a pass-through DataFrame and an accumulator that counts the rows read from it."""
    rows_read = rows.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    return rows.mapInArrow(count_rows, rows.schema), rows_read


def make_campaign_rows(*rows):
    """Build campaign rows from ``(file_id, cells)`` pairs, with row IDs starting at 1."""
    defaults = {"id_campania": 1, "received_at": NOON}
    return [
        {"row_id": row_id, "file_id": file_id, **defaults, **cells}
        for row_id, (file_id, cells) in enumerate(rows, 1)
    ]


def sign(body, key=SAMPLE_KEY):
    return hmac.new(key.encode(), body or b"", hashlib.sha256).hexdigest()


def make_signed_deliveries(*bodies):
    return [
        (delivery_id, NOON, body, sign(body)) for delivery_id, body in enumerate(bodies)
    ]


@contextmanager
def session_settings(spark, values):
    original_values = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)
