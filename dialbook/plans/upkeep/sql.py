"""DuckDB reference queries for the maintenance jobs."""

from dialbook.plans.sql import is_missing_sql, value

DISTINCT_DETAILS = """
    SELECT id_campania_eo, nombre_detalle, valor_detalle, count(*) AS copies,
        count(*) OVER (PARTITION BY id_campania_eo, nombre_detalle) AS variants
    FROM detalle_contactos GROUP BY id_campania_eo, nombre_detalle, valor_detalle"""

DUPLICATE_MEMBERSHIPS = f"""
    WITH removed AS (
        SELECT id_campania_eo, id_campania, id_empresario,
            min(id_campania_eo) OVER (PARTITION BY id_campania, id_empresario) AS kept_id
        FROM campania_eos WHERE NOT {is_missing_sql("id_empresario")} QUALIFY id_campania_eo > kept_id)
    SELECT *,
        (SELECT count(*) FROM detalle_contactos d WHERE d.id_campania_eo = r.id_campania_eo)
            AS details_moved,
        (SELECT count(*) FROM registro_llamadas c WHERE c.id_campania_eo = r.id_campania_eo)
            AS calls_moved
    FROM removed r"""

RANGES_WITHOUT_DETAILS = """
    WITH placed AS (
        SELECT *, row_number() OVER (PARTITION BY id_campania ORDER BY id_campania_eo) AS place,
            count(*) OVER (PARTITION BY id_campania) AS size
        FROM campania_eos),
    bare AS (
        SELECT *, place - row_number() OVER (PARTITION BY id_campania ORDER BY place) AS run
        FROM placed ANTI JOIN detalle_contactos USING (id_campania_eo))
    SELECT id_campania, min(id_campania_eo) AS first_membership,
        max(id_campania_eo) AS last_membership, count(*) AS memberships,
        count(*) = size AS whole_campaign
    FROM bare GROUP BY id_campania, size, run"""

COUNTRY_DISCREPANCIES = """
    WITH actual AS (
        SELECT id_campania, id_pais, count(DISTINCT id_empresario) AS n
        FROM campania_eos JOIN empresarios USING (id_empresario)
        WHERE id_pais IS NOT NULL GROUP BY ALL)
    SELECT id_campania, id_pais, coalesce(n, 0) AS contacts,
        CASE WHEN n IS NULL THEN 'no_members' WHEN r.id_pais IS NULL THEN 'not_recorded'
            ELSE 'ok' END AS status
    FROM actual
    FULL JOIN (SELECT DISTINCT * FROM campanias_paises) r USING (id_campania, id_pais)"""


def _foreign_key_audit_sql(column: str, parent_table: str) -> str:
    is_dangling = f"{column} NOT IN (SELECT #1 FROM {parent_table})"
    return f"""SELECT '{column}' AS reference, count(*) AS total_rows,
        count(*) - count({column}) AS null_rows,
        count({column}) FILTER ({is_dangling}) AS dangling_rows,
        count(DISTINCT {column}) FILTER ({is_dangling}) AS dangling_values
    FROM {column.partition(".")[0]}"""


FOREIGN_KEY_AUDIT = " UNION ALL ".join(
    [
        _foreign_key_audit_sql("centros.id_pais", "paises"),
        _foreign_key_audit_sql("empresarios.id_pais", "paises"),
        _foreign_key_audit_sql("campanias_paises.id_pais", "paises"),
        _foreign_key_audit_sql("empresarios.id_centro_alta", "centros"),
        _foreign_key_audit_sql("campania_eos.id_empresario", "empresarios"),
        _foreign_key_audit_sql("detalle_contactos.id_campania_eo", "campania_eos"),
        _foreign_key_audit_sql("registro_llamadas.id_campania_eo", "campania_eos"),
        _foreign_key_audit_sql("registro_llamadas.id_usuario", "usuarios"),
    ]
)

REPAIRED_CONTACTS = rf"""
    WITH fixed AS (
        SELECT e.* REPLACE (
            coalesce({value("nombre")}, '') AS nombre,
            coalesce({value("mail")}, '') AS mail,
            regexp_replace(coalesce({value("telefono")}, ''), '^([0-9]+)\.0$', '\1') AS telefono,
            regexp_replace(coalesce({value("celular")}, ''), '^([0-9]+)\.0$', '\1') AS celular,
            CASE WHEN sexo IN ('Masculino', 'Femenino') THEN sexo ELSE 'Default' END AS sexo,
            c.id_centro AS id_centro_alta)
        FROM empresarios e
        LEFT JOIN centros c ON c.id_centro = e.id_centro_alta AND c.id_pais = e.id_pais),
    altered AS (FROM fixed EXCEPT FROM empresarios)
    SELECT *, id_empresario IN (SELECT id_empresario FROM altered) AS repaired FROM fixed"""

LARGEST_PURGE_ROW_COUNTS = """
    WITH largest AS (
        SELECT id_campania FROM campania_eos GROUP BY ALL ORDER BY count(*) DESC, 1 LIMIT 1),
    gone AS (SELECT id_campania_eo FROM campania_eos SEMI JOIN largest USING (id_campania)),
    counts (table_name, rows_before, rows_affected) AS (
        SELECT 'campania_eos', count(*), count(*) FILTER (id_campania_eo IN (FROM gone))
        FROM campania_eos
        UNION ALL
        SELECT 'detalle_contactos', count(*), count(*) FILTER (id_campania_eo IN (FROM gone))
        FROM detalle_contactos
        UNION ALL
        SELECT 'campanias_paises', count(*), count(*) FILTER (id_campania IN (FROM largest))
        FROM campanias_paises
        UNION ALL
        SELECT 'registro_llamadas', count(*), count(*) FILTER (id_campania_eo IN (FROM gone))
        FROM registro_llamadas)
    SELECT table_name, (FROM largest) AS id_campania, rows_before, rows_affected,
        rows_before - if(table_name = 'registro_llamadas', 0, rows_affected) AS rows_after
    FROM counts"""
