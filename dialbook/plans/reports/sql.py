"""DuckDB reference queries for the report and export jobs."""

from dialbook.plans.sql import (
    date,
    expand_template,
    is_missing_sql,
    value,
    is_integer_sql,
)
from dialbook.tables import PERSONAL_COLUMNS

_NON_MISSING_DETAILS = (
    f"(SELECT * FROM detalle_contactos WHERE NOT {is_missing_sql('valor_detalle')})"
)

CONTACTS_AS_FILE = f"""
    WITH cells AS (
        SELECT id_empresario, e.nombre, mail, telefono, celular, p.nombre AS pais,
            descuento::VARCHAR AS descuento, left(fecha_alta::VARCHAR, 19) AS fecha_alta, sexo,
            nombre_centro AS centro_alta
        FROM empresarios e
        LEFT JOIN paises p ON p.id_pais = e.id_pais
        LEFT JOIN centros ON id_centro = id_centro_alta)
    SELECT {expand_template(PERSONAL_COLUMNS, value("<name>") + " AS <name>")}
    FROM cells WHERE NOT {is_missing_sql("id_empresario")}"""

CALL_SHEETS = f"""
    SELECT id_campania_eo, id_campania, id_empresario, e.nombre, telefono, celular,
        p.nombre AS pais,
        max(valor_detalle) FILTER (nombre_detalle = 'segmento') AS segmento,
        max(valor_detalle) FILTER (nombre_detalle = 'saldo') AS saldo,
        max(valor_detalle) FILTER (nombre_detalle = 'ultima_compra') AS ultima_compra,
        max(valor_detalle) FILTER (nombre_detalle = 'nota') AS nota,
        count(DISTINCT nombre_detalle) FILTER (
            nombre_detalle NOT IN ('segmento', 'saldo', 'ultima_compra', 'nota')
        ) AS other_attributes
    FROM campania_eos
    LEFT JOIN empresarios e USING (id_empresario)
    LEFT JOIN paises p USING (id_pais)
    LEFT JOIN {_NON_MISSING_DETAILS} USING (id_campania_eo)
    GROUP BY ALL"""

CURRENT_ATTRIBUTES = f"""
    SELECT id_empresario, nombre_detalle, valor_detalle, id_campania_eo, id_campania,
        count(DISTINCT valor_detalle) OVER attribute AS distinct_values
    FROM {_NON_MISSING_DETAILS} JOIN campania_eos USING (id_campania_eo)
    WHERE NOT {is_missing_sql("id_empresario")}
    WINDOW attribute AS (PARTITION BY id_empresario, nombre_detalle)
    QUALIFY row_number() OVER (attribute ORDER BY id_campania_eo DESC, valor_detalle DESC) = 1"""

ATTRIBUTE_SCHEMAS = rf"""
    WITH cells AS (
        SELECT *, {value("valor_detalle")} AS v
        FROM detalle_contactos JOIN campania_eos USING (id_campania_eo))
    SELECT id_campania, nombre_detalle, count(*) AS details,
        count(DISTINCT id_campania_eo) AS memberships, count(v) AS filled,
        count(DISTINCT v) AS distinct_values, max(length(v)) AS max_length,
        CASE count(v) WHEN 0 THEN 'empty'
            WHEN count(*) FILTER ({is_integer_sql("v")}) THEN 'integer'
            WHEN count(*) FILTER (regexp_full_match(v, '[+-]?[0-9]+(\.[0-9]+)?')) THEN 'decimal'
            WHEN count({date("v")}) THEN 'date' ELSE 'text' END AS value_type
    FROM cells GROUP BY id_campania, nombre_detalle"""

REACH_ROLLUP = f"""
    SELECT CASE grouping(id_campania, id_pais, id_centro_alta)
            WHEN 0 THEN 'centre' WHEN 1 THEN 'country' WHEN 3 THEN 'campaign' ELSE 'total'
        END AS level,
        id_campania, id_pais, id_centro_alta, count(*) AS memberships,
        count(DISTINCT id_empresario) AS contacts,
        count(DISTINCT id_empresario) FILTER (
            NOT {is_missing_sql("telefono")} OR NOT {is_missing_sql("celular")}) AS callable_contacts
    FROM campania_eos JOIN empresarios USING (id_empresario)
    GROUP BY ROLLUP (id_campania, id_pais, id_centro_alta)"""

AUDIENCE_OVERLAP = f"""
    WITH audience AS (
        SELECT id_campania, id_empresario, count(*) OVER (PARTITION BY id_campania) AS size
        FROM campania_eos WHERE NOT {is_missing_sql("id_empresario")} GROUP BY id_campania, id_empresario)
    SELECT a.id_campania AS campaign_a, b.id_campania AS campaign_b, a.size AS contacts_a,
        b.size AS contacts_b, count(*) AS shared_contacts,
        count(*) / (a.size + b.size - count(*)) AS jaccard
    FROM audience a JOIN audience b USING (id_empresario)
    WHERE a.id_campania < b.id_campania GROUP BY 1, 2, 3, 4"""
