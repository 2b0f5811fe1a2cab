"""DuckDB reference queries for the expected output of the campaign jobs."""

from dialbook.plans.sql import (
    YEAR_PATTERN,
    is_invalid_integer_sql,
    date,
    expand_template,
    is_missing_sql,
    value,
)
from dialbook.tables import CONTACT_VALUE_COLUMNS, PERSONAL_COLUMNS

_CONTACT_VALUE_COLUMNS = ", ".join(CONTACT_VALUE_COLUMNS)
_ATTRIBUTES = ("segmento", "saldo", "ultima_compra", "nota")
_BAD_DISCOUNT = is_invalid_integer_sql("descuento")
_MISSING_KEY = is_missing_sql("id_empresario")

_COUNTRY_ID = f"(SELECT min(p.id_pais) FROM paises p WHERE p.nombre = {value('pais')})"
_CENTRE_ID = f"""(SELECT min(c.id_centro) FROM centros c
    WHERE c.id_pais = r.id_pais AND c.nombre_centro = {value("centro_alta")})"""

# Requires a ``loaded`` CTE. Deduplicates and cleans contacts per file, keeps each contact's
# version from the latest file, and upserts the result into the contact table.
CONTACT_CTES = f"""
    firsts AS (
        SELECT *, {_COUNTRY_ID} AS id_pais FROM loaded
        QUALIFY row_number() OVER (PARTITION BY file_id, id_empresario ORDER BY row_id) = 1),
    prepared AS (
        SELECT file_id, id_empresario,
            replace(coalesce({value("nombre")}, ''), ',', '') AS nombre,
            coalesce({value("mail")}, '') AS mail,
            coalesce({value("telefono")}, '') AS telefono,
            coalesce({value("celular")}, '') AS celular,
            id_pais,
            TRY_CAST(split_part({value("descuento")}, '.', 1) AS BIGINT) AS descuento,
            {date("fecha_alta")} AS fecha_alta,
            CASE WHEN sexo IN ('Masculino', 'Femenino') THEN sexo ELSE 'Default' END AS sexo,
            {_CENTRE_ID} AS id_centro_alta
        FROM firsts r),
    incoming AS (
        SELECT * EXCLUDE (file_id) FROM prepared
        QUALIFY file_id = max(file_id) OVER (PARTITION BY id_empresario)),
    contacts_after AS (
        SELECT * FROM incoming
        UNION ALL SELECT * FROM empresarios ANTI JOIN incoming USING (id_empresario))"""

_ATTRIBUTE_CELLS = expand_template(
    _ATTRIBUTES,
    f"""SELECT file_id, id_empresario, id_campania_eo AS own_membership,
        '<name>' AS nombre_detalle, {value("<name>")} AS valor_detalle FROM keyed""",
    " UNION ALL ",
)

_LOAD_CTES = f"""WITH
    refused AS (SELECT file_id FROM campaign_rows WHERE {_BAD_DISCOUNT}),
    loaded AS (SELECT * FROM campaign_rows ANTI JOIN refused USING (file_id) WHERE NOT {_MISSING_KEY}),
    {CONTACT_CTES},
    highest AS (SELECT coalesce(max(id_campania_eo), 0) FROM campania_eos),
    keyed AS (
        SELECT *, (FROM highest) + row_number() OVER (ORDER BY file_id, row_id) AS id_campania_eo
        FROM loaded),
    memberships_after AS (
        SELECT * FROM campania_eos
        UNION ALL SELECT id_campania_eo, id_empresario, id_campania FROM keyed),
    cells AS ({_ATTRIBUTE_CELLS}),
    details_after AS (
        SELECT * FROM detalle_contactos
        UNION ALL SELECT nombre_detalle, valor_detalle, id_campania_eo
        FROM cells JOIN keyed USING (file_id, id_empresario)),
    countries_after AS (
        SELECT * FROM campanias_paises
        UNION ALL (
            SELECT id_pais, id_campania FROM loaded JOIN paises p ON p.nombre = {value("pais")}
            EXCEPT FROM campanias_paises))"""

PREPARED_CONTACTS = f"{_LOAD_CTES} SELECT * FROM prepared"
STAGED_CONTACTS = f"{_LOAD_CTES} SELECT * FROM incoming"
CONTACTS_AFTER_LOAD = f"{_LOAD_CTES} SELECT * FROM contacts_after"
MEMBERSHIPS_AFTER_LOAD = f"{_LOAD_CTES} SELECT * FROM memberships_after"
DETAILS_AFTER_LOAD = f"{_LOAD_CTES} SELECT * FROM details_after"
COUNTRIES_AFTER_LOAD = f"{_LOAD_CTES} SELECT DISTINCT * FROM countries_after"

OWN_ROW_DETAILS = f"""{_LOAD_CTES}
    SELECT own_membership AS id_campania_eo, nombre_detalle, valor_detalle FROM cells"""

LOAD_ROW_COUNTS = f"""{_LOAD_CTES},
    counts (table_name, rows_before, rows_after, rows_overwritten) AS (
        SELECT 'empresarios', (SELECT count(*) FROM empresarios), count(*),
            (SELECT count(*) FROM empresarios SEMI JOIN loaded USING (id_empresario))
        FROM contacts_after
        UNION ALL SELECT 'campania_eos', (SELECT count(*) FROM campania_eos), count(*), 0
        FROM memberships_after
        UNION ALL SELECT 'detalle_contactos', (SELECT count(*) FROM detalle_contactos), count(*), 0
        FROM details_after
        UNION ALL SELECT 'campanias_paises', (SELECT count(*) FROM campanias_paises), count(*), 0
        FROM countries_after)
    SELECT table_name, rows_before, rows_after - rows_before AS rows_added, rows_overwritten,
        rows_after
    FROM counts"""

CAMPAIGN_TOTALS = f"""{_LOAD_CTES}
    SELECT id_campania, count(DISTINCT id_campania_eo) AS memberships,
        max(id_campania_eo) AS last_membership, count(nombre_detalle) AS details,
        (SELECT count(*) FROM countries_after c WHERE c.id_campania = m.id_campania) AS countries
    FROM memberships_after m LEFT JOIN details_after USING (id_campania_eo)
    GROUP BY id_campania"""

MEMBERSHIP_OVERVIEW = f"""{_LOAD_CTES}
    SELECT m.*, nombre, id_pais, descuento, fecha_alta,
        (SELECT count(*) FROM details_after d WHERE d.id_campania_eo = m.id_campania_eo) AS details,
        (SELECT count(valor_detalle) FROM details_after d WHERE d.id_campania_eo = m.id_campania_eo)
            AS filled_details,
        (SELECT count(DISTINCT c.id_pais) FROM countries_after c
            WHERE c.id_campania = m.id_campania) AS countries
    FROM memberships_after m LEFT JOIN contacts_after e ON e.id_empresario = m.id_empresario"""


def _parse_date_sql(separator: str, first: str, second: str) -> str:
    return rf"""CASE WHEN regexp_full_match(fecha_alta, '(\d\d?[{separator}]){{2}}{YEAR_PATTERN}')
        THEN try_strptime(fecha_alta, '{separator.join([first, second, "%Y"])}') END"""


CONTACTS_BY_BEST_DATE_FORMAT = f"""WITH
    read_all_ways AS (
        SELECT *, [{_parse_date_sql("/", "%m", "%d")}, {_parse_date_sql("/", "%d", "%m")},
            {_parse_date_sql(".", "%d", "%m")}] AS dates
        FROM (FROM campaign_rows UNION ALL BY NAME FROM partner_rows)),
    fitted AS (
        SELECT file_id, [count(dates[1]), count(dates[2]), count(dates[3])] AS fits,
            bool_or({_BAD_DISCOUNT}) AS refused
        FROM read_all_ways GROUP BY file_id),
    loaded AS (
        SELECT * REPLACE (if(contains(fecha_alta, '-'), fecha_alta,
            dates[list_position(fits, list_max(fits))]::VARCHAR) AS fecha_alta)
        FROM read_all_ways JOIN fitted USING (file_id) WHERE NOT refused AND NOT {_MISSING_KEY}),
    {CONTACT_CTES}
    SELECT * FROM contacts_after"""

REJECTED_ROWS = f"""{_LOAD_CTES}
    SELECT row_id, file_id, row_number() OVER (PARTITION BY file_id ORDER BY row_id) AS record_no,
        id_empresario, descuento,
        CASE WHEN {_BAD_DISCOUNT} THEN 'bad_discount' WHEN {_MISSING_KEY} THEN 'missing_key'
            WHEN file_id IN (FROM refused) THEN 'file_refused' END AS reason
    FROM campaign_rows QUALIFY reason IS NOT NULL"""

FIRST_TIME_MEMBERS = f"""{_LOAD_CTES},
    newcomers AS (
        SELECT * FROM loaded ANTI JOIN campania_eos USING (id_campania, id_empresario)
        QUALIFY row_number() OVER (
            PARTITION BY id_campania, id_empresario ORDER BY file_id, row_id) = 1)
    SELECT (FROM highest) + row_number() OVER (ORDER BY file_id, row_id) AS id_campania_eo,
        id_empresario, id_campania, row_id
    FROM newcomers"""


def _is_blank(name_expr: str, value_expr: str) -> str:
    return f"coalesce({value_expr} = '' OR ({name_expr} = 'sexo' AND {value_expr} = 'Default'), true)"


_CHANGED_VALUES = expand_template(
    CONTACT_VALUE_COLUMNS,
    """SELECT id_empresario, '<name>' AS column_name, s.<name>::VARCHAR AS was,
        i.<name>::VARCHAR AS new_value
    FROM empresarios s JOIN incoming i USING (id_empresario)
    WHERE s.<name> IS DISTINCT FROM i.<name>""",
    " UNION ALL ",
)

CONTACT_CHANGES = f"""{_LOAD_CTES}
    SELECT id_empresario, column_name,
        if(column_name = 'fecha_alta', left(was, 19), was) AS old_value, new_value,
        CASE {_is_blank("column_name", "new_value")}::INT - {_is_blank("column_name", "was")}::INT
            WHEN 1 THEN 'blanked' WHEN -1 THEN 'filled' ELSE 'changed' END AS change
    FROM ({_CHANGED_VALUES})"""

CONTACT_VERSIONS = f"""{_LOAD_CTES},
    compared AS (
        SELECT *, struct_pack({_CONTACT_VALUE_COLUMNS}) IS DISTINCT FROM lag(struct_pack({_CONTACT_VALUE_COLUMNS}))
            OVER (PARTITION BY id_empresario ORDER BY file_id) AS differs
        FROM prepared),
    numbered AS (
        SELECT *, count(*) FILTER (differs) OVER (PARTITION BY id_empresario ORDER BY file_id)
            AS version
        FROM compared)
    SELECT id_empresario, version, min(file_id) AS from_file_id,
        lead(min(file_id)) OVER (PARTITION BY id_empresario ORDER BY version) AS to_file_id,
        count(*) AS files, {_CONTACT_VALUE_COLUMNS}
    FROM numbered GROUP BY id_empresario, version, {_CONTACT_VALUE_COLUMNS}"""

_LATEST_NON_BLANK = expand_template(
    CONTACT_VALUE_COLUMNS[:-1],
    f"""first(<name> ORDER BY {_is_blank("'<name>'", "<name>::VARCHAR")}, file_id DESC NULLS LAST)
        AS <name>""",
)

CONTACTS_LATEST_NON_BLANK = f"""{_LOAD_CTES},
    versions AS (FROM empresarios UNION ALL BY NAME FROM prepared),
    merged AS (SELECT id_empresario, {_LATEST_NON_BLANK} FROM versions GROUP BY id_empresario)
    SELECT *, (
        SELECT first(v.id_centro_alta ORDER BY file_id DESC NULLS LAST) FROM versions v
        WHERE v.id_empresario = m.id_empresario AND v.id_pais IS NOT DISTINCT FROM m.id_pais
            AND v.id_centro_alta IS NOT NULL) AS id_centro_alta
    FROM merged m"""

LOOKUP_CANDIDATES = f"""
    SELECT row_id, p.id_pais, id_centro AS id_centro_alta,
        count(*) OVER (PARTITION BY row_id) AS candidates
    FROM campaign_rows
    LEFT JOIN paises p ON p.nombre = {value("pais")}
    LEFT JOIN centros c ON c.id_pais = p.id_pais AND nombre_centro = {value("centro_alta")}"""

COUNTRIES_BY_CONTACT = f"""
    SELECT r.row_id, s.row_id AS source_row_id, id_pais
    FROM campaign_rows r
    LEFT JOIN campaign_rows s
        ON s.file_id = r.file_id AND s.id_empresario = {value("r.id_empresario")}
    LEFT JOIN paises p ON p.nombre = {value("s.pais")}"""

FILE_QUALITY = f"""
    WITH r AS (SELECT *, {_COUNTRY_ID} AS id_pais FROM campaign_rows),
    resolved AS (SELECT *, {_CENTRE_ID} AS id_centro, {value("id_empresario")} AS key FROM r)
    SELECT file_id, count(*) AS file_rows, count(*) - count(key) AS missing_keys,
        count(key) - count(DISTINCT key) AS repeated_rows,
        count(*) FILTER ({_BAD_DISCOUNT}) AS bad_discounts,
        count({value("pais")}) FILTER (id_pais IS NULL) AS unknown_countries,
        count({value("centro_alta")}) FILTER (id_pais IS NOT NULL AND id_centro IS NULL)
            AS unknown_centres,
        count({value("fecha_alta")}) FILTER ({date("fecha_alta")} IS NULL) AS bad_dates,
        count({value("sexo")}) FILTER (sexo NOT IN ('Masculino', 'Femenino', 'Default'))
            AS bad_sexes
    FROM resolved GROUP BY file_id"""

_CONFLICTS = expand_template(
    PERSONAL_COLUMNS[1:],
    f"""SELECT r.row_id, '<name>' AS column_name, file_id, id_empresario, k.row_id AS kept_row_id,
        {value("k.<name>")} AS kept_value, {value("r.<name>")} AS discarded_value
    FROM campaign_rows r JOIN kept k USING (file_id, id_empresario)""",
    " UNION ALL ",
)

DISCARDED_VALUES = f"""
    WITH kept AS (
        SELECT * FROM campaign_rows WHERE NOT {_MISSING_KEY}
        QUALIFY row_id = min(row_id) OVER (PARTITION BY file_id, id_empresario))
    SELECT * FROM ({_CONFLICTS}) WHERE kept_value IS DISTINCT FROM discarded_value"""

MISPARSED_DATES = rf"""
    WITH dates AS (
        SELECT file_id, row_id, id_empresario, fecha_alta,
            try_strptime(fecha_alta, '%m/%d/%Y') AS loaded_as,
            try_strptime(fecha_alta, '%d/%m/%Y') AS corrected
        FROM campaign_rows WHERE regexp_full_match(fecha_alta, '\d\d/\d\d/{YEAR_PATTERN}')),
    day_first AS (
        SELECT file_id FROM dates GROUP BY file_id
        HAVING count(corrected) FILTER (loaded_as IS NULL)
            > count(loaded_as) FILTER (corrected IS NULL))
    SELECT * FROM dates SEMI JOIN day_first USING (file_id)
    WHERE corrected IS NOT NULL AND corrected IS DISTINCT FROM loaded_as"""

_NORMALIZED_KEY = (
    r"regexp_replace(lower(trim(id_empresario, ' ')), '^0*([0-9]+)(\.0)?$', '\1')"
)

MANGLED_KEYS = f"""
    WITH stored AS (SELECT id_empresario AS key, {_NORMALIZED_KEY} AS tidy FROM empresarios)
    SELECT id_empresario, count(DISTINCT row_id) AS file_rows, min(file_id) AS first_file_id,
        min(key) AS stored_id, count(DISTINCT key) AS stored_matches
    FROM campaign_rows ANTI JOIN empresarios USING (id_empresario) JOIN stored ON tidy = {_NORMALIZED_KEY}
    WHERE NOT {_MISSING_KEY} AND NOT {is_missing_sql("key")} GROUP BY id_empresario"""
