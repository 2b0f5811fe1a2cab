"""DuckDB reference queries for the identity jobs."""

from dialbook.plans.sql import expand_template, is_missing_sql
from dialbook.tables import CONTACT_TEXT_COLUMNS, CONTACT_VALUE_COLUMNS

IDENTITY_CLUSTERS = r"""
    WITH RECURSIVE phones AS (
        SELECT id_empresario, regexp_replace(unnest([telefono, celular]), '\.0$', '') AS phone
        FROM empresarios),
    held AS (
        SELECT id_empresario, ltrim(regexp_replace(phone, '[^0-9]', '', 'g'), '0') AS identifier
        FROM phones WHERE length(identifier) >= 7
        UNION SELECT id_empresario, lower(trim(mail, ' ')) FROM empresarios WHERE mail LIKE '%@%'),
    personal AS (SELECT * FROM held QUALIFY count(*) OVER (PARTITION BY identifier) <= 20),
    links AS (
        SELECT a.id_empresario AS here, b.id_empresario AS there
        FROM personal a JOIN personal b USING (identifier)),
    reach (id_empresario, here) AS (
        SELECT id_empresario, id_empresario FROM empresarios
        UNION SELECT id_empresario, there FROM reach JOIN links USING (here))
    SELECT id_empresario, min(here) AS cluster_id, count(*) AS cluster_size
    FROM reach GROUP BY id_empresario"""

_LATEST_VALUE = "first(<name> ORDER BY fecha_alta DESC NULLS LAST, id_empresario)"
_LATEST_NON_MISSING = f"coalesce({_LATEST_VALUE} FILTER (NOT {is_missing_sql('<name>')}), {_LATEST_VALUE})"

MERGED_CONTACTS = f"""
    WITH members AS (SELECT id_empresario, count(*) AS n FROM campania_eos GROUP BY ALL)
    SELECT {expand_template(("id_empresario",), _LATEST_VALUE + " AS <name>")},
        {expand_template(CONTACT_TEXT_COLUMNS, _LATEST_NON_MISSING + " AS <name>")},
        {expand_template(CONTACT_VALUE_COLUMNS[len(CONTACT_TEXT_COLUMNS) :], _LATEST_VALUE + " AS <name>")},
        count(*) AS merged_contacts, coalesce(sum(n), 0)::BIGINT AS memberships
    FROM empresarios
    JOIN ({IDENTITY_CLUSTERS}) USING (id_empresario)
    LEFT JOIN members USING (id_empresario)
    GROUP BY cluster_id"""
