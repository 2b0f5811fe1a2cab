"""DuckDB reference queries for the expected streaming output once all input is processed."""

from dialbook.plans.campaigns.sql import CONTACT_CTES
from dialbook.plans.events.sql import VALIDATED_DELIVERIES
from dialbook.plans.sql import is_invalid_integer_sql, is_missing_sql
from dialbook.plans.users.sql import DEDUPLICATED_CORRECTIONS

STREAMED_CONTACTS = f"""
    WITH loaded AS (
        SELECT * FROM campaign_rows
        WHERE NOT {is_missing_sql("id_empresario")} AND NOT {is_invalid_integer_sql("descuento")}),
    {CONTACT_CTES}
    SELECT * FROM contacts_after"""

STREAMED_USERS = f"""{DEDUPLICATED_CORRECTIONS}
    SELECT id_usuario, nombre, coalesce(w.correo, u.correo) AS correo, contrasena_encriptada,
        row_id AS last_row_id
    FROM usuarios u LEFT JOIN winners w USING (id_usuario)"""

HOURLY_VERDICTS = f"""{VALIDATED_DELIVERIES}
    SELECT date_trunc('hour', received_at) AS window_start, verdict, count(*) AS deliveries,
        sum(body_bytes)::BIGINT AS body_bytes
    FROM judged GROUP BY ALL"""

TRACKING_STATUS = f"""{VALIDATED_DELIVERIES}
    SELECT guia, estatus, event_time, delivery_id,
        min(event_time) OVER (PARTITION BY guia) AS first_event_time,
        count(*) OVER (PARTITION BY guia) AS deliveries
    FROM accepted WHERE guia IS NOT NULL AND estatus IS NOT NULL AND event_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY guia ORDER BY event_time DESC, delivery_id DESC) = 1"""

EVENTS_WITH_CONTACTS = f"""{VALIDATED_DELIVERIES}
    SELECT delivery_id, guia, estatus, a.id_empresario,
        e.id_empresario IS NOT NULL AS known_contact, e.nombre, celular, p.nombre AS pais
    FROM accepted a
    LEFT JOIN empresarios e ON e.id_empresario = a.id_empresario
    LEFT JOIN paises p ON p.id_pais = e.id_pais"""
