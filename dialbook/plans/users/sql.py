"""DuckDB reference queries for the user jobs."""

from dialbook.plans.sql import is_missing_sql

DEDUPLICATED_CORRECTIONS = f"""WITH winners AS (
    SELECT * FROM email_updates WHERE id_usuario IS NOT NULL AND NOT {is_missing_sql("correo")}
    QUALIFY row_id = max(row_id) OVER (PARTITION BY id_usuario))"""

USERS_AFTER_CORRECTIONS = f"""{DEDUPLICATED_CORRECTIONS}
    SELECT id_usuario, nombre, coalesce(w.correo, u.correo) AS correo, contrasena_encriptada
    FROM usuarios u LEFT JOIN winners w USING (id_usuario)"""

USERS_AFTER_UPSERT = f"""{DEDUPLICATED_CORRECTIONS}
    SELECT id_usuario, nombre, coalesce(w.correo, u.correo) AS correo, contrasena_encriptada,
        CASE WHEN u.id_usuario IS NULL THEN 'inserted'
            WHEN w.correo IS NULL OR w.correo = u.correo THEN 'unchanged'
            ELSE 'updated' END AS action
    FROM usuarios u FULL JOIN winners w USING (id_usuario)"""

CORRECTION_OUTCOMES = f"""{DEDUPLICATED_CORRECTIONS},
    judged AS (
        SELECT row_id, e.id_usuario, e.correo, u.correo AS stored,
            CASE WHEN e.id_usuario IS NULL THEN 'missing_id'
                WHEN {is_missing_sql("e.correo")} THEN 'missing_address'
                WHEN u.id_usuario IS NULL THEN 'unknown_user'
                WHEN row_id IN (SELECT row_id FROM winners) THEN 'applied'
                ELSE 'superseded' END AS outcome
        FROM email_updates e LEFT JOIN usuarios u ON u.id_usuario = e.id_usuario),
    replaced AS (
        SELECT row_id, lag(correo, 1, stored) OVER (PARTITION BY id_usuario ORDER BY row_id)
            AS previous_correo
        FROM judged WHERE outcome IN ('applied', 'superseded'))
    SELECT row_id, id_usuario, correo, outcome, previous_correo
    FROM judged LEFT JOIN replaced USING (row_id)"""

SHARED_ADDRESSES = f"""
    WITH after AS (
        SELECT id_usuario, lower(trim(correo, ' ')) AS address FROM ({USERS_AFTER_CORRECTIONS}))
    SELECT address, count(*) AS users_after,
        (SELECT count(*) FROM usuarios WHERE lower(trim(correo, ' ')) = address) AS users_before,
        min(id_usuario) AS first_user
    FROM after WHERE contains(address, '@') GROUP BY address HAVING count(*) > 1"""

PASSWORD_HASH_AUDIT = r"""
    WITH parsed AS (
        SELECT id_usuario, contrasena_encriptada AS stored,
            CASE WHEN regexp_full_match(stored, '\$2[aby]\$[0-9]{2}\$[A-Za-z0-9./]{53}')
                AND stored[5:6] BETWEEN '04' AND '31' THEN stored END AS usable
        FROM usuarios)
    SELECT id_usuario,
        CASE WHEN coalesce(stored, '') = '' THEN 'absent' WHEN usable IS NULL THEN 'malformed'
            WHEN usable[5:6] < '12' THEN 'weak' ELSE 'ok' END AS status,
        usable[5:6]::BIGINT AS cost,
        nullif(count(usable) OVER (PARTITION BY usable[8:29]), 0) AS salt_users
    FROM parsed"""
