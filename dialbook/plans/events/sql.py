"""DuckDB reference queries for the expected output of the event jobs on the sample feed."""

from dialbook.functions.signatures import padded_keys
from dialbook.plans.sql import TIME_PATTERN, YEAR_PATTERN
from dialbook.sample_feed import ROTATED_SAMPLE_KEY, SAMPLE_KEY


def _hmac(key: str) -> str:
    inner, outer = (f"unhex('{block.hex()}')" for block in padded_keys(key))
    return f"sha256({outer} || unhex(sha256({inner} || coalesce(body, ''::BLOB))))"


def _json_field(document: str, path: str, *types: str) -> str:
    allowed_types = ", ".join(f"'{name}'" for name in types or ["VARCHAR"])
    return f"""(CASE WHEN json_type({document}, '$.{path}') IN ({allowed_types})
        THEN json_extract_string({document}, '$.{path}') END)"""


VALIDATED_DELIVERIES = rf"""WITH
    judged AS MATERIALIZED (
        SELECT delivery_id, received_at, coalesce(octet_length(body), 0) AS body_bytes,
            CASE WHEN coalesce(signature, '') = '' THEN 'missing_signature'
                WHEN signature <> {_hmac(SAMPLE_KEY)} THEN 'bad_signature'
                WHEN json_valid(try(decode(body))) THEN 'accepted' ELSE 'bad_json' END AS verdict,
            CASE WHEN verdict = 'accepted' THEN try(decode(body)) END AS payload
        FROM deliveries),
    accepted AS (
        SELECT *, {_json_field("payload", "evento")} AS evento, {_json_field("payload", "guia")} AS guia,
            {_json_field("payload", "estatus")} AS estatus, {_json_field("payload", "fecha")} AS fecha,
            {_json_field("payload", "id_empresario")} AS id_empresario,
            CASE WHEN regexp_full_match(fecha, '{YEAR_PATTERN}-\d\d-\d\dT{TIME_PATTERN}Z')
                THEN try_strptime(fecha, '%Y-%m-%dT%H:%M:%SZ') END AS event_time
        FROM judged WHERE verdict = 'accepted')"""


def _json_type_name(document: str) -> str:
    return f"""CASE WHEN json_type({document}) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE replace(lower(json_type({document})), 'varchar', 'string') END"""


ACCEPTED_EVENTS = f"""{VALIDATED_DELIVERIES}
    SELECT delivery_id, received_at, payload, {_json_type_name("payload")} AS json_type FROM accepted"""

DELIVERY_VERDICTS = f"""{VALIDATED_DELIVERIES}
    SELECT delivery_id, verdict, body_bytes, {_json_field("payload", "evento")} AS evento FROM judged"""

ROTATED_SIGNATURES = f"""
    SELECT delivery_id, {_hmac(ROTATED_SAMPLE_KEY)} AS new_signature
    FROM deliveries WHERE signature = {_hmac(SAMPLE_KEY)}"""

SHIPMENT_PACKAGES = f"""{VALIDATED_DELIVERIES},
    packages AS (
        SELECT delivery_id, generate_subscripts(elements, 1) AS package_no, unnest(elements) AS item
        FROM (SELECT delivery_id, json_extract(payload, '$.paquetes[*]') AS elements FROM accepted))
    SELECT delivery_id, coalesce(package_no, 0) AS package_no, evento, guia, estatus, event_time,
        {_json_field("payload", "paqueteria.nombre")} AS carrier, {_json_field("item", "sku")} AS sku,
        TRY_CAST({_json_field("item", "piezas", "BIGINT", "UBIGINT")} AS BIGINT) AS piezas,
        {_json_field("item", "peso", "BIGINT", "UBIGINT", "DOUBLE")}::DOUBLE AS peso
    FROM accepted LEFT JOIN packages USING (delivery_id) WHERE json_type(payload) = 'OBJECT'"""


def _json_nodes(array_path_segment: str) -> str:
    """Build a recursive query for every JSON node in the accepted payloads, with path and type."""
    return f"""WITH RECURSIVE nodes AS (
        SELECT delivery_id, received_at, '' AS path, payload::JSON AS node FROM ({ACCEPTED_EVENTS})
        UNION ALL
        SELECT delivery_id, received_at,
            nodes.path || '/' || if(json_type(node) = 'ARRAY', {array_path_segment},
                replace(replace(child.key, '~', '~0'), '/', '~1')),
            coalesce(child.value, 'null'::JSON)
        FROM nodes, json_each(node) child WHERE json_type(node) IN ('OBJECT', 'ARRAY'))
    SELECT *, {_json_type_name("node")} AS json_type FROM nodes"""


PAYLOAD_LEAVES = f"""
    SELECT delivery_id, path, json_type,
        CASE WHEN json_type IN ('string', 'boolean') THEN node ->> '$' END AS text_value,
        CASE WHEN json_type = 'number' THEN node::DOUBLE END AS number_value
    FROM ({_json_nodes("child.key")})
    WHERE json_type NOT IN ('object', 'array') OR json(node)::VARCHAR IN ('{{}}', '[]')"""

SCHEMA_PROFILE = f"""
    SELECT path, json_type, count(*) AS occurrences, count(DISTINCT delivery_id) AS deliveries,
        min(received_at) AS first_seen, max(received_at) AS last_seen
    FROM ({_json_nodes("'*'")}) GROUP BY path, json_type"""

SIGNATURE_FAILURES = f"""
    WITH signed AS MATERIALIZED (
        SELECT received_at, coalesce(body, ''::BLOB) AS content, coalesce(signature, '') AS sent,
            {_hmac(SAMPLE_KEY)} AS due
        FROM deliveries)
    SELECT received_at::DATE AS received_day,
        CASE WHEN sent = '' THEN 'absent' WHEN lower(sent) = due THEN 'upper_case'
            WHEN trim(sent, ' ') = due THEN 'padded' WHEN ends_with(sent, due) THEN 'prefixed'
            WHEN length(sent) >= 16 AND starts_with(due, sent) THEN 'cut_short'
            ELSE 'mismatch' END AS cause,
        count(*) AS deliveries, count(DISTINCT content) AS bodies,
        count(DISTINCT content) FILTER (
            content NOT IN (SELECT content FROM signed WHERE sent = due)) AS lost_bodies
    FROM signed WHERE sent <> due GROUP BY 1, 2"""
