"""Table names and schemas shared across jobs."""

# Input tables.
CAMPAIGN_ROWS = "campaign_rows"
PARTNER_ROWS = "partner_rows"
UPLOADS = "campaign_uploads"
EMAIL_UPDATES = "email_updates"
DELIVERIES = "deliveries"

# Warehouse tables.
COUNTRIES = "paises"
CENTRES = "centros"
CONTACTS = "empresarios"
MEMBERSHIPS = "campania_eos"
DETAILS = "detalle_contactos"
CAMPAIGN_COUNTRIES = "campanias_paises"
USERS = "usuarios"
CALLS = "registro_llamadas"

# Upsert targets and their primary keys.
HOURLY_VERDICTS = "hourly_verdicts"
TRACKING_STATUS = "tracking_status"
PRIMARY_KEYS = {
    CONTACTS: ("id_empresario",),
    USERS: ("id_usuario",),
    HOURLY_VERDICTS: ("window_start", "verdict"),
    TRACKING_STATUS: ("guia",),
}

# Quarantine tables: rejected input, with a ``reason`` column.
REJECTED_ROWS = "rejected_campaign_rows"
REJECTED_UPLOADS = "rejected_uploads"
REJECTED_RECORDS = "rejected_upload_records"
REJECTED_CSV_RECORDS = "rejected_csv_records"
REJECTED_EMAIL_UPDATES = "rejected_email_updates"
REJECTED_DELIVERIES = "rejected_deliveries"

# The first ten columns of a campaign file. Any further columns are free-form attributes.
PERSONAL_COLUMNS = (
    "id_empresario",
    "nombre",
    "mail",
    "telefono",
    "celular",
    "pais",
    "descuento",
    "fecha_alta",
    "sexo",
    "centro_alta",
)

# Non-key columns of the contact table, and the allowed values of ``sexo``.
CONTACT_TEXT_COLUMNS = ("nombre", "mail", "telefono", "celular")
CONTACT_VALUE_COLUMNS = (
    *CONTACT_TEXT_COLUMNS,
    "id_pais",
    "descuento",
    "fecha_alta",
    "sexo",
    "id_centro_alta",
)
SEXES = ("Masculino", "Femenino", "Default")
UNKNOWN_SEX = "Default"

# The ``resultado`` value of an answered call.
ANSWERED = "contestada"

# Input schemas are declared explicitly because streaming reads cannot infer them.
INPUT_SCHEMAS = {
    CAMPAIGN_ROWS: """
        row_id bigint, file_id bigint, id_campania bigint, received_at timestamp_ntz,
        id_empresario string, nombre string, mail string, telefono string, celular string,
        pais string, descuento string, fecha_alta string, sexo string, centro_alta string,
        segmento string, saldo string, ultima_compra string, nota string""",
    UPLOADS: """
        upload_id bigint, id_campania bigint, file_name string, received_at timestamp_ntz,
        content binary""",
    EMAIL_UPDATES: "row_id bigint, id_usuario bigint, correo string, area string",
    DELIVERIES: "delivery_id bigint, received_at timestamp_ntz, body binary, signature string",
}
