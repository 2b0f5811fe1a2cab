"""DuckDB reference queries for the upload jobs that can be expressed without parsing CSV."""

DUPLICATE_UPLOADS = """
    WITH files AS (
        SELECT upload_id, id_campania, regexp_replace(hex(content), '^EFBBBF', '') AS digits
        FROM campaign_uploads)
    SELECT upload_id, id_campania, min(upload_id) OVER same AS first_upload_id,
        row_number() OVER same AS copy_no, length(digits) // 2 AS content_bytes
    FROM files WHERE digits <> ''
    WINDOW same AS (PARTITION BY id_campania, digits ORDER BY upload_id)
    QUALIFY copy_no > 1"""
