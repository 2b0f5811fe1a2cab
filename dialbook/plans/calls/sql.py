"""DuckDB reference queries for the expected output of the call jobs."""

CALLS_AFTER_RESET = "SELECT * REPLACE (false AS en_llamada) FROM registro_llamadas"

STALE_CALLS = """
    WITH aged AS (
        SELECT *, epoch_us(max(inicio) OVER ()) - epoch_us(inicio) AS micros FROM registro_llamadas)
    SELECT id_registro, id_usuario, id_campania_eo, id_campania, micros // 1000000 AS stuck_seconds
    FROM aged LEFT JOIN campania_eos USING (id_campania_eo)
    WHERE en_llamada AND (inicio IS NULL OR micros > 7200000000)"""

CALL_COVERAGE = """
    SELECT id_campania, count(DISTINCT id_campania_eo) AS memberships, count(id_registro) AS calls,
        count(DISTINCT id_campania_eo) FILTER (id_registro IS NOT NULL) AS called,
        count(DISTINCT id_campania_eo) FILTER (resultado = 'contestada') AS answered,
        count(DISTINCT id_campania_eo) FILTER (en_llamada) AS locked,
        called / memberships AS coverage
    FROM campania_eos LEFT JOIN registro_llamadas USING (id_campania_eo) GROUP BY id_campania"""

DUPLICATE_CALLS = """
    SELECT a.id_registro, id_campania_eo, id_usuario, inicio, min(b.id_registro) AS kept_id
    FROM registro_llamadas a JOIN registro_llamadas b USING (id_campania_eo, id_usuario, inicio)
    WHERE b.id_registro < a.id_registro GROUP BY ALL"""
