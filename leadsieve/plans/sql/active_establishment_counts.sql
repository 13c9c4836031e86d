-- uses: consolidated_base
SELECT count(DISTINCT numero_ruc) AS rucs_total,
       count(DISTINCT numero_ruc) FILTER (id_establecimiento IS NOT NULL) AS rucs_con_id,
       count(DISTINCT numero_ruc) FILTER (id_establecimiento IS NULL) AS rucs_sin_id,
       count(DISTINCT id_establecimiento) AS establecimientos_activos,
       coalesce(rucs_sin_id / nullif(rucs_total, 0), 0) AS proporcion_sin_id
FROM consolidated_base
