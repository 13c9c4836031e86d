-- uses: processed_base
SELECT actividad_economica, count(*) AS establecimientos, count(DISTINCT numero_ruc) AS rucs,
       coalesce(sum(ingreso_estimado), 0) AS ingreso_estimado
FROM processed_base ANTI JOIN actividades USING (actividad_economica)
GROUP BY ALL
