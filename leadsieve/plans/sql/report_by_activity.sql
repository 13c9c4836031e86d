-- uses: contactable_base
SELECT grouping(b.tipo_actividad) = 1 AS es_total,
       if(es_total, 'TOTAL', b.tipo_actividad) AS tipo_actividad,
       count(DISTINCT numero_ruc) AS rucs,
       if(es_total, 1, rucs / (SELECT count(*) FROM contactable_base)) AS proporcion,
       coalesce(avg(ingreso_estimado_2025), 0) AS ingreso_promedio,
       coalesce(median(ticket_promedio_2025), 0) AS ticket_mediana,
       rucs >= 100 AND NOT es_total AS destacado
FROM contactable_base b
GROUP BY ROLLUP (b.tipo_actividad)
