-- uses: contactable_base
SELECT grouping(b.tipo_contribuyente) = 1 AS es_total,
       if(es_total, 'TOTAL', b.tipo_contribuyente) AS tipo_contribuyente,
       count(DISTINCT numero_ruc) AS rucs,
       if(es_total, 1, rucs / (SELECT count(*) FROM contactable_base)) AS proporcion,
       coalesce(avg(ingreso_estimado_2025), 0) AS ingreso_promedio
FROM contactable_base b
GROUP BY ROLLUP (b.tipo_contribuyente)
