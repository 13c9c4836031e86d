-- uses: filtered_base
SELECT actividad_economica, tipo_actividad,
       count(*) FILTER (tipo_contribuyente = 'PERSONA NATURAL') AS personas,
       count(*) FILTER (tipo_contribuyente = 'SOCIEDAD') AS sociedades,
       coalesce(sum(ingreso_estimado), 0) AS ingreso_estimado,
       avg(ticket_promedio) AS ticket_promedio
FROM filtered_base
GROUP BY ALL
