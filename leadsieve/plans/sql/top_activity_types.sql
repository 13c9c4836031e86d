-- uses: filtered_base
SELECT row_number() OVER (ORDER BY count(*) DESC, tipo_actividad NULLS LAST)::INTEGER AS puesto,
       tipo_actividad, count(*) AS rucs
FROM filtered_base
GROUP BY tipo_actividad
QUALIFY puesto <= 10
