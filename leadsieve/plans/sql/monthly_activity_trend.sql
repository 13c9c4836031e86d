-- uses: active_rows
WITH months AS (
    SELECT tipo_actividad, periodo, posicion,
           count(DISTINCT id_establecimiento) AS establecimientos,
           coalesce(sum(total_facturas), 0) AS monto
    FROM active_rows
    JOIN analysed_months USING (periodo)
    LEFT JOIN actividades USING (actividad_economica)
    GROUP BY ALL
)
SELECT m.* EXCLUDE (posicion),
       CASE WHEN sum(m.monto) OVER whole > 0 THEN m.monto / sum(m.monto) OVER whole END
           AS proporcion,
       CASE WHEN earlier.monto > 0 THEN m.monto / earlier.monto END AS razon_mes_anterior
FROM months m
LEFT JOIN months earlier
  ON earlier.tipo_actividad IS NOT DISTINCT FROM m.tipo_actividad
 AND earlier.posicion = m.posicion - 1
WINDOW whole AS (PARTITION BY m.periodo)
