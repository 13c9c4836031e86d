-- uses: clean_invoices
WITH days AS (
    SELECT id_establecimiento, sum(total) AS monto,
           row_number() OVER ascending AS puesto,
           sum(sum(total)) OVER ascending AS acumulado
    FROM clean_invoices
    GROUP BY id_establecimiento, fecha
    WINDOW ascending AS (PARTITION BY id_establecimiento ORDER BY sum(total), fecha)
), runs AS (
    SELECT id_establecimiento, a.puesto AS desde, b.puesto - a.puesto + 1 AS largo,
           b.acumulado - a.acumulado + a.monto AS suma
    FROM days a JOIN days b USING (id_establecimiento)
    WHERE largo >= 2 AND suma > 0
      AND 5 * largo * a.monto >= 4 * suma AND 5 * largo * b.monto <= 6 * suma
    QUALIFY row_number() OVER (PARTITION BY id_establecimiento ORDER BY largo DESC, desde) = 1
)
SELECT id_establecimiento, count(*) AS dias, coalesce(largo, 0) AS dias_estables,
       coalesce(suma::DOUBLE / largo, list(monto ORDER BY monto)[count(*) // 2 + 1]::DOUBLE)
           AS promedio_diario
FROM days LEFT JOIN runs USING (id_establecimiento)
GROUP BY id_establecimiento, largo, suma
