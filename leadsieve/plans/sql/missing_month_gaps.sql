-- uses: billing_histories
WITH absent AS (
    SELECT *,
           posicion - row_number() OVER (PARTITION BY id_establecimiento ORDER BY posicion) AS racha
    FROM (
        SELECT id_establecimiento, unnest(range(14)) AS posicion
        FROM (SELECT DISTINCT id_establecimiento FROM billing_histories)
    )
    JOIN analysed_months USING (posicion)
    ANTI JOIN billing_histories USING (id_establecimiento, periodo)
)
SELECT id_establecimiento, min(periodo) AS desde, max(periodo) AS hasta, count(*)::INTEGER AS meses,
       CASE WHEN desde = '2025/01' THEN 'inicio' WHEN hasta = '2026/02' THEN 'fin'
            ELSE 'intermedio' END AS tipo
FROM absent
GROUP BY id_establecimiento, racha
