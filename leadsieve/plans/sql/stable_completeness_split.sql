-- uses: billing_histories
WITH RECURSIVE cells AS (
    SELECT id_establecimiento,
           (count(DISTINCT periodo) FILTER (numero_facturas <> 0)
            + count(DISTINCT periodo) FILTER (total_facturas <> 0)
            + count(DISTINCT periodo) FILTER (ticket_promedio <> 0))::INTEGER AS celdas
    FROM billing_histories
    GROUP BY ALL
), moves(paso, umbral) AS (
    SELECT 0, avg(celdas) FROM cells
    UNION ALL
    SELECT paso + 1, coalesce((
        SELECT (avg(celdas) FILTER (celdas < umbral) + avg(celdas) FILTER (celdas >= umbral)) / 2
        FROM cells
    ), umbral)
    FROM moves
    WHERE paso < 43
)
SELECT *, (SELECT arg_max(umbral, paso) FROM moves) AS umbral,
       celdas >= (SELECT arg_max(umbral, paso) FROM moves) AS seleccionado
FROM cells
