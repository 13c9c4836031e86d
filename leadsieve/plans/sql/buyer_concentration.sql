-- uses: clean_invoices
WITH purchases AS (
    SELECT ruc_vendedor, sum(total) AS compras,
           nullif(nullif(ltrim(trim(id_comprador, ' '), '0'), ''), '9999999999999') AS comprador
    FROM clean_invoices
    GROUP BY ALL
)
SELECT ruc_vendedor, sum(compras)::DECIMAL(24, 2) AS monto,
       coalesce(sum(compras) FILTER (comprador IS NULL), 0)::DECIMAL(24, 2) AS monto_anonimo,
       count(comprador) AS compradores,
       first(comprador ORDER BY compras DESC, comprador) FILTER (comprador IS NOT NULL)
           AS comprador_principal,
       CASE WHEN monto > 0
            THEN (max(compras) FILTER (comprador IS NOT NULL))::DOUBLE / monto::DOUBLE
       END AS proporcion_principal
FROM purchases
GROUP BY ruc_vendedor
