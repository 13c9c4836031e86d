-- uses: extract_general_info, extract_billing_months, extract_balances
SELECT *
FROM (
    SELECT 'facturacion', numero_ruc, codigo_establecimiento, periodo, count(*), count(DISTINCT f)
    FROM extract_billing_months f
    WHERE codigo_establecimiento IS NOT NULL
    GROUP BY ALL
    UNION ALL
    SELECT 'informacion_general', numero_ruc, numero_establecimiento, NULL,
           count(*), count(DISTINCT g)
    FROM extract_general_info g
    GROUP BY ALL
    UNION ALL
    SELECT 'balances', ruc, NULL, NULL, count(*), count(DISTINCT b)
    FROM extract_balances b
    GROUP BY ALL
) AS keys(fuente, numero_ruc, numero_establecimiento, periodo, filas, versiones)
WHERE filas > 1 AND numero_ruc IS NOT NULL
