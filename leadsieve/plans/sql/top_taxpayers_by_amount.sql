-- uses: extract_listed_sales
SELECT numero_ruc, sum(s.total_facturas) AS total_monto, sum(numero_facturas) AS total_facturas
FROM extract_listed_sales s
GROUP BY ALL
