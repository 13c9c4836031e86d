-- uses: extract_billing_months
SELECT id_establecimiento, numero_ruc, codigo_establecimiento, min(periodo) AS desde,
       max(periodo) AS hasta, coalesce(sum(total_facturas), 0) AS monto
FROM extract_billing_months
WHERE id_establecimiento IS NOT NULL AND numero_ruc IS NOT NULL
  AND codigo_establecimiento IS NOT NULL
GROUP BY id_establecimiento, numero_ruc, codigo_establecimiento
QUALIFY count(*) OVER (PARTITION BY id_establecimiento) > 1
