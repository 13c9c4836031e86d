-- uses: validated_invoices
SELECT tabla_origen,
       CASE WHEN valida THEN NULL
            WHEN coalesce(numero_comprobante, '') = '' THEN 'sin_comprobante'
            WHEN ruc_vendedor IS NULL THEN 'sin_vendedor'
            WHEN id_establecimiento IS NULL THEN 'sin_establecimiento'
            WHEN f.total IS NULL THEN 'sin_total'
            ELSE 'fecha_invalida'
       END AS motivo,
       count(*) AS filas, sum(f.total)::DECIMAL(24, 2) AS total,
       filas / sum(filas) OVER (PARTITION BY tabla_origen) AS proporcion
FROM validated_invoices f
GROUP BY tabla_origen, motivo
QUALIFY motivo IS NOT NULL
