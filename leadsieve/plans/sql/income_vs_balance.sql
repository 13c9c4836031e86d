-- uses: taxpayer_rollup
SELECT tipo_actividad, "precision", count(*) AS rucs, quantile_cont(razon, 0.25) AS razon_p25,
       quantile_cont(razon, 0.5) AS razon_mediana, quantile_cont(razon, 0.75) AS razon_p75
FROM (SELECT *, ingreso_estimado * 12 / 14 / valor_balance_2024 AS razon FROM taxpayer_rollup)
WHERE ingreso_estimado > 0 AND valor_balance_2024 > 0
GROUP BY ALL
