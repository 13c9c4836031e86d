-- uses: processed_base
SELECT "precision", count(*) AS establecimientos,
       coalesce(sum(ingreso_estimado), 0) AS ingreso_estimado
FROM processed_base
GROUP BY ALL
