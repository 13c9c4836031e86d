-- uses: swept_histories as histories, history_scores
SELECT round(tolerancia * 100)::INTEGER AS tolerancia_pct, "precision",
       count(*) AS establecimientos, sum(meses_corregidos)::BIGINT AS meses_corregidos,
       sum(ingreso_estimado) AS ingreso_estimado
FROM history_scores
GROUP BY ALL
