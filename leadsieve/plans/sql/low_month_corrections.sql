-- uses: billing_histories as histories, history_scores
SELECT id_establecimiento, periodo, total_facturas AS total_reportado,
       promedio_total AS total_corregido
FROM histories JOIN history_scores USING (id_establecimiento)
WHERE "precision" IN (1, 2) AND promedio_total > 0 AND total_facturas < promedio_total * 0.8
