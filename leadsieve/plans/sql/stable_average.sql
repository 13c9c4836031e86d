-- uses: billing_histories as histories, history_scores
SELECT id_establecimiento, promedio_facturas, promedio_total, promedio_ticket
FROM history_scores
