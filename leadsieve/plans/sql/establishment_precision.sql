-- uses: billing_histories as histories, history_scores
SELECT id_establecimiento, num_periodos, calidad, "precision"
FROM history_scores
