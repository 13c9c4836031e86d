-- uses: billing_histories as histories, history_scores
SELECT id_establecimiento, "precision", ingreso_estimado, meses_corregidos
FROM history_scores
