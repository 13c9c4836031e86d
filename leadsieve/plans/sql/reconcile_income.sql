-- uses: processed_base, income_pair
SELECT id_establecimiento, "precision", ingreso_estimado, ingreso_reportado,
       CASE WHEN ingreso_estimado IS NULL THEN 'sin_estimado'
            WHEN abs(ingreso_estimado - ingreso_reportado) < 0.01 THEN 'cuadra'
            WHEN "precision" = 0 THEN 'imputado'
            WHEN "precision" IN (1, 2) AND ingreso_estimado > ingreso_reportado THEN 'corregido'
            ELSE 'descuadre'
       END AS estado
FROM processed_base JOIN income_pair USING (id_establecimiento)
