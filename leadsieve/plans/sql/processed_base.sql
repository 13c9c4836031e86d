-- uses: scored_establishments
SELECT * EXCLUDE (ingreso_modelo) REPLACE (
    coalesce(
        ingreso_estimado,
        median(ingreso_modelo) FILTER (actividad_economica IS NOT NULL)
            OVER (PARTITION BY actividad_economica),
        median(ingreso_modelo) OVER ()
    ) AS ingreso_estimado
)
FROM scored_establishments
