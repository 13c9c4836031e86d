-- uses: filtered_base, income_pair, unclassified_activities
SELECT *, violaciones = 0 AS aprobado
FROM (
    SELECT 'id_repetido', count(*)
    FROM (SELECT 1 FROM processed_base GROUP BY id_establecimiento HAVING count(*) > 1)
    UNION ALL
    SELECT 'precision_invalida', count(*) FROM processed_base WHERE "precision" NOT BETWEEN 0 AND 3
    UNION ALL
    SELECT 'ingreso_negativo', count(*) FROM processed_base WHERE ingreso_estimado < 0
    UNION ALL
    SELECT 'periodos_fuera_de_rango', count(*)
    FROM processed_base WHERE num_periodos NOT BETWEEN 1 AND 14
    UNION ALL
    SELECT 'actividad_sin_clasificar', count(*) FROM unclassified_activities
    UNION ALL
    SELECT 'reportado_negativo', count(*) FROM income_pair WHERE ingreso_reportado < 0
    UNION ALL
    SELECT 'persona_no_rimpe', count(*) FROM filtered_base
    WHERE tipo_contribuyente = 'PERSONA NATURAL' AND clase_contribuyente IS DISTINCT FROM 'RIMPE'
    UNION ALL
    SELECT 'sociedad_fuera_de_banda', count(*) FROM filtered_base
    WHERE tipo_contribuyente = 'SOCIEDAD' AND ingreso_estimado NOT BETWEEN 500000 AND 990000
      AND ingreso_estimado NOT BETWEEN 1000000 AND 5000000
    UNION ALL
    SELECT 'base_vacia', (count(*) = 0)::BIGINT FROM filtered_base
    UNION ALL
    SELECT 'actividad_repetida', count(*)
    FROM (SELECT 1 FROM actividades GROUP BY actividad_economica HAVING count(*) > 1)
    UNION ALL
    SELECT 'tipo_vacio', count(*) FROM actividades WHERE coalesce(tipo_actividad, '') = ''
) AS checks(control, violaciones)
