-- uses: filtered_base
SELECT tipo_actividad, variable, count(*) AS rucs, count(valor) AS cubiertos,
       cubiertos / rucs AS cobertura,
       CASE WHEN variable NOT IN ('razon_social', 'nombre_comercial', 'cedula_representante_legal')
            THEN avg(TRY_CAST(valor AS DOUBLE)) END AS promedio
FROM (SELECT COLUMNS(*)::VARCHAR FROM filtered_base)
UNPIVOT INCLUDE NULLS (valor FOR variable IN (
    razon_social, nombre_comercial, cedula_representante_legal, valor_balance_2024, "precision",
    numero_facturas, ingreso_estimado, ticket_promedio
))
GROUP BY tipo_actividad, variable
