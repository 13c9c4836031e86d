-- uses: active_rows as histories, history_scores
WITH described AS (
    SELECT id_establecimiento, numero_ruc, numero_establecimiento, razon_social,
           nombre_fantasia_comercial, clase_contribuyente, tipo_contribuyente, actividad_economica,
           cedula_representante_legal, valor_balance_2024
    FROM histories
    QUALIFY row_number() OVER (
        PARTITION BY id_establecimiento
        ORDER BY periodo, numero_ruc, numero_establecimiento, razon_social,
                 nombre_fantasia_comercial, clase_contribuyente, tipo_contribuyente,
                 actividad_economica, cedula_representante_legal, valor_balance_2024
    ) = 1
), totals AS (
    SELECT id_establecimiento, coalesce(sum(numero_facturas), 0) AS numero_facturas,
           avg(ticket_promedio) AS ticket_promedio
    FROM histories
    GROUP BY ALL
)
SELECT described.*, num_periodos, numero_facturas, ticket_promedio, "precision", ingreso_estimado,
       CASE WHEN num_periodos = 14 AND "precision" > 0 THEN ingreso_estimado END AS ingreso_modelo
FROM described
JOIN totals USING (id_establecimiento)
JOIN history_scores USING (id_establecimiento)
