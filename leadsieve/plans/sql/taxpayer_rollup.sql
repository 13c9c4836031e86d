-- uses: billing_signs as signs, trade_names
WITH described AS (
    SELECT numero_ruc, razon_social, clase_contribuyente, tipo_contribuyente, actividad_economica,
           cedula_representante_legal, valor_balance_2024
    FROM processed_base
    QUALIFY row_number() OVER (PARTITION BY numero_ruc ORDER BY id_establecimiento) = 1
), totals AS (
    SELECT numero_ruc, floor(avg("precision"))::TINYINT AS "precision",
           coalesce(sum(numero_facturas), 0) AS numero_facturas,
           coalesce(fsum(ingreso_estimado), 0) AS ingreso_estimado,
           avg(ticket_promedio) AS ticket_promedio
    FROM processed_base
    GROUP BY ALL
)
SELECT *
FROM described
JOIN totals USING (numero_ruc)
JOIN trade_names USING (numero_ruc)
LEFT JOIN actividades USING (actividad_economica)
