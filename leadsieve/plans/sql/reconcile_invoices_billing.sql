-- uses: billing_from_invoices
WITH detail AS (
    SELECT id_establecimiento, periodo, sum(numero_facturas)::BIGINT AS facturas_detalle,
           sum(total_facturas)::DOUBLE AS monto_detalle
    FROM billing_from_invoices
    GROUP BY ALL
), delivered AS (
    SELECT id_establecimiento, periodo, sum(coalesce(numero_facturas, 0)) AS facturas_resumen,
           sum(coalesce(total_facturas, 0)) AS monto_resumen
    FROM facturacion SEMI JOIN detail USING (id_establecimiento)
    GROUP BY ALL
)
SELECT *,
       CASE WHEN facturas_resumen IS NULL THEN 'solo_detalle'
            WHEN facturas_detalle IS NULL THEN 'solo_resumen'
            WHEN facturas_detalle = facturas_resumen AND abs(monto_detalle - monto_resumen) < 0.005
            THEN 'cuadra'
            ELSE 'difiere'
       END AS estado
FROM detail FULL JOIN delivered USING (id_establecimiento, periodo)
WHERE regexp_full_match(periodo, '2025/(0[1-9]|1[0-2])')
