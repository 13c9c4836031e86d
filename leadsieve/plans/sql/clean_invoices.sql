-- uses: validated_invoices
SELECT ruc_vendedor, numero_comprobante, id_establecimiento, fecha, tipo_id_comprador,
       id_comprador, total, recibido_en
FROM validated_invoices
WHERE valida
QUALIFY row_number() OVER (
    PARTITION BY ruc_vendedor, numero_comprobante
    ORDER BY recibido_en DESC, total DESC, fecha DESC, id_establecimiento DESC,
             id_comprador DESC NULLS LAST, tipo_id_comprador DESC NULLS LAST
) = 1
