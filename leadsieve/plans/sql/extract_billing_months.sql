-- uses: analysed_months
SELECT numero_ruc, codigo_establecimiento, id_establecimiento, periodo,
       numero_facturas, total_facturas, ticket_promedio
FROM facturacion
WHERE periodo IN (SELECT periodo FROM analysed_months)
