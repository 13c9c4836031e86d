-- uses: listed_establishment_invoices
SELECT * EXCLUDE (tabla_origen)
FROM listed_establishment_invoices
WHERE regexp_full_match(tabla_origen, 'facturas_2025_(0[1-9]|1[0-2])')
