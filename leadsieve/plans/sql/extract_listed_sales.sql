-- uses: extract_billing_months, listed_keys
SELECT *
FROM extract_billing_months
WHERE numero_ruc IN (SELECT clave FROM listed_keys WHERE lista = 'ventas')
