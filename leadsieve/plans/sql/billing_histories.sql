-- uses: extract_billing_months
SELECT *, 0.2::DOUBLE AS tolerancia
FROM extract_billing_months
WHERE id_establecimiento IS NOT NULL
