-- uses: presented_base, keyed_contacts
SELECT *
FROM presented_base
WHERE tipo_contribuyente = 'PERSONA NATURAL'
   OR numero_ruc IN (SELECT numero_ruc FROM keyed_contacts)
