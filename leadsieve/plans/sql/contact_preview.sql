-- uses: contactable_base
SELECT numero_ruc, cedula_representante_legal
FROM filtered_base SEMI JOIN contactable_base USING (numero_ruc)
