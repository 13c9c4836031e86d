-- uses: consolidated_base
SELECT DISTINCT numero_ruc, tipo_contribuyente, c.cedula_representante_legal,
       CASE WHEN regexp_full_match(r.cedula_representante_legal, '[0-9]{1,18}') THEN 'declarada'
            WHEN tipo_contribuyente = 'PERSONA NATURAL' THEN 'derivada'
            WHEN r.cedula_representante_legal IS NOT NULL THEN 'no_numerica'
            ELSE 'desconocida'
       END AS origen
FROM consolidated_base c LEFT JOIN extract_representatives r USING (numero_ruc)
