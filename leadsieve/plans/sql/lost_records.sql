-- uses: filtered_base
SELECT id_establecimiento, numero_ruc, clase_contribuyente, tipo_contribuyente
FROM processed_base
WHERE clase_contribuyente = 'RIMPE' AND numero_ruc NOT IN (
    SELECT numero_ruc FROM filtered_base WHERE tipo_contribuyente = 'PERSONA NATURAL'
)
