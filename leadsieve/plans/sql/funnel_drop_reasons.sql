-- uses: contactable_base
SELECT numero_ruc,
       CASE WHEN numero_ruc IN (SELECT numero_ruc FROM contactable_base) THEN 'seleccionado'
            WHEN numero_ruc IN (SELECT numero_ruc FROM presented_base) THEN 'sin_contacto'
            WHEN numero_ruc IN (SELECT numero_ruc FROM filtered_base) THEN 'actividad_excluida'
            WHEN tipo_contribuyente = 'PERSONA NATURAL' THEN 'persona_no_rimpe'
            WHEN tipo_contribuyente = 'SOCIEDAD' THEN 'ingreso_fuera_de_banda'
            WHEN numero_ruc IN (SELECT numero_ruc FROM processed_base) THEN 'tipo_desconocido'
            WHEN numero_ruc IN (SELECT numero_ruc FROM extract_general_info)
            THEN 'sin_establecimiento_activo'
            ELSE 'suspendido'
       END AS motivo,
       ingreso_estimado
FROM (SELECT DISTINCT numero_ruc FROM registro_rucs) LEFT JOIN taxpayer_rollup USING (numero_ruc)
