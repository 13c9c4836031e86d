WITH r AS (
    SELECT numero_ruc, list(DISTINCT nullif(upper(trim(COLUMNS(
        '^((estado|clase|tipo)_contribuyente|actividad_economica)$'
    ), ' ')), ''))
    FROM registro_rucs
    GROUP BY numero_ruc
), c AS (
    SELECT numero_ruc, list(DISTINCT nullif(upper(trim(COLUMNS(
        '^((estado|clase|tipo)_contribuyente|actividad_economica)$'
    ), ' ')), ''))
    FROM catastro
    GROUP BY numero_ruc
)
SELECT numero_ruc,
       CASE WHEN c.numero_ruc IS NULL THEN 'solo_registro'
            WHEN r.numero_ruc IS NULL THEN 'solo_catastro' ELSE 'ambos' END AS presencia,
       list_has_any(r.estado_contribuyente, c.estado_contribuyente) AS coincide_estado,
       list_has_any(r.clase_contribuyente, c.clase_contribuyente) AS coincide_clase,
       list_has_any(r.tipo_contribuyente, c.tipo_contribuyente) AS coincide_tipo,
       list_has_any(r.actividad_economica, c.actividad_economica) AS coincide_actividad
FROM r FULL JOIN c USING (numero_ruc)
