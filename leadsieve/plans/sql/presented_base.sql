-- uses: filtered_base
SELECT numero_ruc, razon_social, nombre_comercial, clase_contribuyente, tipo_contribuyente,
       actividad_economica, valor_balance_2024, ticket_promedio AS ticket_promedio_2025,
       ingreso_estimado AS ingreso_estimado_2025, tipo_actividad, descripcion_corta
FROM filtered_base
WHERE tipo_actividad IS NULL OR tipo_actividad NOT IN (
    -- Activity groups that are of no commercial interest.
    'CONSTRUCCION', 'SERVICIOS PROFESIONALES Y CIENTIFICOS', 'ACTIVIDADES INMOBILIARIAS',
    'ASOCIACIONES Y ORGANIZACIONES', 'ELECTRICIDAD, GAS Y AGUA', 'ADMINISTRACION PUBLICA',
    'SERVICIOS ADMINISTRATIVOS Y DE APOYO', 'ALQUILER DE BIENES', 'MINERIA Y EXTRACCION',
    'GESTION DE RESIDUOS', 'SERVICIOS PERSONALES', 'SERVICIOS HOSPITALARIOS'
)
