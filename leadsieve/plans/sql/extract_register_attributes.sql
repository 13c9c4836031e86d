SELECT DISTINCT * EXCLUDE (
    numero_ruc, numero_establecimiento, razon_social, nombre_fantasia_comercial,
    identificacion_representante_legal, direccion_completa
)
FROM registro_rucs
