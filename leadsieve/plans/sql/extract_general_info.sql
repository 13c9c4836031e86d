SELECT numero_ruc, numero_establecimiento, razon_social, nombre_fantasia_comercial,
       clase_contribuyente, tipo_contribuyente, actividad_economica
FROM registro_rucs
WHERE estado_contribuyente <> 'SUSPENDIDO'
