SELECT numero_ruc, numero_establecimiento AS orden, nombre_fantasia_comercial AS rotulo
FROM registro_rucs
