-- uses: processed_base
SELECT numero_ruc, id_establecimiento AS orden, nombre_fantasia_comercial AS rotulo
FROM processed_base
