SELECT DISTINCT * EXCLUDE (numero_ruc)
FROM catastro
