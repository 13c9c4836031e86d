SELECT *
FROM registro_rucs
