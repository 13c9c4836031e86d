-- uses: presented_base, listed_keys
SELECT numero_ruc,
       numero_ruc IN (SELECT clave FROM listed_keys WHERE lista = 'representantes') AS en_lista
FROM presented_base
