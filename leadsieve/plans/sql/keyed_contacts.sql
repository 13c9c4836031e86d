SELECT * REPLACE (TRY_CAST(trim(c.numero_ruc, ' ') AS BIGINT) AS numero_ruc)
FROM contactos c
WHERE regexp_full_match(c.numero_ruc, ' *[0-9]{1,18} *')
