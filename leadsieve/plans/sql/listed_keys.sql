SELECT lista, TRY_CAST(trim(valor, ' ') AS BIGINT) AS clave, count(*) AS veces
FROM listas_claves
WHERE regexp_full_match(valor, ' *[0-9]{1,18} *')
GROUP BY ALL
