-- uses: contactable_base
WITH channels AS (
    SELECT numero_ruc, unnest([telefono, telefono_representante]) AS numero,
           lower(trim(unnest([email, email_representante]), ' ')) AS correo
    FROM keyed_contacts
)
SELECT numero_ruc, razon_social, nombre_comercial,
       list_sort(list_distinct(list(
           CASE WHEN numero BETWEEN 1 AND 1e15 AND numero = floor(numero) THEN numero::BIGINT END
       ))) AS telefonos,
       list_sort(list_distinct(list(
           CASE WHEN regexp_full_match(correo, '[^@]+@[^@]+') THEN correo END
       ))) AS correos
FROM contactable_base LEFT JOIN channels USING (numero_ruc)
GROUP BY ALL
