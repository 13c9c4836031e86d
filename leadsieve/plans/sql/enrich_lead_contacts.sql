-- uses: presented_base, keyed_contacts
WITH jobs AS (
    SELECT ruc_empleador,
           CASE WHEN regexp_full_match(cedula_afiliado, ' *[0-9]{1,18} *')
                THEN TRY_CAST(trim(cedula_afiliado, ' ') AS BIGINT) END AS persona,
           CASE WHEN regexp_matches(telefono_sucursal, '[1-9]') THEN telefono_sucursal END AS fijo,
           CASE WHEN regexp_matches(telefono_afiliado, '[1-9]') THEN telefono_afiliado END AS movil,
           CASE WHEN regexp_full_match(trim(email_afiliado, ' '), '[^@]+@[^@]+')
                THEN lower(trim(email_afiliado, ' ')) END AS correo
    FROM afiliados
), sightings AS (
    SELECT 'fijo' AS canal, ruc_empleador AS titular, fijo AS dato FROM jobs
    UNION ALL SELECT 'movil', persona, movil FROM jobs
    UNION ALL SELECT 'correo', persona, correo FROM jobs
), commonest AS (
    SELECT canal, titular, first(dato ORDER BY veces DESC, dato) AS dato
    FROM (SELECT *, count(*) AS veces FROM sightings WHERE dato IS NOT NULL GROUP BY ALL)
    GROUP BY canal, titular
)
SELECT numero_ruc, tipo_contribuyente, cedula_representante_legal,
       numero_ruc IN (SELECT numero_ruc FROM keyed_contacts) AS en_contactos,
       f.dato AS telefono, m.dato AS telefono_representante, c.dato AS email_representante
FROM filtered_base
SEMI JOIN presented_base USING (numero_ruc)
LEFT JOIN commonest f ON f.canal = 'fijo' AND f.titular = numero_ruc
LEFT JOIN commonest m ON m.canal = 'movil' AND m.titular = cedula_representante_legal::BIGINT
LEFT JOIN commonest c ON c.canal = 'correo' AND c.titular = cedula_representante_legal::BIGINT
