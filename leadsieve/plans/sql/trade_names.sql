-- The three most frequent words of each taxpayer in "signs".
WITH split AS (
    SELECT *, regexp_split_to_array(rotulo, '[\t-\r\x{85}\p{Z}]+') AS palabras FROM signs
), words AS (
    SELECT *, unnest(palabras) AS palabra, generate_subscripts(palabras, 1) AS lugar FROM split
), counted AS (
    SELECT numero_ruc, palabra, count(*) AS usos, min((orden, rotulo, lugar)) AS primero
    FROM words
    WHERE regexp_full_match(palabra, '[A-ZÁÉÍÓÚÑ]{2,}')
      AND palabra NOT IN ('DE', 'LA', 'EL', 'LOS', 'LAS', 'DEL', 'EN', 'SAN', 'SANTA', 'MI', 'SA',
                          'CIA', 'LTDA', 'II', 'III', 'AV', 'CALLE', 'VIA', 'KM', 'NO', 'NRO')
    GROUP BY ALL
)
SELECT numero_ruc,
       coalesce(array_to_string(list(palabra ORDER BY usos DESC, primero)[1:3], ' '), '')
           AS nombre_comercial
FROM (SELECT DISTINCT numero_ruc FROM signs) LEFT JOIN counted USING (numero_ruc)
GROUP BY ALL
