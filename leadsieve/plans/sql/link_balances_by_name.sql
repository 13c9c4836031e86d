WITH unnumbered AS (
    SELECT DISTINCT expediente, nombre FROM balances WHERE ruc IS NULL AND nombre IS NOT NULL
), companies AS (
    SELECT DISTINCT numero_ruc, razon_social
    FROM registro_rucs
    WHERE tipo_contribuyente = 'SOCIEDAD'
), word_sets AS (
    SELECT nombre,
           list_distinct(regexp_extract_all(replace(upper(nombre), '.', ''), '[\p{L}\p{Nd}]+'))
               AS palabras
    FROM (SELECT nombre FROM unnumbered UNION SELECT razon_social FROM companies)
), words AS (
    SELECT nombre, len(palabras) AS largo, unnest(palabras) AS palabra FROM word_sets
), matches AS (
    SELECT a.nombre, b.nombre AS razon_social,
           count(*) / (a.largo + b.largo - count(*)) AS similitud
    FROM words a JOIN words b USING (palabra)
    WHERE a.nombre IN (SELECT nombre FROM unnumbered)
    GROUP BY a.nombre, b.nombre, a.largo, b.largo
    HAVING 5 * count(*) >= 3 * (a.largo + b.largo - count(*))
)
SELECT expediente, nombre,
       first(numero_ruc ORDER BY similitud DESC, numero_ruc) AS numero_ruc,
       max(similitud) AS similitud, count(DISTINCT numero_ruc) AS candidatos
FROM unnumbered LEFT JOIN (matches JOIN companies USING (razon_social)) USING (nombre)
GROUP BY expediente, nombre
