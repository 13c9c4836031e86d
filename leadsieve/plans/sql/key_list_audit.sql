-- uses: listed_keys, extract_billing_months
WITH taxpayers AS (
    SELECT numero_ruc AS clave FROM registro_rucs
    UNION SELECT numero_ruc FROM catastro
    UNION SELECT numero_ruc FROM facturacion
    UNION SELECT ruc_empleador FROM afiliados
    UNION SELECT ruc FROM balances
    UNION SELECT ruc_vendedor FROM facturas
),
known(lista, clave) AS (
    SELECT 'representantes', clave FROM taxpayers
    UNION SELECT 'ventas', clave FROM taxpayers
    UNION SELECT 'establecimientos', id_establecimiento FROM facturacion
    UNION SELECT 'establecimientos', id_establecimiento FROM facturas
),
filtered(lista, clave) AS (
    SELECT 'representantes', ruc_empleador FROM afiliados
    UNION SELECT 'ventas', numero_ruc FROM extract_billing_months
    UNION SELECT 'establecimientos', id_establecimiento FROM facturas
          WHERE regexp_full_match(tabla_origen, 'facturas_2025_(0[1-9]|1[0-2])')
),
keys AS (
    SELECT lista, sum(veces)::BIGINT AS legibles, count(*) AS distintas,
           count(*) - count(known.clave) AS ajenas, count(*) - count(filtered.clave) AS ociosas
    FROM listed_keys
    LEFT JOIN known USING (lista, clave)
    LEFT JOIN filtered USING (lista, clave)
    GROUP BY lista
)
SELECT lista, lineas, lineas - coalesce(legibles, 0) AS ilegibles,
       coalesce(legibles - distintas, 0) AS repetidas, coalesce(distintas, 0) AS claves,
       CASE WHEN en_uso THEN coalesce(ajenas, 0) END AS desconocidas,
       CASE WHEN en_uso THEN coalesce(ociosas, 0) END AS sin_filas
FROM (
    SELECT lista, count(*) AS lineas,
           lista IN ('representantes', 'ventas', 'establecimientos') AS en_uso
    FROM listas_claves
    GROUP BY lista
)
LEFT JOIN keys USING (lista)
