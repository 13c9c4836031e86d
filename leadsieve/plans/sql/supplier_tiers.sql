-- uses: clean_invoices, listed_keys
WITH RECURSIVE supplies AS (
    SELECT DISTINCT ruc_vendedor, TRY_CAST(trim(id_comprador, ' ') AS BIGINT) AS comprador
    FROM clean_invoices
    WHERE tipo_id_comprador = 'RUC' AND regexp_full_match(id_comprador, ' *[0-9]{1,18} *')
), tiers(numero_ruc, nivel) USING KEY (numero_ruc) AS (
    SELECT clave, 0 FROM listed_keys WHERE lista = 'ventas'
    UNION ALL
    SELECT DISTINCT ruc_vendedor, nivel + 1
    FROM tiers JOIN supplies ON comprador = numero_ruc
    WHERE ruc_vendedor NOT IN (SELECT numero_ruc FROM recurring.tiers)
)
SELECT *
FROM tiers
