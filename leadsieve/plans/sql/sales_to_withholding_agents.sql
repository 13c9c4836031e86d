-- uses: clean_invoices
WITH flags AS (
    SELECT numero_ruc, bool_or(e) AS especial, bool_or(a) AS agente, bool_or(o) AS obligado
    FROM (
        SELECT numero_ruc, contribuyente_especial = 'SI' AS e, agente_retencion = 'SI' AS a,
               obligado_llevar_contabilidad = 'SI' AS o
        FROM registro_rucs
        UNION ALL
        SELECT numero_ruc, especial = 'S', agente_retencion = 'S', obligado = 'S' FROM catastro
    )
    GROUP BY numero_ruc
), sales AS (
    SELECT *, CASE WHEN tipo_id_comprador = 'RUC'
                    AND regexp_full_match(id_comprador, ' *[0-9]{1,18} *')
                   THEN TRY_CAST(trim(id_comprador, ' ') AS BIGINT) END AS comprador
    FROM clean_invoices
)
SELECT ruc_vendedor, strftime(fecha, '%Y/%m') AS periodo,
       CASE WHEN comprador IS NULL THEN 'sin_ruc' WHEN numero_ruc IS NULL THEN 'desconocido'
            WHEN especial THEN 'especial' WHEN agente THEN 'agente_retencion'
            WHEN obligado THEN 'obligado' ELSE 'otro' END AS condicion_comprador,
       count(*) AS facturas, count(DISTINCT comprador) AS compradores,
       sum(total)::DECIMAL(24, 2) AS monto
FROM sales LEFT JOIN flags ON numero_ruc = comprador
GROUP BY ALL
