-- uses: extract_listed_sales
WITH registered AS (
    SELECT numero_ruc, bool_or(agente_retencion = 'SI') AS agente,
           bool_or(contribuyente_especial = 'SI') AS especial,
           bool_or(obligado_llevar_contabilidad = 'SI') AS obligado,
           count(DISTINCT numero_establecimiento) FILTER (estado_establecimiento = 'ABIERTO')
               AS abiertos
    FROM registro_rucs
    GROUP BY ALL
), cadastre AS (
    SELECT numero_ruc, bool_or(agente_retencion = 'S') AS agente,
           bool_or(especial = 'S') AS especial, bool_or(obligado = 'S') AS obligado
    FROM catastro
    GROUP BY ALL
), sales AS (
    SELECT numero_ruc, count(DISTINCT periodo) AS meses, sum(total_facturas) AS total_monto
    FROM extract_listed_sales
    GROUP BY ALL
)
SELECT clave AS numero_ruc,
       r.numero_ruc IS NOT NULL AS en_registro, c.numero_ruc IS NOT NULL AS en_catastro,
       (r.agente OR c.agente) IS TRUE AS agente_retencion,
       (r.especial OR c.especial) IS TRUE AS especial,
       (r.obligado OR c.obligado) IS TRUE AS obligado,
       coalesce(abiertos, 0) AS establecimientos_abiertos, coalesce(meses, 0) AS meses, total_monto
FROM listed_keys
LEFT JOIN registered r ON r.numero_ruc = clave
LEFT JOIN cadastre c ON c.numero_ruc = clave
LEFT JOIN sales s ON s.numero_ruc = clave
WHERE lista = 'ventas'
