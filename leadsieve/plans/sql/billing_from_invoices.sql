-- uses: clean_invoices
SELECT ruc_vendedor AS numero_ruc, id_establecimiento, strftime(fecha, '%Y/%m') AS periodo,
       count(*) AS numero_facturas, sum(total)::DECIMAL(24, 2) AS total_facturas,
       sum(total)::DOUBLE / count(*) AS ticket_promedio
FROM clean_invoices
GROUP BY ALL
