-- uses: active_rows
SELECT id_establecimiento, count(*) AS num_periodos,
       coalesce(fsum(total_facturas), 0) AS ingreso_reportado,
       coalesce(fsum(ticket_promedio * numero_facturas), 0) AS ingreso_por_ticket
FROM active_rows
GROUP BY ALL
