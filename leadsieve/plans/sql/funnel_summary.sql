-- uses: contactable_base
SELECT *, coalesce(100 * rucs / nullif(first(rucs) OVER (ORDER BY orden), 0), 0) AS porcentaje
FROM (
    SELECT 1, 'consolidada', NULL, count(DISTINCT numero_ruc) FROM consolidated_base
    UNION ALL
    SELECT 2, 'activos', 'establecimiento', count(DISTINCT numero_ruc) FROM histories
    UNION ALL
    SELECT 3, 'procesada', 'establecimiento', count(DISTINCT numero_ruc) FROM processed_base
    UNION ALL
    SELECT 4, 'filtrada', 'numero_ruc', count(DISTINCT numero_ruc) FROM filtered_base
    UNION ALL
    SELECT 5, 'presentar', 'numero_ruc', count(DISTINCT numero_ruc) FROM presented_base
    UNION ALL
    SELECT 6, 'contactabilidad', 'numero_ruc', count(DISTINCT numero_ruc) FROM contactable_base
) AS stages(orden, etapa, entidad, rucs)
