-- uses: consolidated_base, contact_combinations
WITH extended AS (
    SELECT [id_establecimiento] AS entidad, periodo IS NOT NULL AS con_periodo,
           COLUMNS(* EXCLUDE (cedula_representante_legal))::VARCHAR
    FROM consolidated_base
    LEFT JOIN (
        SELECT numero_ruc, max(COLUMNS(* EXCLUDE (numero_ruc, cedula_representante_legal)))
        FROM contact_combinations
        GROUP BY numero_ruc
    ) USING (numero_ruc)
    UNION ALL BY NAME
    -- Counts for nothing, but lists every column even if the base is empty.
    SELECT false AS con_periodo
), cells AS (
    SELECT *,
           CASE WHEN columna IN ('nombre', 'descripcion_rama', 'valor_balance_2024') THEN 'balances'
                WHEN columna IN ('periodo', 'numero_facturas', 'total_facturas', 'ticket_promedio')
                THEN 'informacion_ventas'
                WHEN regexp_matches(columna, '^(direccion|email|telefono)') THEN 'contactabilidad'
                ELSE 'informacion_general'
           END AS grupo
    FROM extended
    UNPIVOT INCLUDE NULLS (valor FOR columna IN (COLUMNS(* EXCLUDE (entidad, con_periodo))))
)
SELECT grupo, columna,
       if(grupo = 'informacion_ventas', count(valor),
          count(DISTINCT entidad) FILTER (valor IS NOT NULL)) AS cubiertos,
       if(grupo = 'informacion_ventas', count(*) FILTER (con_periodo),
          count(DISTINCT entidad)) AS total,
       coalesce(cubiertos / nullif(total, 0), 0) AS cobertura,
       CASE WHEN grupo = 'informacion_ventas' AND columna <> 'periodo'
            THEN count(*) FILTER (TRY_CAST(valor AS DOUBLE) > 0) END AS positivos
FROM cells
GROUP BY grupo, columna
