-- uses: taxpayer_rollup, income_pair
WITH reported AS (
    SELECT numero_ruc, fsum(ingreso_reportado) AS ingreso_reportado
    FROM processed_base JOIN income_pair USING (id_establecimiento)
    GROUP BY ALL
), sized AS (
    SELECT *, [
        CASE WHEN x < 500000 THEN 'menor' WHEN x <= 990000 THEN 'pequena'
             WHEN x < 1000000 THEN 'brecha' WHEN x <= 5000000 THEN 'mediana' ELSE 'mayor' END
        FOR x IN [ingreso_estimado, ingreso_reportado]
    ] AS segmentos
    FROM taxpayer_rollup JOIN reported USING (numero_ruc)
    WHERE tipo_contribuyente = 'SOCIEDAD'
)
SELECT numero_ruc, ingreso_estimado, ingreso_reportado,
       segmentos[1] AS segmento_estimado, segmentos[2] AS segmento_reportado,
       (segmento_estimado IN ('pequena', 'mediana'))
           <> (segmento_reportado IN ('pequena', 'mediana'))
           AS cambia_seleccion
FROM sized
