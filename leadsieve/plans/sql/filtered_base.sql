-- uses: taxpayer_rollup
SELECT *
FROM taxpayer_rollup
WHERE (tipo_contribuyente = 'PERSONA NATURAL' AND clase_contribuyente = 'RIMPE')
   OR (tipo_contribuyente = 'SOCIEDAD' AND ingreso_estimado BETWEEN 500000 AND 990000)
   OR (tipo_contribuyente = 'SOCIEDAD' AND ingreso_estimado BETWEEN 1000000 AND 5000000)
