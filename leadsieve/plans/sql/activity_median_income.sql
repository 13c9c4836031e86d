-- uses: scored_establishments
SELECT actividad_economica, count(ingreso_modelo) AS referencias,
       count(*) FILTER ("precision" = 0) AS imputados,
       actividad_economica IS NULL OR referencias = 0 AS usa_global,
       if(usa_global, (SELECT median(ingreso_modelo / 14) FROM scored_establishments),
          median(ingreso_modelo / 14)) AS mediana_ingreso_periodo
FROM scored_establishments
GROUP BY actividad_economica
