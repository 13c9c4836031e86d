-- Scores the billing rows in "histories" by trying every run of every measure.
WITH series AS (
    SELECT id_establecimiento, tolerancia, medida, list(valor ORDER BY valor) AS valores
    FROM histories UNPIVOT (valor FOR medida IN (numero_facturas, total_facturas, ticket_promedio))
    GROUP BY ALL
), starts AS (
    SELECT *, unnest(range(1, len(valores))) AS desde FROM series
), spans AS (
    SELECT *, unnest(generate_series(desde + 1, len(valores))) AS hasta FROM starts
), runs AS (
    SELECT *, list_reduce(valores[desde:hasta], lambda a, b: a + b) / (hasta - desde + 1) AS media
    FROM spans
), longest AS (
    SELECT id_establecimiento, tolerancia, medida,
           first(media ORDER BY hasta - desde DESC, desde) AS media
    FROM runs
    WHERE media <> 0
      AND abs(valores[desde] - media) <= media * tolerancia
      AND abs(valores[hasta] - media) <= media * tolerancia
    GROUP BY ALL
), typical AS (
    SELECT *, coalesce(media, valores[len(valores) // 2 + 1]) AS promedio
    FROM series LEFT JOIN longest USING (id_establecimiento, tolerancia, medida)
), averages AS (
    SELECT id_establecimiento, tolerancia, 1 - tolerancia AS piso, 1 + tolerancia AS techo,
           max(promedio) FILTER (medida = 'numero_facturas') AS promedio_facturas,
           max(promedio) FILTER (medida = 'total_facturas') AS promedio_total,
           max(promedio) FILTER (medida = 'ticket_promedio') AS promedio_ticket
    FROM typical
    GROUP BY ALL
), judged AS (
    SELECT *,
           CASE WHEN 0 IN (coalesce(numero_facturas, 0), coalesce(total_facturas, 0),
                           coalesce(ticket_promedio, 0)) THEN 0
                WHEN numero_facturas BETWEEN promedio_facturas * piso AND promedio_facturas * techo
                 AND total_facturas BETWEEN promedio_total * piso AND promedio_total * techo
                 AND ticket_promedio BETWEEN promedio_ticket * piso AND promedio_ticket * techo
                THEN 2
                ELSE 1
           END AS nota,
           promedio_total > 0 AND total_facturas < promedio_total * piso AS es_bajo
    FROM histories LEFT JOIN averages USING (id_establecimiento, tolerancia)
)
SELECT id_establecimiento, tolerancia, promedio_facturas, promedio_total, promedio_ticket,
       count(*) AS num_periodos,
       min(nota)::TINYINT AS calidad,
       CASE WHEN calidad = 0 THEN 0 WHEN num_periodos < 14 THEN 1 ELSE calidad + 1 END::TINYINT
           AS "precision",
       CASE WHEN calidad > 0 THEN fsum(if(es_bajo, promedio_total, total_facturas)) END
           AS ingreso_estimado,
       if(calidad > 0, count(*) FILTER (es_bajo), 0) AS meses_corregidos
FROM judged
GROUP BY id_establecimiento, tolerancia, promedio_facturas, promedio_total, promedio_ticket
