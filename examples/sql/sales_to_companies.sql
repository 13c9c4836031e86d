-- What each listed seller invoiced to other taxpayers, who may have withheld tax on it.
SELECT ruc_vendedor, '{periodo}' AS periodo, COUNT(*) AS comprobantes, SUM(total) AS total
FROM facturas
WHERE tabla_origen = 'facturas_{mes}'
  AND tipo_id_comprador = 'RUC'
  AND ruc_vendedor IN ({claves})
GROUP BY ruc_vendedor;
