SELECT *,
       CASE WHEN anio BETWEEN 2000 AND 2099 THEN TRY(make_date(anio, mes, dia)) END AS fecha,
       coalesce(numero_comprobante, '') <> '' AND ruc_vendedor IS NOT NULL
           AND id_establecimiento IS NOT NULL AND total IS NOT NULL AND fecha IS NOT NULL AS valida
FROM facturas
