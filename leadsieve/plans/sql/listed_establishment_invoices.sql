-- uses: listed_keys
SELECT dia, mes, anio, numero_comprobante, codigo_establecimiento, tipo_id_comprador, id_comprador,
       f.id_establecimiento::VARCHAR AS id_establecimiento, ruc_vendedor::VARCHAR AS ruc_vendedor,
       total::VARCHAR::FLOAT AS total, tabla_origen
FROM facturas f
WHERE f.id_establecimiento IN (SELECT clave FROM listed_keys WHERE lista = 'establecimientos')
