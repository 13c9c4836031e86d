-- uses: listed_keys
SELECT direccion_completa, numero_ruc,
       identificacion_representante_legal AS cedula_representante_legal
FROM registro_rucs
WHERE numero_ruc IN (SELECT clave FROM listed_keys WHERE lista = 'representantes')
  AND numero_ruc IN (SELECT ruc_empleador FROM afiliados)
  AND identificacion_representante_legal IN (SELECT cedula_afiliado FROM afiliados)
QUALIFY row_number() OVER (
    PARTITION BY numero_ruc ORDER BY identificacion_representante_legal, direccion_completa
) = 1
