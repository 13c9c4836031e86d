-- Every contact record that an employer could be given.
SELECT DISTINCT r.direccion_completa, r.numero_ruc, '' AS email,
       c.cedula_afiliado AS cedula_representante_legal, e.telefono_sucursal AS telefono,
       c.telefono_afiliado AS telefono_representante, c.email_afiliado AS email_representante
FROM registro_rucs r
JOIN (SELECT DISTINCT ruc_empleador, telefono_sucursal FROM afiliados) e
  ON e.ruc_empleador = r.numero_ruc
JOIN afiliados c ON c.cedula_afiliado = r.identificacion_representante_legal
