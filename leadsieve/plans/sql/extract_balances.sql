SELECT ruc, expediente, anio, nombre, rama_actividad, descripcion_rama, ciiu,
       cuenta, cuenta_numero, valor
FROM balances
WHERE cuenta = 'CUENTA_401'
