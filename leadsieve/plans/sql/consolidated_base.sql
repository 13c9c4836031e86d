-- uses: extract_general_info, extract_billing_months, extract_balances, extract_representatives
SELECT g.*, f.id_establecimiento, f.periodo, f.numero_facturas, f.total_facturas,
       f.ticket_promedio, b.nombre, b.descripcion_rama, b.valor AS valor_balance_2024,
       CASE WHEN regexp_full_match(r.cedula_representante_legal, '[0-9]{1,18}')
            THEN printf('%010d', TRY_CAST(r.cedula_representante_legal AS BIGINT))
            WHEN g.tipo_contribuyente = 'PERSONA NATURAL'
            THEN left(lpad(g.numero_ruc::VARCHAR, 13, '0'), 10)
       END AS cedula_representante_legal
FROM extract_general_info g
LEFT JOIN extract_billing_months f
  ON f.numero_ruc = g.numero_ruc AND f.codigo_establecimiento = g.numero_establecimiento
LEFT JOIN extract_balances b ON b.ruc = g.numero_ruc
LEFT JOIN extract_representatives r ON r.numero_ruc = g.numero_ruc
