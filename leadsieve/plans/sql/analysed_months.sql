SELECT posicion, strftime(DATE '2025-01-01' + to_months(posicion::INTEGER), '%Y/%m') AS periodo
FROM range(14) AS months(posicion)
