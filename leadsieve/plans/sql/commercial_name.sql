-- uses: registered_signs as signs, trade_names
SELECT *
FROM trade_names
