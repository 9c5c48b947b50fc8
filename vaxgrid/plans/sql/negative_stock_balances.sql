WITH b AS ({stock_running_balance_body}),
neg AS (SELECT * FROM b WHERE balance < 0)
SELECT provider_key, vaccine_type_id, count(*) AS negative_movements, min(balance) AS lowest_balance,
       make_timestamp((first(date_created ORDER BY date_created NULLS LAST, _id, _rev) // 1000) * 1000000)
         + INTERVAL 2 HOUR AS first_negative_at
FROM neg GROUP BY 1, 2
