SELECT date, transaction_type, provider_id, provider_name, location, to_from FROM ({stock_activity_report_body})
