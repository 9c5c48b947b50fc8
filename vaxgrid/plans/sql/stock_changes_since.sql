SELECT DISTINCT _id, _rev, serverVersion, identifier, vaccine_type_id, transaction_type, providerid, value,
  date_created, to_from, date_updated, version
FROM stock WHERE lower(providerid) = 'tablet.hc301' AND serverVersion > 1546300800000
