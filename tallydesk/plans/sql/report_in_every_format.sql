SELECT unnest(['csv', 'json', 'parquet']) AS format, * FROM report
