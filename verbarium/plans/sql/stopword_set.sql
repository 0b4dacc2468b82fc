-- Distinct stopwords of the default list, one trailing carriage return removed.
SELECT DISTINCT regexp_replace(line, '\r\z', '') AS term FROM stop_terms WHERE list_name = 'default'
