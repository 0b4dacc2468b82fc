-- Distinct stopwords of the default list with punctuation deleted.
SELECT DISTINCT regexp_replace(regexp_replace(line, '\r\z', ''), '[^\p{L}\p{N}_\s]', '', 'g') AS term
FROM stop_terms WHERE list_name = 'default'
