-- Agent answers: the first incident word counts unless a negation word precedes it in its clause.
WITH a AS (
    SELECT message_id, text,
           regexp_extract(text, '(?i)(incidencias|incidencia|desvíos|desvios|avería|averia|corte)', 1) AS kw
    FROM chat_messages WHERE role IN ('agent', 'assistant')
), c AS (
    SELECT *, CASE WHEN kw <> '' THEN regexp_extract(substring(text, 1, strpos(text, kw) - 1), '([^.,;]*)$', 1) END AS clause
    FROM a
)
SELECT message_id,
       kw <> '' AND NOT regexp_matches(lower(clause),
           '(^|[^\p{L}\p{N}_])(no|sin|ningun|ninguna|ninguno)([^\p{L}\p{N}_]|$)') AS has_incident,
       nullif(kw, '') AS keyword
FROM c
