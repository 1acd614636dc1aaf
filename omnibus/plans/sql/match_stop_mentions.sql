-- with: stops_dim
-- Stop names (upper case, no accents, 4+ characters, not a common word) found in messages, then in agent questions.
WITH names AS (
    SELECT name_key, min(stop_id) AS stop_id
    FROM (SELECT regexp_replace(strip_accents(upper(stop_name)), '^\s+|\s+$', '', 'g') AS name_key, stop_id
          FROM stops_dim WHERE stop_name IS NOT NULL)
    WHERE length(name_key) >= 4 AND name_key NOT IN ('PARA', 'DONA', 'SANTA')
    GROUP BY name_key
), m AS (
    SELECT message_id,
           regexp_replace(strip_accents(upper(text)), '^\s+|\s+$', '', 'g') AS t,
           CASE WHEN role IN ('agent', 'assistant')
                THEN regexp_replace(strip_accents(upper(question_text)), '^\s+|\s+$', '', 'g') END AS q
    FROM chat_messages
), hits AS (
    SELECT m.message_id, n.name_key, n.stop_id,
           CASE WHEN contains(m.t, n.name_key) THEN 'text' ELSE 'question' END AS found_in
    FROM m JOIN names n ON contains(m.t, n.name_key) OR coalesce(contains(m.q, n.name_key), false)
)
SELECT message_id, name_key, stop_id, found_in,
       CAST(row_number() OVER (PARTITION BY message_id ORDER BY found_in DESC, name_key) AS INTEGER) AS rank
FROM hits
