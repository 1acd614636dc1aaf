-- with: split_answer_metadata, stops_dim, stop_name_index
-- Stop of each agent answer (metadata, else the answer, else the question) and its coordinates by id, else by name.
WITH a AS (
    SELECT c.message_id, c.question_text, m.stop_id AS meta_id, m.clean_text, m.stop_name
    FROM chat_messages c JOIN split_answer_metadata m ON m.message_id = c.message_id
    WHERE c.role IN ('agent', 'assistant')
), s AS (
    SELECT *, nullif(regexp_extract(clean_text, '(?i)parada\s+([0-9]{3,5})', 1), '') AS ans,
           nullif(regexp_extract(question_text, '(?i)parada\s+([0-9]{3,5})', 1), '') AS qst
    FROM a
), x AS (
    SELECT message_id, coalesce(meta_id, ans, qst) AS stop_id,
           CASE WHEN meta_id IS NOT NULL THEN 'meta' WHEN ans IS NOT NULL THEN 'answer' WHEN qst IS NOT NULL THEN 'question' END
               AS source,
           upper(regexp_replace(stop_name, '^\s+|\s+$', '', 'g')) AS nk
    FROM s
)
SELECT x.message_id, x.stop_id, x.source,
       CASE WHEN d.stop_id IS NOT NULL THEN d.stop_lat ELSE n.stop_lat END AS stop_lat,
       CASE WHEN d.stop_id IS NOT NULL THEN d.stop_lon ELSE n.stop_lon END AS stop_lon,
       CASE WHEN d.stop_id IS NOT NULL THEN 'id' WHEN n.stop_lat IS NOT NULL OR n.stop_lon IS NOT NULL THEN 'name' END
           AS located_by
FROM x
LEFT JOIN stops_dim d ON d.stop_id = try_cast(regexp_replace(x.stop_id, '^\s+|\s+$', '', 'g') AS INTEGER)
LEFT JOIN stop_name_index n ON n.name_key = x.nk
