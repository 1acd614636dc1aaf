-- One vote per message from the three log dialects; lines without JSON, id or a known vote are dropped.
WITH f AS (
    SELECT received_at, origin, raw, json_valid(raw) AS ok FROM feedback_lines
), j AS (
    SELECT received_at, origin, raw,
           CASE origin
               WHEN 'server' THEN regexp_replace(json_extract_string(raw, '$.message_id'), '^\s+|\s+$', '', 'g')
               WHEN 'client' THEN regexp_replace(json_extract_string(raw, '$.messageid'), '^\s+|\s+$', '', 'g')
               WHEN 'file' THEN CASE WHEN json_extract_string(raw, '$.ts') IS NOT NULL
                   THEN sha256(json_extract_string(raw, '$.ts') || '|' || coalesce(json_extract_string(raw, '$.question'), ''))
               END
           END AS message_id,
           lower(regexp_replace(coalesce(json_extract_string(raw, '$.feedback_type'), json_extract_string(raw, '$.feedbacktype'),
                                         json_extract_string(raw, '$.feedback')), '^\s+|\s+$', '', 'g')) AS v,
           coalesce(json_extract_string(raw, '$.question'), '') AS question,
           coalesce(json_extract_string(raw, '$.answer_text'), json_extract_string(raw, '$.answertext'),
                    json_extract_string(raw, '$.answer'), '') AS answer_text,
           regexp_replace(json_extract_string(raw, '$.timestamp'), '^\s+|\s+$', '', 'g') AS ms,
           regexp_replace(json_extract_string(raw, '$.ts'), '^\s+|\s+$', '', 'g') AS ts
    FROM f WHERE ok
), v AS (
    SELECT *, CASE WHEN v IN ('like', 'up') THEN 'like' WHEN v IN ('dislike', 'down') THEN 'dislike' END AS vote,
           coalesce(CASE WHEN regexp_full_match(ms, '[0-9]+') THEN timezone('UTC', epoch_ms(CAST(ms AS BIGINT))) END,
                    timezone('UTC', try_cast(ts AS TIMESTAMP)), received_at) AS voted_at
    FROM j
)
SELECT message_id, vote, question, answer_text, voted_at, origin
FROM v
WHERE coalesce(message_id, '') <> '' AND vote IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY voted_at, received_at, raw) = 1
