-- with: split_answer_metadata, flag_incidents, locate_answers
-- One card per agent answer: clean text, line, wait minutes, incident flag, stop position.
SELECT m.message_id, m.clean_text, m.line_number,
       CASE WHEN regexp_extract(regexp_replace(m.wait_time, '^\s+|\s+$', '', 'g'), '^([0-9]+)', 1) <> ''
            THEN try_cast(regexp_extract(regexp_replace(m.wait_time, '^\s+|\s+$', '', 'g'), '^([0-9]+)', 1) AS INTEGER)
       END AS wait_min,
       f.has_incident, l.stop_id, l.stop_lat, l.stop_lon
FROM split_answer_metadata m
JOIN flag_incidents f ON f.message_id = m.message_id
JOIN locate_answers l ON l.message_id = m.message_id
