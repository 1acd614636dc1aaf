-- Agent answers: last 'key: value' metadata line per key, structured fields first, cleaned text.
WITH a AS (
    SELECT message_id, text, agent_meta FROM chat_messages WHERE role IN ('agent', 'assistant')
), x AS (
    SELECT message_id, agent_meta,
           regexp_replace(regexp_replace(regexp_replace(text,
               '(?im)^[ \t]*[-*]?[ \t]*(?:stop_id|stop_name|line_number|wait_time)[ \t]*[:=][ \t]*[^\r\n]*\S[ \t]*$', '', 'g'),
               '(\r?\n){3,}', chr(10) || chr(10), 'g'), '^\s+|\s+$', '', 'g') AS clean_text,
           regexp_extract_all(text, '(?im)^[ \t]*[-*]?[ \t]*stop_id[ \t]*[:=][ \t]*([^\r\n]*\S)[ \t]*$', 1) AS s_id,
           regexp_extract_all(text, '(?im)^[ \t]*[-*]?[ \t]*stop_name[ \t]*[:=][ \t]*([^\r\n]*\S)[ \t]*$', 1) AS s_name,
           regexp_extract_all(text, '(?im)^[ \t]*[-*]?[ \t]*line_number[ \t]*[:=][ \t]*([^\r\n]*\S)[ \t]*$', 1) AS s_line,
           regexp_extract_all(text, '(?im)^[ \t]*[-*]?[ \t]*wait_time[ \t]*[:=][ \t]*([^\r\n]*\S)[ \t]*$', 1) AS s_wait
    FROM a
)
SELECT message_id, clean_text,
       coalesce(nullif(regexp_replace(agent_meta.stop_id, '^\s+|\s+$', '', 'g'), ''),
                nullif(regexp_replace(s_id[-1], '^\s+|\s+$', '', 'g'), '')) AS stop_id,
       coalesce(nullif(regexp_replace(agent_meta.stop_name, '^\s+|\s+$', '', 'g'), ''),
                nullif(regexp_replace(s_name[-1], '^\s+|\s+$', '', 'g'), '')) AS stop_name,
       coalesce(nullif(regexp_replace(agent_meta.line_number, '^\s+|\s+$', '', 'g'), ''),
                nullif(regexp_replace(s_line[-1], '^\s+|\s+$', '', 'g'), '')) AS line_number,
       coalesce(nullif(regexp_replace(agent_meta.wait_time, '^\s+|\s+$', '', 'g'), ''),
                nullif(regexp_replace(s_wait[-1], '^\s+|\s+$', '', 'g'), '')) AS wait_time
FROM x
