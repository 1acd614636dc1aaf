-- Per Madrid date of sending: messages, labelled answers, success rate, latency percentiles.
WITH q AS (SELECT DISTINCT * FROM quality_log),
l AS (
    SELECT sent_at, lower(trim(outcome)) AS o,
           CASE WHEN displayed_at IS NOT NULL AND epoch_us(displayed_at) >= epoch_us(sent_at)
                THEN (epoch_us(displayed_at) - epoch_us(sent_at)) / 1e6 END AS lat
    FROM q
)
SELECT CAST(timezone('Europe/Madrid', sent_at) AS DATE) AS sent_date,
       count(*) AS n_messages,
       count(*) FILTER (WHERE o IN ('correct_answer', 'correct_refusal', 'correct_ask_back',
                                    'hallucination', 'wrong', 'silence', 'timeout')) AS n_labelled,
       CASE WHEN count(*) FILTER (WHERE o IN ('correct_answer', 'correct_refusal', 'correct_ask_back',
                                              'hallucination', 'wrong', 'silence', 'timeout')) > 0
            THEN (count(*) FILTER (WHERE o IN ('correct_answer', 'correct_refusal', 'correct_ask_back')))::DOUBLE
                 / count(*) FILTER (WHERE o IN ('correct_answer', 'correct_refusal', 'correct_ask_back',
                                                'hallucination', 'wrong', 'silence', 'timeout'))
       END AS success_rate,
       quantile_cont(lat, 0.5) AS p50_latency_s,
       quantile_cont(lat, 0.95) AS p95_latency_s
FROM l
GROUP BY 1
