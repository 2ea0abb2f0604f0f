-- Each message leaves with the first trigger that follows its arrival and hasn't been filled by earlier messages.
WITH queue AS (
    SELECT floor(epoch(arrived_at) / 10)::BIGINT AS trigger_no, row_number() OVER (ORDER BY arrived_at) AS place
    FROM topic_messages
), seats AS (
    SELECT intake_limit, trigger_no,
           place + max(trigger_no * intake_limit - place) OVER (PARTITION BY intake_limit ORDER BY place)
               - trigger_no * intake_limit AS ahead
    FROM (SELECT *, unnest([2, 20, 200, 2000, 20000]) AS intake_limit FROM queue)
)
SELECT intake_limit, count(*) AS n_messages, count(*) FILTER (ahead >= intake_limit) AS n_delayed,
       max(ahead) + 1 AS peak_backlog, max(ahead // intake_limit) * 10 AS longest_delay_seconds
FROM seats
GROUP BY intake_limit
