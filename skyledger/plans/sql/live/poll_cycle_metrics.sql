SELECT cycle_id, count(*) AS polled,
       count(*) FILTER (outcome = 'published') AS published,
       count(*) FILTER (outcome = 'timeout') AS timeouts,
       count(*) FILTER (outcome = 'http_error') AS http_errors,
       count(*) FILTER (outcome = 'bad_body') AS bad_bodies,
       count(*) FILTER (outcome = 'unknown_place') AS unknown_places,
       min(fetched_at) AS started_at,
       (epoch_us(max(fetched_at)) - epoch_us(min(fetched_at))) / 1e6 AS duration_seconds
FROM judged_answers
GROUP BY cycle_id
